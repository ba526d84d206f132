"""Check that ``assert_same_rows``, which most tests rely on, detects every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows

EXPECTED = {"key": [1, 2, 2], "value": [0.5, None, 3.0]}


def test_ignores_row_order_and_rounding_errors():
    assert_same_rows(
        pa.table({"key": [2, 1, 2], "value": [3.0, 0.5 + 1e-13, None]}),
        pa.table(EXPECTED),
    )


@pytest.mark.parametrize(
    "actual",
    [
        {"key": [1, 2, 3], "value": [0.5, None, 3.0]},
        {"key": [1, 2, 2], "value": [0.5001, None, 3.0]},
        {"key": [1, 2, 2], "value": [0.5, float("nan"), 3.0]},
        {"key": [1.0, 2.0, 2.0], "value": [0.5, None, 3.0]},
        {"key": [1, 2], "value": [0.5, 3.0]},
        {"id": [1, 2, 2], "value": [0.5, None, 3.0]},
    ],
)
def test_detects_data_and_schema_mismatches(actual):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(actual), pa.table(EXPECTED))
