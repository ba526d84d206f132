"""Compare a Spark result with a DuckDB query over the same data folder."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floating-point ones last so that rounding errors do not reorder rows."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        _sort_rows(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"{name} differs: {left} != {right}"
