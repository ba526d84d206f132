"""Tests for string parsing and numeric helper expressions. The malformed values are synthetic."""

import math
from datetime import date

import pytest

from shelfcast.functions.numeric import clip, finite_or_null
from shelfcast.functions.parsing import parse_key, parse_number, parse_sale_date
from tests.support.frames import column, make_values_df

MALFORMED_NUMBERS = [
    "NaN",
    "Infinity",
    "3d",
    "2f",
    "0x10",
    "１２",
    "12,50",
    "1.2.3",
    "\t1",
    "1\n",
    "1e",
]
INVALID_INPUT_CASES = dict.fromkeys(
    [None, "", " ", "n/a", "-", ".", *MALFORMED_NUMBERS]
)


def apply_conversion(spark, convert, inputs):
    return dict(
        zip(
            inputs,
            column(
                make_values_df(spark, inputs, "string").select(convert("v").alias("v")),
                "v",
            ),
        )
    )


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def either_cast_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_number(spark):
    expected = {
        "0012": 12.0,
        " +1.5e0 ": 1.5,
        "-.5": -0.5,
        "4.": 4.0,
        "1E-2": 0.01,
        "1e999": None,
    } | INVALID_INPUT_CASES
    assert apply_conversion(spark, parse_number, list(expected)) == expected


def test_parse_key_truncates_and_preserves_64_bit_precision(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        " 12.0 ": 12,
        ".9": 0,
        "2.99999999999999999999999": 2,
        "1.9e1": 19,
        "-1.95e1": -19,
        "1e-999999999": 0,
        "1e999999999": None,
        "9007199254740993": 9007199254740993,
        "9007199254740993.5": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "00000000000000000000000000000000000000000007": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "9.3e18": None,
    } | INVALID_INPUT_CASES
    assert apply_conversion(spark, parse_key, list(expected)) == expected


def test_parse_key_returns_null_on_int_overflow(spark):
    expected = {"2147483647.9": 2**31 - 1, "2147483648": None, "3e9": None}
    assert (
        apply_conversion(
            spark, lambda col_name: parse_key(col_name, "int"), list(expected)
        )
        == expected
    )


def test_parse_sale_date(spark):
    invalid_dates = [
        None,
        "",
        "31.02.2021",
        "29.02.2021",
        "2021-03-07",
        "07.03.21",
        " 7.3.2022",
        "7.3.2022\n",
        "1.1.0000",
    ]
    expected = {
        "07.03.2022": date(2022, 3, 7),
        "7.3.2022": date(2022, 3, 7),
        "29.2.2020": date(2020, 2, 29),
    }
    expected |= dict.fromkeys(invalid_dates)
    assert apply_conversion(spark, parse_sale_date, list(expected)) == expected


def test_clip_preserves_nulls(spark):
    values_df = make_values_df(
        spark, [-1.0, 3.0, 25.0, None, math.nan, math.inf, -math.inf]
    )
    assert column(
        values_df.select(clip(finite_or_null("v"), 0, 20).alias("v")), "v"
    ) == [0.0, 3.0, 20.0, None, None, None, None]
