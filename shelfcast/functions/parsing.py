"""Strict parsers for string columns. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_column, finite_or_null

# Spark's casts also accept "3d", "NaN" and non-ASCII digits, so validate against these patterns before casting.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_PLAIN_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_WHOLE_PART = r"\A *+([+-]?[0-9]++)\.[0-9]*+ *+\z"
_DAY_MONTH_YEAR = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_number(text: Column | str) -> Column:
    """Parse an ASCII decimal as a finite double, allowing a sign, an exponent and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_key(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a numeric key, truncating toward zero. Return null if it overflows ``data_type``.

    The result is never cast through a double, where precision loss would make adjacent ids above 2**53 collide.
    """
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(data_type))
        .when(
            text.rlike(_WHOLE_PART),
            F.regexp_extract(text, _WHOLE_PART, 1).try_cast(data_type),
        )
        .when(~text.rlike(_NUMBER), None)
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast(data_type))
    )


def parse_sale_date(text: Column | str) -> Column:
    """Parse a valid day.month.year date with no surrounding characters. Day and month need not be zero-padded."""
    text = as_column(text)
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d.M.yyyy"))
