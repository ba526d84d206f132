"""Numeric column helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import UNITS_CAP


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def clip(value: Column | str, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``, which would return a bound."""
    value = as_column(value)
    return (
        F.when(value <= low, float(low))
        .when(value >= high, float(high))
        .otherwise(value)
    )


def clip_units(value: Column | str) -> Column:
    """Clip to the modelled range of monthly demand, ``[0, UNITS_CAP]``."""
    return clip(value, 0.0, UNITS_CAP)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0."""
    return condition.cast("int")
