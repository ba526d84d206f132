"""Validate and filter sales records and forecast requests before modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_PRICE,
    DAILY_UNITS,
    ITEM,
    PAIR,
    REQUEST_ID,
    SALE_DATE,
    SALES_NUMBERS,
    SHOP,
)
from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.parsing import parse_sale_date
from shelfcast.settings import SalesLimits

INCOMPLETE = "incomplete"
BAD_PRICE = "bad_price"
BAD_UNITS = "bad_units"
DROP_REASONS = (INCOMPLETE, BAD_PRICE, BAD_UNITS)


def has_pair() -> Column:
    """Check that the shop and item are both non-null."""
    return F.col(SHOP).isNotNull() & F.col(ITEM).isNotNull()


def has_pair_month() -> Column:
    """Check that the month, shop and item are all non-null."""
    return F.col(BLOCK).isNotNull() & has_pair()


def _is_valid_price(limits: SalesLimits) -> Column:
    return (F.col(DAILY_PRICE) >= 0) & (F.col(DAILY_PRICE) < limits.max_price)


def _is_valid_units(limits: SalesLimits) -> Column:
    return (F.col(DAILY_UNITS) > -limits.max_units) & (
        F.col(DAILY_UNITS) < limits.max_units
    )


def clean_sales(sales: DataFrame, limits: SalesLimits = SalesLimits()) -> DataFrame:
    """Filter to complete records whose price and units are within ``limits``.

    Product returns, zero prices, invalid dates and duplicates are retained. Nulls, NaN and infinities all fail the
    range checks, which are simple enough for Parquet predicate pushdown.
    """
    return sales.filter(
        has_pair_month() & _is_valid_price(limits) & _is_valid_units(limits)
    )


def drop_reason(limits: SalesLimits = SalesLimits()) -> Column:
    """Return the first ``clean_sales`` rule that a record fails, or null if the record is valid."""
    is_complete = (
        has_pair_month()
        & finite_or_null(DAILY_PRICE).isNotNull()
        & finite_or_null(DAILY_UNITS).isNotNull()
    )
    return (
        F.when(~is_complete, INCOMPLETE)
        .when(~_is_valid_price(limits), BAD_PRICE)
        .when(~_is_valid_units(limits), BAD_UNITS)
    )


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Select the parsed date as ``sale_day`` (null if unparseable), followed by the five numeric sales columns."""
    return sales.select(parse_sale_date(SALE_DATE).alias("sale_day"), *SALES_NUMBERS)


def filter_complete_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests with a non-null ID, shop and item."""
    return requests.filter(F.col(REQUEST_ID).isNotNull() & has_pair())


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct shop-item pairs to forecast."""
    return filter_complete_requests(requests).select(PAIR).distinct()
