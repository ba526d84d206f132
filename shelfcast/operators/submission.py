"""Build submissions by joining per-pair forecasts to forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, FORECAST, PAIR, REQUEST_COLUMNS, UNITS
from shelfcast.functions.forecasts import hurdle_forecast
from shelfcast.functions.numeric import clip_units, null_to_zero
from shelfcast.operators.cleaning import requested_pairs
from shelfcast.operators.monthly import (
    block_literal,
    last_block,
    monthly_sales,
    filter_to_pairs,
)
from shelfcast.operators.skew import find_hot_keys, salted_left_join
from shelfcast.rows import ROW_ID, with_row_ids


def get_valid_forecasts(scores: DataFrame) -> DataFrame:
    """Filter to rows where both stage scores are non-null and add the combined forecast ``yhat``."""
    return scores.filter(F.col("p").isNotNull() & F.col("mu").isNotNull()).withColumn(
        FORECAST, hurdle_forecast()
    )


def get_latest_forecasts(scores: DataFrame) -> DataFrame:
    """Return valid forecasts for the latest scored month, with no fallback to earlier months."""
    return get_valid_forecasts(
        scores.filter(F.col(BLOCK) == block_literal(last_block(scores)))
    )


def last_month_forecasts(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested pairs' units in the last month of cleaned sales as a naive forecast ``yhat``."""
    last_month = monthly_sales(
        sales.filter(F.col(BLOCK) == block_literal(last_block(sales)))
    )
    return filter_to_pairs(last_month, requested_pairs(requests)).select(
        *PAIR, F.col(UNITS).alias(FORECAST)
    )


def join_forecasts_to_requests(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``has_score`` and a clipped forecast (0 if missing) to each request, even incomplete or duplicate ones."""
    hot_keys = find_hot_keys(requests, PAIR)
    indexed = requests if hot_keys.slices is None else with_row_ids(requests)
    joined = salted_left_join(
        indexed, forecasts.select(*PAIR, FORECAST), hot_keys, spread_by=[ROW_ID]
    )
    return joined.select(
        *REQUEST_COLUMNS,
        F.col(FORECAST).isNotNull().alias("has_score"),
        clip_units(null_to_zero(FORECAST)).alias(UNITS),
    )
