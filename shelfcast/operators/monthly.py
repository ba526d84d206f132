"""Aggregate sales into monthly demand and derive chain, item and shop statistics.

A monthly table is sparse: it has a row only for the pair-months with at least one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_PRICE,
    DAILY_UNITS,
    ITEM,
    PAIR,
    PAIR_MONTH,
    PRICE,
    SHOP,
    UNITS,
)
from shelfcast.functions.numeric import clip_units
from shelfcast.rows import collect_aggregates


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sales by pair and month into net units (clipped after summing) and unweighted mean price."""
    return sales.groupBy(PAIR_MONTH).agg(
        clip_units(F.sum(DAILY_UNITS)).alias(UNITS), F.avg(DAILY_PRICE).alias(PRICE)
    )


def filter_to_pairs(monthly: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter monthly rows to the given pairs, which must be distinct.

    Uses an inner join because Spark pushes a semi join below the aggregation, where it shuffles every daily record.
    """
    return monthly.join(pairs, PAIR)


def last_block(df: DataFrame) -> int | None:
    """Return the latest month in ``df``, or None if it is empty."""
    return collect_aggregates(df, F.max(BLOCK))[0]


def collect_distinct_blocks(df: DataFrame) -> list[int]:
    """Return the sorted distinct months in ``df``. Safe to collect because the number of months is small."""
    return sorted(block for (block,) in df.select(BLOCK).distinct().collect())


def block_literal(block: int | None) -> Column:
    """Return a month as a literal that enables scan pruning. None becomes null, so comparisons match no rows."""
    return F.lit(block).cast("int")


def _aggregate_prior_month_stats(
    monthly: DataFrame, group_keys: list[str], **agg_exprs: Column
) -> DataFrame:
    stats = monthly.groupBy(BLOCK, *group_keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return stats.withColumn(BLOCK, F.col(BLOCK) + 1)


def global_month_stats(monthly: DataFrame) -> DataFrame:
    """Compute chain-wide monthly demand statistics, shifted to the following month, when they become available."""
    return _aggregate_prior_month_stats(
        monthly,
        [],
        global_mean=F.avg(UNITS),
        global_sum=F.sum(UNITS),
        global_pairs=F.count("*"),
    )


def item_month_stats(monthly: DataFrame) -> DataFrame:
    """Compute each item's mean demand, shop count and mean price, shifted to the following month."""
    return _aggregate_prior_month_stats(
        monthly,
        [ITEM],
        item_mean=F.avg(UNITS),
        item_shops=F.count("*"),
        item_price_mean=F.avg(PRICE),
    )


def shop_month_stats(monthly: DataFrame) -> DataFrame:
    """Compute each shop's mean demand and item count, shifted to the following month."""
    return _aggregate_prior_month_stats(
        monthly, [SHOP], shop_mean=F.avg(UNITS), shop_items=F.count("*")
    )
