"""Exploratory profiling of raw sales, including outliers and duplicates.

Many profiles share an aggregation: ``value_counts``, ``pair_month_totals`` or ``summarize_selling_months``. To compute
several, materialize the aggregate and pass it in place of its input. ``weight`` is the record count a row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_PRICE,
    DAILY_UNITS,
    ITEM,
    PAIR,
    PAIR_MONTH,
    PRICE,
    SALE_DATE,
    UNITS,
)
from shelfcast.functions.calendar import MONTHS_PER_YEAR, calendar_features
from shelfcast.functions.numeric import clip, clip_units, finite_or_null, null_to_zero
from shelfcast.functions.parsing import parse_sale_date
from shelfcast.operators.cleaning import has_pair, has_pair_month
from shelfcast.operators.histograms import Series, histogram, histograms
from shelfcast.operators.monthly import block_literal, last_block
from shelfcast.operators.panel import series_window
from shelfcast.operators.quantiles import quantiles_by, approx_quantiles
from shelfcast.rows import create_local_df, aggregate_to_rows

CLIPPED_UNITS = "item_cnt_month_clip"

MONTHLY_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
INTERMITTENCY_LEVELS = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}

SKETCH_BITS = 14
"""2**14 registers per HyperLogLog sketch, for a standard error of 0.8%."""


def _non_finite_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return (
        finite_or_null(name)
        if dict(df.dtypes)[name] in ("float", "double")
        else F.col(name)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null percentage, along with the table's dimensions."""
    counts = aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "data_type": data_type,
                "n_rows": F.count("*"),
                "n_columns": len(df.columns),
                "n_filled": F.count(_non_finite_to_null(df, name)),
            }
            for name, data_type in df.dtypes
        ),
    )
    return counts.withColumn(
        "null_pct",
        F.try_divide((F.col("n_rows") - F.col("n_filled")) * 100.0, "n_rows"),
    )


def null_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the null profiles of several tables, ordered by table name and descending null percentage."""
    profiles = [
        null_profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles).orderBy(
        "table_name", F.desc("null_pct"), "column_name"
    )


def numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's finite min and max, and its count of null or non-finite values."""
    finite_cols = {name: finite_or_null(F.col(name).cast("double")) for name in columns}
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "min_value": F.min(column),
                "max_value": F.max(column),
                "n_nan": F.count_if(column.isNull()),
            }
            for name, column in finite_cols.items()
        ),
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` sorted rows, nulls last, numbered as ``row_no``. The limit applies before the window."""
    sort_cols = [_non_finite_to_null(df, name).asc_nulls_last() for name in order_by]
    return (
        df.orderBy(sort_cols)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(sort_cols)).alias("row_no"), "*")
    )


def value_counts(sales: DataFrame) -> DataFrame:
    """Count records by price, by daily units, and by date and month (flagged ``is_date``) in a single scan.

    Columns outside a row's grouping set are null.
    """
    grouping_sets = [[SALE_DATE, BLOCK], [DAILY_PRICE], [DAILY_UNITS]]
    return sales.groupingSets(
        grouping_sets, SALE_DATE, BLOCK, DAILY_PRICE, DAILY_UNITS
    ).agg(
        (F.grouping(SALE_DATE) == 0).alias("is_date"), F.count("*").alias("n_records")
    )


def date_coverage(sales: DataFrame, weight: int | Column = 1) -> DataFrame:
    """Return the date and month ranges and the invalid date count. Each distinct string is parsed once per month."""
    date_counts = sales.groupBy(SALE_DATE, BLOCK).agg(
        F.sum(F.lit(weight)).alias("count")
    )
    return date_counts.withColumn("day", parse_sale_date(SALE_DATE)).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        null_to_zero(F.sum(F.when(F.col("day").isNull(), F.col("count")))).alias(
            "n_bad_dates"
        ),
        F.min(BLOCK).alias("first_month"),
        F.max(BLOCK).alias("last_month"),
        F.count_distinct(BLOCK).alias("n_months"),
    )


def price_histogram(sales: DataFrame, weight: int | Column = 1) -> DataFrame:
    """Compute a histogram of raw prices."""
    return histogram(sales, DAILY_PRICE, bins=100, weight=weight)


def daily_units_histogram(sales: DataFrame, weight: int | Column = 1) -> DataFrame:
    """Compute a histogram of daily units clipped to [-5, 20]. Negative units are returns."""
    return histogram(
        sales, clip(finite_or_null(DAILY_UNITS), -5, 20), bins=80, weight=weight
    )


def _net_units() -> Column:
    return null_to_zero(F.sum(finite_or_null(DAILY_UNITS)))


def _aggregate_if_needed(
    df: DataFrame, keys: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` by ``keys``. Input that already has exactly the output columns is returned unchanged."""
    if df.columns == [*keys, *measures]:
        return df
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def pair_month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate record, valid-value and return counts, net units and mean price per pair-month, keeping null keys."""
    units = finite_or_null(DAILY_UNITS)
    measures = {
        "n_rows": F.count("*"),
        "n_values": F.count(units),
        "n_returns": F.count_if(units < 0),
        UNITS: _net_units(),
        PRICE: F.avg(finite_or_null(DAILY_PRICE)),
    }
    return _aggregate_if_needed(sales, PAIR_MONTH, measures)


def monthly_sales_raw(sales: DataFrame) -> DataFrame:
    """Return raw and clipped net units and the mean non-missing price for each observed pair-month."""
    observed = pair_month_totals(sales).filter(has_pair_month())
    return observed.select(
        *PAIR_MONTH, UNITS, clip_units(UNITS).alias(CLIPPED_UNITS), PRICE
    )


def return_and_zero_shares(sales: DataFrame) -> DataFrame:
    """Compute the share of records that are returns and of observed pair-months with net units <= 0, in one scan."""
    return pair_month_totals(sales).agg(
        null_to_zero(F.sum("n_values")).alias("n_values"),
        F.try_divide(F.sum("n_returns"), F.sum("n_values")).alias("return_share"),
        F.count_if(has_pair_month()).alias("n_pair_months"),
        F.avg(F.when(has_pair_month(), (F.col(UNITS) <= 0).cast("double"))).alias(
            "zero_share"
        ),
    )


def pair_coverage(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Count distinct pairs in the sales history, in the requests (including null keys) and in both."""
    history_pairs = sales.filter(has_pair_month()).select(
        *PAIR, F.lit(True).alias("sold"), F.lit(False).alias("asked")
    )
    request_pairs = requests.select(
        *PAIR, F.lit(False).alias("sold"), F.lit(True).alias("asked")
    )
    pairs = (
        history_pairs.unionByName(request_pairs)
        .groupBy(PAIR)
        .agg(F.bool_or("sold").alias("sold"), F.bool_or("asked").alias("asked"))
    )
    return pairs.agg(
        F.count_if("sold").alias("history_pairs"),
        F.count_if("asked").alias("request_pairs"),
        F.count_if(F.col("sold") & F.col("asked")).alias("request_pairs_with_history"),
    )


def estimated_pair_coverage(sales: DataFrame) -> DataFrame:
    """Estimate active pairs, active items and cumulative distinct pairs per month.

    Only fixed-size HyperLogLog sketches are shuffled, two per month. The cumulative count uses a running sketch union.
    """
    sketches = (
        sales.filter(has_pair_month())
        .groupBy(BLOCK)
        .agg(
            F.hll_sketch_agg(F.xxhash64(*PAIR), SKETCH_BITS).alias("pairs"),
            F.hll_sketch_estimate(F.hll_sketch_agg(ITEM, SKETCH_BITS)).alias(
                "active_items"
            ),
        )
    )
    cumulative_window = Window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        BLOCK,
        F.hll_sketch_estimate("pairs").alias("active_pairs"),
        "active_items",
        F.hll_sketch_estimate(F.hll_union_agg("pairs").over(cumulative_window)).alias(
            "pairs_to_date"
        ),
    )


def monthly_activity(sales: DataFrame) -> DataFrame:
    """Return each month's record count, active pair count and sum of clipped per-pair units."""
    totals = pair_month_totals(sales).filter(F.col(BLOCK).isNotNull())
    return totals.groupBy(BLOCK).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(has_pair()).alias("n_pairs"),
        F.sum(F.when(has_pair(), clip_units(UNITS)).otherwise(0.0)).alias(
            "total_units"
        ),
    )


def seasonality_matrix(monthly_raw: DataFrame) -> DataFrame:
    """Pivot each year's total and mean clipped units into month columns ``m0`` to ``m11``, filling gaps with 0."""
    stats = monthly_raw.groupBy(BLOCK).agg(
        F.sum(CLIPPED_UNITS).alias("total"), F.avg(CLIPPED_UNITS).alias("mean")
    )

    def pivot_by_month(measure: str) -> dict[str, Column]:
        return {
            f"m{month}": null_to_zero(
                F.max(F.when(F.col("month") == month, F.col(measure)))
            )
            for month in range(MONTHS_PER_YEAR)
        }

    rows = [
        {"measure": measure, **pivot_by_month(measure)} for measure in ("total", "mean")
    ]
    matrix = aggregate_to_rows(
        stats.withColumns(calendar_features()), rows, by=["year"]
    )
    return matrix.select(
        "measure", "year", *(f"m{month}" for month in range(MONTHS_PER_YEAR))
    )


def summarize_selling_months(monthly_raw: DataFrame) -> DataFrame:
    """Return each pair's latest observed month, its count of months with positive net units, and the last of those."""
    has_sales = F.col(UNITS) > 0
    measures = {
        BLOCK: F.max(BLOCK),
        "months_sold": F.count_if(has_sales),
        "last_sale_month": F.max(F.when(has_sales, F.col(BLOCK))),
    }
    return _aggregate_if_needed(monthly_raw, PAIR, measures)


def _months_since_last_sale(as_of: int | None) -> Column:
    return block_literal(as_of) - F.coalesce("last_sale_month", F.lit(-1))


def months_with_sales(monthly_raw: DataFrame) -> DataFrame:
    """Count the months with positive net units for each observed pair."""
    return summarize_selling_months(monthly_raw).select(*PAIR, "months_sold")


def recency_snapshot(monthly_raw: DataFrame, as_of: int | None) -> DataFrame:
    """Return each observed pair's last sale month and months elapsed until ``as_of`` (``as_of + 1`` if never sold)."""
    return summarize_selling_months(monthly_raw).select(
        *PAIR, "last_sale_month", _months_since_last_sale(as_of).alias("recency")
    )


def intermittency_percentiles(monthly_raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of the number of months with sales per pair.

    Spark's ``percentile`` keeps one counter per distinct value, so memory use here is bounded by the number of months.
    """
    percentiles = F.percentile("months_sold", list(INTERMITTENCY_LEVELS.values()))
    return months_with_sales(monthly_raw).agg(
        F.count("*").alias("n_pairs"), *_named(percentiles, INTERMITTENCY_LEVELS)
    )


def _named(percentiles: Column, levels: dict[str, float]) -> list[Column]:
    return [F.get(percentiles, index).alias(name) for index, name in enumerate(levels)]


def monthly_percentiles(monthly_raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of unclipped per-pair units by month. ``monthly_raw`` is evaluated at most twice."""
    by_month = quantiles_by(
        monthly_raw, UNITS, list(MONTHLY_LEVELS.values()), by=BLOCK, costly=True
    )
    schema = f"{BLOCK} int, n_pairs bigint, " + ", ".join(
        f"{name} double" for name in MONTHLY_LEVELS
    )
    rows = [
        (block, quantiles.count, *quantiles.values)
        for block, quantiles in sorted(by_month.items())
    ]
    return create_local_df(monthly_raw.sparkSession, rows, schema)


def estimated_monthly_percentiles(
    monthly_raw: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``monthly_percentiles`` using single-pass sketches."""
    percentiles = approx_quantiles(UNITS, list(MONTHLY_LEVELS.values()), rank_error)
    return monthly_raw.groupBy(BLOCK).agg(
        F.count("*").alias("n_pairs"), *_named(percentiles, MONTHLY_LEVELS)
    )


def observed_lag_pairs(monthly_raw: DataFrame, cap: float = 5.0) -> DataFrame:
    """Return clipped units for each observed pair-month and the pair's previous observed month, ignoring gaps."""
    units = clip(UNITS, 0.0, cap)
    return monthly_raw.select(
        *PAIR_MONTH,
        units.alias("units"),
        F.lag(units).over(series_window(monthly_raw)).alias("previous_units"),
    ).filter(F.col("previous_units").isNotNull())


def demand_histograms(
    monthly_raw: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Compute histograms of monthly units, months with sales and months since the last sale.

    ``monthly_raw`` is scanned five times, or twice if ``pairs`` is its materialized ``summarize_selling_months``.
    """
    pairs = monthly_raw if pairs is None else pairs
    recency = clip(_months_since_last_sale(last_block(pairs)), 0, 24)
    per_month = [Series(F.col(CLIPPED_UNITS), 50, {"measure": "units"})]
    per_pair = [
        Series(F.col("months_sold"), 40, {"measure": "months_sold"}),
        Series(recency, 25, {"measure": "recency"}),
    ]
    return histograms(monthly_raw, per_month).unionByName(
        histograms(summarize_selling_months(pairs), per_pair)
    )
