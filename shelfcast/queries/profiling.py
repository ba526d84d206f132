"""Data profiling queries over the raw sales, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    DAILY_PRICE,
    LOADED_AT,
    PAIR_MONTH,
    PRICE,
    REQUEST_COLUMNS,
    SALE_DATE,
    SALES_NUMBERS,
)
from shelfcast.operators import histograms, profiling
from shelfcast.operators.cleaning import has_pair_month
from shelfcast.operators.monthly import last_block
from shelfcast.queries.sql import (
    OBSERVED_CTES,
    SALE_DAY_SQL,
    clip_sql,
    csv_fields_sql,
    histogram_sql,
    parse_number_sql,
)
from shelfcast.sources import tables
from shelfcast.sources.storage import materialize


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, column counts and per-column null rates for the sales and request tables."""
    sales = tables.daily_sales(spark, data_dir)
    requests = tables.forecast_requests(spark, data_dir)
    return profiling.null_profiles(
        {"daily_sales": sales, "forecast_requests": requests}
    )


def _null_profile_sql(table_name: str, source: str) -> str:
    columns = [column.split() for column in tables.SCHEMAS[table_name].split(", ")]
    return " UNION ALL ".join(f"""
        SELECT '{table_name}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
            {len(columns)} AS n_columns, count({column}) AS n_filled, 100 * avg(({column} IS NULL)::INT) AS null_pct
        FROM {source}""" for column, data_type in columns)


NULL_PROFILE_SQL = f"""
WITH {OBSERVED_CTES}
{_null_profile_sql("daily_sales", "sales")} UNION ALL {_null_profile_sql("forecast_requests", "forecast_requests")}"""


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and missing or invalid count of each numeric field in the archived sales files."""
    return profiling.numeric_ranges(
        tables.sales_csv(spark, data_dir).untruncated().records(), SALES_NUMBERS
    )


NUMERIC_RANGES_SQL = f"WITH records AS {csv_fields_sql('sales_csv', 6)}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, min(v) AS min_value, max(v) AS max_value, count(*) - count(v) AS n_nan
    FROM (SELECT {parse_number_sql(position)} AS v FROM records)"""
    for position, name in enumerate(SALES_NUMBERS, start=2)
)


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales records by load time, breaking ties on the remaining columns."""
    preview_df = profiling.preview(
        tables.daily_sales(spark, data_dir), [LOADED_AT, *SALES_NUMBERS, SALE_DATE]
    )
    return preview_df.drop(LOADED_AT)


SALES_PREVIEW_SQL = """
SELECT row_number() OVER (
        ORDER BY loaded_at, date_block_num, shop_id, item_id, CASE WHEN isfinite(item_price) THEN item_price END,
            CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END, sale_date)::INT AS row_no,
    * EXCLUDE (loaded_at)
FROM daily_sales QUALIFY row_no <= 5"""


def requests_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five forecast requests, ordered by id, shop and item."""
    return profiling.preview(tables.forecast_requests(spark, data_dir), REQUEST_COLUMNS)


REQUESTS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY id, shop_id, item_id)::INT AS row_no, * FROM forecast_requests QUALIFY row_no <= 5"""


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the unfiltered monthly sales, ordered by month, shop and item."""
    return profiling.preview(
        profiling.monthly_sales_raw(tables.daily_sales(spark, data_dir)), PAIR_MONTH
    )


MONTHLY_PREVIEW_SQL = f"""
WITH {OBSERVED_CTES}
SELECT row_number() OVER (ORDER BY date_block_num, shop_id, item_id)::INT AS row_no,
    date_block_num, shop_id, item_id, net AS item_cnt_month, y AS item_cnt_month_clip, price_mean
FROM observed QUALIFY row_no <= 5"""


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and month ranges of the sales and the number of missing or unparseable dates."""
    return profiling.date_coverage(tables.daily_sales(spark, data_dir))


DATE_COVERAGE_SQL = f"""
SELECT min(sale_day) AS first_day, max(sale_day) AS last_day, count(*) - count(sale_day) AS n_bad_dates,
    min(date_block_num) AS first_month, max(date_block_num) AS last_month, count(DISTINCT date_block_num) AS n_months
FROM (SELECT date_block_num, {SALE_DAY_SQL} AS sale_day FROM daily_sales)"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw prices, including outliers."""
    return profiling.price_histogram(tables.daily_sales(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"WITH {OBSERVED_CTES} {histogram_sql('SELECT item_price AS v, 100 AS bins FROM sales')}"


def winsorized_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of prices capped at their exact 99th percentile."""
    return histograms.winsorized_histogram(
        tables.daily_sales(spark, data_dir), DAILY_PRICE
    ).drop("cap")


WINSORIZED_PRICE_HISTOGRAM_SQL = f"""
WITH {OBSERVED_CTES},
capped AS (
    SELECT least(item_price, (SELECT quantile_cont(item_price, 0.99) FROM sales)) AS v, 100 AS bins
    FROM sales WHERE item_price IS NOT NULL)
{histogram_sql("FROM capped")}"""


def approx_winsorized_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of prices capped at their approximate 99th percentile (0.1% rank error)."""
    return histograms.winsorized_histogram(
        tables.daily_sales(spark, data_dir), DAILY_PRICE, rank_error=0.001
    )


def daily_units_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of daily units, including product returns."""
    return profiling.daily_units_histogram(tables.daily_sales(spark, data_dir))


DAILY_UNITS_HISTOGRAM_SQL = f"""
WITH {OBSERVED_CTES}, clipped AS (SELECT {clip_sql("item_cnt_day", -5, 20)} AS v, 80 AS bins FROM sales)
{histogram_sql("FROM clipped")}"""


def return_and_zero_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of records that are returns and the fraction of observed pair-months with zero demand."""
    return profiling.return_and_zero_shares(tables.daily_sales(spark, data_dir))


RETURN_AND_ZERO_SHARES_SQL = f"""
WITH {OBSERVED_CTES}
SELECT (SELECT count(item_cnt_day) FROM sales) AS n_values,
    (SELECT avg((item_cnt_day < 0)::INT) FROM sales) AS return_share,
    count(*) AS n_pair_months, avg((y = 0)::INT) AS zero_share
FROM observed"""


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shop-item pairs in the sales history, in the forecast requests and in both."""
    return profiling.pair_coverage(
        tables.daily_sales(spark, data_dir), tables.forecast_requests(spark, data_dir)
    )


PAIR_COVERAGE_SQL = f"""
WITH {OBSERVED_CTES}
SELECT (SELECT count(*) FROM observed_pairs) AS history_pairs, count(*) AS request_pairs,
    count(months_sold) AS request_pairs_with_history
FROM (SELECT DISTINCT shop_id, item_id FROM forecast_requests) LEFT JOIN observed_pairs USING (shop_id, item_id)"""


def approx_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active pairs and items per month, and the cumulative distinct pair count."""
    return profiling.estimated_pair_coverage(tables.daily_sales(spark, data_dir))


def monthly_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unfiltered sales by month, shop and item, with both unclipped and clipped units."""
    return profiling.monthly_sales_raw(tables.daily_sales(spark, data_dir))


MONTHLY_SALES_RAW_SQL = f"""
WITH {OBSERVED_CTES}
SELECT date_block_num, shop_id, item_id, net AS item_cnt_month, y AS item_cnt_month_clip, price_mean FROM observed"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, active pair count and total clipped units for each month."""
    return profiling.monthly_activity(tables.daily_sales(spark, data_dir))


MONTHLY_ACTIVITY_SQL = f"""
WITH {OBSERVED_CTES},
records AS (SELECT date_block_num, count(*) AS n_rows FROM sales WHERE date_block_num IS NOT NULL GROUP BY ALL)
SELECT date_block_num, n_rows, count(y) AS n_pairs, coalesce(sum(y), 0) AS total_units
FROM records LEFT JOIN observed USING (date_block_num) GROUP BY ALL"""


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total and mean demand into year-by-month matrices."""
    return profiling.seasonality_matrix(monthly_sales_raw(spark, data_dir))


SEASONALITY_MATRIX_SQL = f"""
WITH {OBSERVED_CTES},
dated AS (SELECT y, floor(date_block_num / 12)::INT AS year, date_block_num - 12 * year AS month FROM observed)
""" + " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, year,
        {", ".join(f"coalesce({aggregate}(y) FILTER (month = {month}), 0) AS m{month}" for month in range(12))}
    FROM dated GROUP BY year"""
    for measure, aggregate in (("total", "sum"), ("mean", "avg"))
)


def months_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months with positive net sales for each shop-item pair."""
    return profiling.months_with_sales(monthly_sales_raw(spark, data_dir))


MONTHS_WITH_SALES_SQL = (
    f"WITH {OBSERVED_CTES} SELECT shop_id, item_id, months_sold FROM observed_pairs"
)


def intermittency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the number of months with sales per shop-item pair."""
    return profiling.intermittency_percentiles(monthly_sales_raw(spark, data_dir))


def _percentiles_sql(column: str, quantiles: dict[str, float]) -> str:
    return ", ".join(
        f"quantile_cont({column}, {quantile}::DOUBLE) AS {alias}"
        for alias, quantile in quantiles.items()
    )


INTERMITTENCY_PERCENTILES_SQL = f"""
WITH {OBSERVED_CTES}
SELECT count(*) AS n_pairs, {_percentiles_sql("months_sold", profiling.INTERMITTENCY_LEVELS)} FROM observed_pairs"""


def recency_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months since each pair's last sale, to identify dormant stock."""
    sales = tables.daily_sales(spark, data_dir).filter(has_pair_month())
    return profiling.recency_snapshot(
        profiling.monthly_sales_raw(sales), last_block(sales)
    )


RECENCY_SNAPSHOT_SQL = f"WITH {OBSERVED_CTES} SELECT shop_id, item_id, last_sale_month, recency FROM idle_pairs"


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of unclipped demand per month, to show the effect of the units cap."""
    return profiling.monthly_percentiles(monthly_sales_raw(spark, data_dir))


MONTHLY_PERCENTILES_SQL = f"""
WITH {OBSERVED_CTES}
SELECT date_block_num, count(*) AS n_pairs, {_percentiles_sql("net", profiling.MONTHLY_LEVELS)}
FROM observed GROUP BY ALL"""


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of unclipped demand per month (0.1% rank error within each month)."""
    return profiling.estimated_monthly_percentiles(monthly_sales_raw(spark, data_dir))


def observed_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's monthly units with those of its previous observed month, to assess autocorrelation."""
    return profiling.observed_lag_pairs(monthly_sales_raw(spark, data_dir))


OBSERVED_LAG_PAIRS_SQL = f"""
WITH {OBSERVED_CTES}
SELECT date_block_num, shop_id, item_id, least(y, 5) AS units,
    lag(least(y, 5)) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS previous_units
FROM observed QUALIFY previous_units IS NOT NULL"""


def demand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of monthly demand, months with sales per pair, and months since the last sale."""
    return profiling.demand_histograms(
        materialize(monthly_sales_raw(spark, data_dir).drop(PRICE), "monthly")
    )


DEMAND_HISTOGRAMS_SQL = f"""
WITH {OBSERVED_CTES},
measures AS (
    SELECT 'units' AS measure, y AS v, 50 AS bins FROM observed
    UNION ALL SELECT 'months_sold', months_sold, 40 FROM observed_pairs
    UNION ALL SELECT 'recency', {clip_sql("recency", 0, 24)}, 25 FROM idle_pairs)
{histogram_sql("FROM measures", "measure")}"""
