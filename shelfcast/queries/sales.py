"""Queries for cleaned sales, monthly demand and incrementally upserted tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LOADED_AT
from shelfcast.operators import intermittent, monthly
from shelfcast.operators.cleaning import clean_sales
from shelfcast.plans.feature_refresh import HistoryTable
from shelfcast.plans.ingest import audit_sales_load, store_clean_sales
from shelfcast.plans.monthly_table import MonthlyTable, compute_batch_cutoffs
from shelfcast.queries.sql import (
    IS_VALID_SALE_SQL,
    RECORD_CTES,
    SALE_DAY_SQL,
    clip_sql,
    monthly_ctes_sql,
    panel_ctes_sql,
)
from shelfcast.rows import collect_aggregates
from shelfcast.sources import tables
from shelfcast.sources.storage import create_scratch_folder

NUM_BATCHES = 3
REFRESH_AFTER = timedelta(days=60)


def sales_csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archived sales file's records by validation outcome and quarantine the rejected records."""
    return audit_sales_load(
        tables.sales_csv(spark, data_dir),
        f"{create_scratch_folder(spark, 'audit')}/quarantine",
    )


SALES_CSV_LOAD_AUDIT_SQL = f"""
WITH {RECORD_CTES},
judged AS (
    SELECT file_id, CASE
        WHEN {IS_VALID_SALE_SQL} THEN 'kept'
        WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL OR item_price IS NULL OR item_cnt_day IS NULL
            THEN 'incomplete'
        WHEN item_price < 0 OR item_price >= 100000 THEN 'price' ELSE 'units' END AS outcome
    FROM sales_records)
SELECT file_id, count(outcome) AS n_records, count(*) FILTER (outcome = 'incomplete') AS n_incomplete,
    count(*) FILTER (outcome = 'price') AS n_bad_price, count(*) FILTER (outcome = 'units') AS n_bad_units,
    count(*) FILTER (outcome = 'kept') AS n_kept
FROM (SELECT DISTINCT file_id FROM sales_csv) LEFT JOIN judged USING (file_id) GROUP BY ALL"""


def clean_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid daily sales with parsed dates and return the stored table."""
    return store_clean_sales(
        tables.daily_sales(spark, data_dir),
        f"{create_scratch_folder(spark, 'clean')}/sales",
    )


CLEAN_DAILY_SALES_SQL = f"""
SELECT {SALE_DAY_SQL} AS sale_day, date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM daily_sales WHERE {IS_VALID_SALE_SQL}"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales into clipped units and mean price by month, shop and item."""
    return monthly.monthly_sales(clean_sales(tables.daily_sales(spark, data_dir)))


MONTHLY_SALES_SQL = f"""
WITH {monthly_ctes_sql()} SELECT date_block_num, shop_id, item_id, y AS item_cnt_month, price_mean FROM monthly"""


def global_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand statistics across all shops and items, keyed by the following month."""
    return monthly.global_month_stats(monthly_sales(spark, data_dir))


GLOBAL_MONTH_STATS_SQL = f"""
WITH {monthly_ctes_sql()}
SELECT date_block_num + 1 AS date_block_num, avg(y) AS global_mean, sum(y) AS global_sum, count(*) AS global_pairs
FROM monthly GROUP BY 1"""


def item_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's monthly mean demand, shop count and mean price, keyed by the following month."""
    return monthly.item_month_stats(monthly_sales(spark, data_dir))


ITEM_MONTH_STATS_SQL = f"""
WITH {monthly_ctes_sql()}
SELECT date_block_num + 1 AS date_block_num, item_id, avg(y) AS item_mean, count(DISTINCT shop_id) AS item_shops,
    avg(price_mean) AS item_price_mean
FROM monthly GROUP BY 1, 2"""


def shop_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's monthly mean demand and distinct item count, keyed by the following month."""
    return monthly.shop_month_stats(monthly_sales(spark, data_dir))


SHOP_MONTH_STATS_SQL = f"""
WITH {monthly_ctes_sql()}
SELECT date_block_num + 1 AS date_block_num, shop_id, avg(y) AS shop_mean, count(DISTINCT item_id) AS shop_items
FROM monthly GROUP BY 1, 2"""


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair's demand as smooth, erratic, intermittent or lumpy to indicate its forecastability."""
    valid_sales = clean_sales(tables.daily_sales(spark, data_dir))
    return intermittent.classify_demand_patterns(
        monthly.monthly_sales(valid_sales), monthly.last_block(valid_sales)
    )


DEMAND_PATTERNS_SQL = f"""
WITH {monthly_ctes_sql()},
selling AS (SELECT *, (SELECT last_block FROM horizon) - date_block_num AS age FROM monthly WHERE y > 0)
SELECT shop_id, item_id, count(*) AS months_sold, (max(age) + 1) / count(*) AS mean_interval,
    var_pop(y) / avg(y) ** 2 AS size_cv2,
    ['smooth', 'erratic', 'intermittent', 'lumpy'][
        1 + (round(size_cv2, 12) >= 0.49)::INT + 2 * (mean_interval >= 1.32)::INT] AS pattern
FROM selling GROUP BY 1, 2"""


def monthly_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly demand table from scratch by upserting batches of sales in load order."""
    sales = tables.daily_sales(spark, data_dir)
    table = MonthlyTable(spark, create_scratch_folder(spark, "monthly-table"))
    table.catch_up(sales, compute_batch_cutoffs(sales, NUM_BATCHES))
    return table.read()


MONTHLY_TOTALS_SQL = f"""
SELECT date_block_num, shop_id, item_id, count(*) AS n_rows, sum(item_cnt_day) AS net_units,
    {clip_sql("sum(item_cnt_day)")} AS item_cnt_month, avg(item_price) AS price_mean
FROM daily_sales WHERE {IS_VALID_SALE_SQL} GROUP BY ALL"""


def late_sales_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history features as of just over 60 days before the latest load, refresh them and return changed rows."""
    sales = tables.daily_sales(spark, data_dir)
    requests = tables.forecast_requests(spark, data_dir)
    max_loaded_at = collect_aggregates(sales, F.max(LOADED_AT))[0] or datetime.now()
    table = HistoryTable(spark, create_scratch_folder(spark, "history-table"))
    table.rebuild(sales, requests, max_loaded_at - REFRESH_AFTER - timedelta.resolution)
    return table.refresh(sales, requests, max_loaded_at)


def _history_rows_sql(sales_table: str) -> str:
    return f"""(
    WITH {panel_ctes_sql(sales_table)}
    SELECT date_block_num, shop_id, item_id, y, lag(y, 1, 0) OVER series AS cnt_lag_1,
        lag(y, 12, 0) OVER series AS cnt_lag_12,
        coalesce(sum(y) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS sum_6,
        (sum((y > 0)::INT) OVER series - (y > 0)::INT)::INT AS sold_cum_lag1
    FROM panel WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_block_num))"""


CHANGED_HISTORY_ROWS_SQL = f"""
WITH early_sales AS (
    SELECT * FROM daily_sales WHERE loaded_at < (SELECT max(loaded_at) - INTERVAL 60 DAY FROM daily_sales)),
stored AS {_history_rows_sql("early_sales")},
fresh AS {_history_rows_sql("daily_sales")}
SELECT date_block_num, shop_id, item_id, CASE WHEN stored.y IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    changed.y, changed.cnt_lag_1, changed.cnt_lag_12, changed.sum_6, changed.sold_cum_lag1
FROM (FROM fresh EXCEPT FROM stored) AS changed LEFT JOIN stored USING (date_block_num, shop_id, item_id)"""
