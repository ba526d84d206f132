"""Queries for the dense panel, individual feature groups and the full feature matrix."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.columns import FEATURE_COLUMNS, PAIR_MONTH
from shelfcast.functions import demand as derived
from shelfcast.functions.calendar import calendar_features, cyclic_month
from shelfcast.operators import drift, features, panel, prices
from shelfcast.operators.cleaning import clean_sales, requested_pairs
from shelfcast.operators.history import LAGS, with_history
from shelfcast.operators.monthly import last_block, monthly_sales
from shelfcast.plans.forecasting import prepare_forecast_month
from shelfcast.queries.sql import monthly_ctes_sql, panel_ctes_sql
from shelfcast.rows import create_local_df
from shelfcast.settings import FeatureSettings
from shelfcast.sources import tables
from shelfcast.sources.feature_tables import MANIFEST_SCHEMA, FeatureTables, Manifest
from shelfcast.sources.storage import create_scratch_folder

PRIOR_MONTH_COLUMNS = features.CHAIN_STATS + features.ITEM_STATS + features.SHOP_STATS
PRICE_COLUMNS = [
    "log_price_last",
    "item_log_price_mean",
    "price_gap_item",
    "price_missing_last",
]
LAG_TREND_COLUMNS = [
    *map(derived.lag_name, LAGS),
    "trend_1_3",
    "trend_1_12",
    "ratio_1_12",
]
TRAILING_COLUMNS = [
    "sum_3",
    "mean_3",
    "std_3",
    "max_3",
    "sum_6",
    "mean_6",
    "std_6",
    "max_6",
]
INTERMITTENCY_COLUMNS = [
    *("nz_3", "nz_6", "rate_6", "mean_nonzero_6", "interval_6", "active_1", "dead_6"),
    *("nz_6_count", "rate_6_count", "mean_nonzero_6_count", "interval_6_count"),
]
LIFETIME_COLUMNS = [
    "recency",
    "sold_cum_lag1",
    "never_sold_before",
    "sales_cum_lag1",
    "log_sales_cum_lag1",
]


def feature_ctes_sql(
    sales_table: str = "daily_sales", requests_table: str = "forecast_requests"
) -> str:
    """Return SQL for the panel CTEs and a ``features`` CTE with every column the feature queries return."""
    lags_sql = ", ".join(
        f"lag(y, {months}, 0) OVER series AS cnt_lag_{months}" for months in LAGS
    )
    trailing_sql = ", ".join(
        f"list_sum(last_{n}) AS sum_{n}, list_avg(last_{n}) AS mean_{n}, "
        f"list_stddev_pop(last_{n}) AS std_{n}, list_max(last_{n}) AS max_{n}"
        for n in (3, 6)
    )
    return f"""{panel_ctes_sql(sales_table, requests_table)},
cap AS (SELECT coalesce(quantile_cont(price_mean, 0.999), 0) AS price_cap FROM panel),
next_month AS (SELECT * REPLACE (date_block_num + 1 AS date_block_num) FROM monthly),
chain_stats AS (
    SELECT date_block_num, avg(y) AS global_mean, sum(y) AS global_sum, count(*) AS global_pairs
    FROM next_month GROUP BY ALL),
item_stats AS (
    SELECT date_block_num, item_id, avg(y) AS item_mean, count(*) AS item_shops, avg(price_mean) AS item_price_mean
    FROM next_month GROUP BY ALL),
shop_stats AS (
    SELECT date_block_num, shop_id, avg(y) AS shop_mean, count(*) AS shop_items FROM next_month GROUP BY ALL),
history AS (
    SELECT panel.*, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in PRIOR_MONTH_COLUMNS)}, {lags_sql},
        last_value(price_mean IGNORE NULLS) OVER earlier AS last_price,
        max(CASE WHEN y > 0 THEN date_block_num END) OVER earlier AS last_sale,
        count(CASE WHEN y > 0 THEN 1 END) OVER earlier::INT AS sold_cum_lag1,
        coalesce(sum(y) OVER earlier, 0) AS sales_cum_lag1
    FROM panel
    LEFT JOIN chain_stats USING (date_block_num)
    LEFT JOIN item_stats USING (date_block_num, item_id)
    LEFT JOIN shop_stats USING (date_block_num, shop_id)
    WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_block_num),
        earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
features AS (
    SELECT * REPLACE (CASE WHEN split <> 'test' THEN y END AS y),
        date_block_num % 12 AS month, date_block_num // 12 AS year,
        sin(pi() * month / 6) AS month_sin, cos(pi() * month / 6) AS month_cos,
        ln(1 + least(item_price_mean, price_cap)) AS item_log_price_mean,
        CASE WHEN last_price IS NULL THEN item_log_price_mean ELSE ln(1 + least(last_price, price_cap)) END
            AS log_price_last,
        log_price_last - item_log_price_mean AS price_gap_item, (last_price IS NULL)::INT AS price_missing_last,
        [cnt_lag_1, cnt_lag_2, cnt_lag_3] AS last_3, last_3 || [cnt_lag_4, cnt_lag_5, cnt_lag_6] AS last_6, {trailing_sql},
        len(list_filter(last_3, lambda units: units > 0))::INT AS nz_3,
        len(list_filter(last_6, lambda units: units > 0))::INT AS nz_6_count, least(nz_6_count, 1) AS nz_6,
        nz_6 / 6 AS rate_6, sum_6 / (nz_6 + 1e-6) AS mean_nonzero_6, 6 / (nz_6 + 1e-6) AS interval_6,
        nz_6_count / 6 AS rate_6_count, sum_6 / (nz_6_count + 1e-6) AS mean_nonzero_6_count,
        6 / (nz_6_count + 1e-6) AS interval_6_count, (cnt_lag_1 > 0)::INT AS active_1, 1 - nz_6 AS dead_6,
        cnt_lag_1 - cnt_lag_3 AS trend_1_3, cnt_lag_1 - cnt_lag_12 AS trend_1_12,
        cnt_lag_1 / (cnt_lag_12 + 1e-6) AS ratio_1_12,
        least(coalesce(date_block_num - last_sale, 99), 99) AS recency,
        (sold_cum_lag1 = 0)::INT AS never_sold_before, ln(1 + sales_cum_lag1) AS log_sales_cum_lag1
    FROM (SELECT *, (SELECT price_cap FROM cap) AS price_cap FROM history))"""


def _feature_group_sql(columns: list[str]) -> str:
    return f"WITH {feature_ctes_sql()} SELECT {', '.join(PAIR_MONTH + columns)} FROM features"


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.daily_sales(spark, data_dir), tables.forecast_requests(
        spark, data_dir
    )


def _build_history_features(
    spark: SparkSession,
    data_dir: str,
    feature_exprs: dict[str, Column],
    columns: list[str],
) -> DataFrame:
    history_df = with_history(
        panel.build_dense_panel(panel.DemandInputs.of(*_load_inputs(spark, data_dir)))
    )
    return history_df.withColumns(feature_exprs).select(*PAIR_MONTH, *columns)


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series with calendar features for each requested pair."""
    panel_df = panel.build_dense_panel(
        panel.DemandInputs.of(*_load_inputs(spark, data_dir))
    )
    return panel_df.withColumns(calendar_features() | cyclic_month())


DENSE_PANEL_SQL = f"""
WITH {feature_ctes_sql()}
SELECT date_block_num, shop_id, item_id, coalesce(y, 0) AS item_cnt_month, price_mean, month, year, month_sin, month_cos
FROM features"""


def hurdle_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's dataset split and the number of rows available to each model stage."""
    return panel.label_balance(panel.DemandInputs.of(*_load_inputs(spark, data_dir)))


LABEL_BALANCE_SQL = f"""
WITH {panel_ctes_sql()}
SELECT date_block_num, split, count(*) AS n_rows, CASE WHEN split <> 'test' THEN count(*) FILTER (y > 0) END AS n_sold,
    n_sold / n_rows AS sold_share, avg(y) FILTER (y > 0) AS mean_units_sold
FROM panel GROUP BY date_block_num, split"""


def _compute_price_cap(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    sales, requests = _load_inputs(spark, data_dir)
    cap = prices.price_cap(
        monthly_sales(clean_sales(sales)), requested_pairs(requests), settings
    )
    return create_local_df(spark, [astuple(cap)], "n_prices bigint, price_cap double")


def price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99.9th percentile of monthly prices for the requested pairs."""
    return _compute_price_cap(spark, data_dir, FeatureSettings())


PRICE_CAP_SQL = f"""
WITH {feature_ctes_sql()} SELECT count(price_mean) AS n_prices, (SELECT price_cap FROM cap) AS price_cap FROM panel"""


def approx_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price cap using a single-pass quantile sketch with at most 0.02% rank error."""
    return _compute_price_cap(spark, data_dir, FeatureSettings(estimate_price_cap=True))


def prior_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous month's chain, item and shop statistics for each panel row."""
    enriched_df = features.enriched_panel(
        panel.DemandInputs.stored(*_load_inputs(spark, data_dir))
    )
    return enriched_df.select(*PAIR_MONTH, *PRIOR_MONTH_COLUMNS)


PRIOR_MONTH_FEATURES_SQL = _feature_group_sql(PRIOR_MONTH_COLUMNS)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's last known log price and its difference from the item's log mean price across shops."""
    demand = panel.DemandInputs.stored(*_load_inputs(spark, data_dir))
    feature_exprs = derived.price_features(
        prices.price_cap(demand.monthly, demand.pairs).price_cap
    )
    return (
        features.panel_with_item_stats(demand)
        .withColumns(feature_exprs)
        .select(*PAIR_MONTH, *PRICE_COLUMNS)
    )


PRICE_FEATURES_SQL = _feature_group_sql(PRICE_COLUMNS)


def lag_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged demand and the quarterly and yearly trends for each panel row."""
    return _build_history_features(
        spark, data_dir, derived.trend_features(), LAG_TREND_COLUMNS
    )


LAG_TREND_FEATURES_SQL = _feature_group_sql(LAG_TREND_COLUMNS)


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling sum, mean, standard deviation and maximum of demand over the prior three and six months."""
    return _build_history_features(
        spark,
        data_dir,
        derived.trailing_stats(3) | derived.trailing_stats(6),
        TRAILING_COLUMNS,
    )


TRAILING_WINDOW_FEATURES_SQL = _feature_group_sql(TRAILING_COLUMNS)


def intermittency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent intermittency features based on the any-sale flag; ``*_count`` variants count months with sales."""
    count_exprs = {
        f"{name}_count": expr
        for name, expr in derived.intermittency_features(True).items()
    }
    feature_exprs = (
        derived.activity_flags() | derived.intermittency_features() | count_exprs
    )
    return _build_history_features(
        spark, data_dir, feature_exprs, INTERMITTENCY_COLUMNS
    )


INTERMITTENCY_FEATURES_SQL = _feature_group_sql(INTERMITTENCY_COLUMNS)


def sales_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months since the last sale and the pair's cumulative prior sales for each panel row."""
    return _build_history_features(
        spark, data_dir, derived.lifetime_features(), LIFETIME_COLUMNS
    )


SALES_HISTORY_FEATURES_SQL = _feature_group_sql(LIFETIME_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 47 model features, the label and the time-based split for each panel row."""
    return features.build_feature_matrix(
        panel.DemandInputs.stored(*_load_inputs(spark, data_dir))
    )


FEATURE_MATRIX_SQL = f"WITH {feature_ctes_sql()} SELECT {', '.join(FEATURE_COLUMNS)}, y, split FROM features"


def forecast_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scoring features for the forecast month only."""
    sales_path, requests_path = (
        tables.table_path(data_dir, name)
        for name in ("daily_sales", "forecast_requests")
    )
    return prepare_forecast_month(
        spark, sales_path, requests_path, create_scratch_folder(spark, "features")
    ).test_features()


FORECAST_MONTH_FEATURES_SQL = f"""
WITH {feature_ctes_sql()} SELECT {", ".join(FEATURE_COLUMNS)} FROM features WHERE split = 'test'"""


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature list and month bounds to a JSON manifest and read it back."""
    feature_tables = FeatureTables(spark, create_scratch_folder(spark, "features"))
    feature_tables.write_manifest(
        Manifest.for_history(
            last_block(clean_sales(tables.daily_sales(spark, data_dir)))
        )
    )
    return spark.read.json(feature_tables.manifest_path, schema=MANIFEST_SCHEMA)


FEATURE_MANIFEST_SQL = f"""
WITH {monthly_ctes_sql()}
SELECT {FEATURE_COLUMNS} AS feature_cols, last_block AS max_block, last_block + 1 AS test_block FROM horizon"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the validation and forecast months relative to the training set."""
    return drift.feature_drift(feature_matrix(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
WITH {feature_ctes_sql()},
cells AS (
    SELECT split, unnest({drift.MONITORED_FEATURES}) AS feature,
        unnest([{", ".join(f"{name}::DOUBLE" for name in drift.MONITORED_FEATURES)}]) AS x
    FROM features),
wanted AS (FROM unnest({drift.MONITORED_FEATURES}) AS names(feature), unnest(['valid', 'test']) AS splits(split)),
sides AS (
    SELECT wanted.*, x, cells.split = 'train' AS trains
    FROM wanted LEFT JOIN cells ON cells.feature = wanted.feature AND cells.split IN ('train', wanted.split)),
shares AS (
    SELECT *, sum(trains::INT) OVER up_to / nullif(sum(trains::INT) OVER whole, 0) AS train_share,
        sum((NOT trains)::INT) OVER up_to / nullif(sum((NOT trains)::INT) OVER whole, 0) AS own_share
    FROM sides
    WINDOW whole AS (PARTITION BY feature, split), up_to AS (PARTITION BY feature, split ORDER BY round(x, 6)))
SELECT feature, split, count(*) FILTER (NOT trains) AS n, count(*) FILTER (trains) AS n_train,
    avg(x) FILTER (NOT trains) AS mean_value, avg(x) FILTER (trains) AS train_mean,
    max(abs(own_share - train_share)) AS distance
FROM shares GROUP BY ALL"""
