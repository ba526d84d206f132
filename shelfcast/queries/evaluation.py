"""Evaluation queries for external forecast scores and the simple baselines they are compared against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.columns import FORECAST, LABEL
from shelfcast.functions.forecasts import hurdle_forecast, naive_forecast
from shelfcast.functions.numeric import clip_units
from shelfcast.operators import evaluation
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.intermittent import SMOOTHING_METHODS, smoothing_forecasts
from shelfcast.operators.panel import DemandInputs
from shelfcast.operators.submission import get_valid_forecasts
from shelfcast.queries.features import feature_ctes_sql
from shelfcast.queries.sql import SCORE_CTES, VALIDATION_CTES, clip_sql, histogram_sql
from shelfcast.sources import tables
from shelfcast.sources.storage import materialize

_MODEL_COMPARISON_CTES = f"""{VALIDATION_CTES},
forecasts AS (
    SELECT 'hurdle' AS model, y, yhat FROM scored WHERE yhat IS NOT NULL
    UNION ALL SELECT 'baseline', y, {clip_sql("baseline")} FROM scored WHERE baseline IS NOT NULL)"""


def _load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(tables.daily_sales(spark, data_dir))


def _load_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.validation_scores(
        tables.outside_scores(spark, data_dir), _load_clean_sales(spark, data_dir)
    )


def validation_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid hurdle forecasts for the last month with sales, joined to that month's actuals."""
    return get_valid_forecasts(_load_validation_scores(spark, data_dir))


def _model_forecast_columns() -> dict[str, Column]:
    return {"hurdle": hurdle_forecast(), "baseline": clip_units("baseline")}


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hurdle, single-stage baseline and naive lag-1 forecasts on pairs that have all three."""
    scored_df = _load_validation_scores(spark, data_dir).dropna(
        subset=["p", "mu", "baseline"]
    )
    return evaluation.forecast_accuracy(
        scored_df, _model_forecast_columns() | {"lag_1": naive_forecast()}
    )


FORECAST_ACCURACY_SQL = f"WITH {VALIDATION_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e) AS bias, stddev_pop(e) AS sigma
    FROM (SELECT y - {forecast} AS e FROM scored WHERE yhat IS NOT NULL AND baseline IS NOT NULL)"""
    for model, forecast in (
        ("hurdle", "yhat"),
        ("baseline", clip_sql("baseline")),
        ("lag_1", "on_hand"),
    )
)


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stage metrics: log loss for the sale probability and RMSE for the units estimate."""
    return evaluation.stage_metrics(_load_validation_scores(spark, data_dir))


STAGE_METRICS_SQL = f"""
WITH {VALIDATION_CTES}
SELECT count(p) AS n_sale,
    avg(-ln(greatest(CASE WHEN y > 0 THEN p ELSE 1 - p END, 1e-15))) FILTER (p IS NOT NULL) AS log_loss,
    count(mu) FILTER (y > 0) AS n_units, sqrt(avg((mu - y) ** 2) FILTER (y > 0)) AS units_rmse
FROM scored"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum of each stage's scores by month."""
    return evaluation.score_summary(tables.outside_scores(spark, data_dir))


SCORE_SUMMARY_SQL = f"""
WITH {SCORE_CTES}
SELECT date_block_num, count(*) AS n, min(p) AS p_min, avg(p) AS p_mean, max(p) AS p_max,
    min(mu) AS mu_min, avg(mu) AS mu_mean, max(mu) AS mu_max
FROM scores GROUP BY ALL"""


def decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean forecast with mean actual demand by forecast decile, for the hurdle and baseline models."""
    scored_df = materialize(
        _load_validation_scores(spark, data_dir).select(LABEL, "p", "mu", "baseline"),
        "scores",
    )
    return evaluation.decile_calibration(scored_df, _model_forecast_columns())


DECILE_CALIBRATION_SQL = f"""
WITH {_MODEL_COMPARISON_CTES},
sorted AS (SELECT model, list(yhat ORDER BY yhat) AS v FROM forecasts GROUP BY ALL),
tenths AS (SELECT *, unnest(range(11)) * (len(v) - 1) AS t FROM sorted),
edges AS (
    SELECT model, list(DISTINCT v[t // 10 + 1] + (v[(t + 9) // 10 + 1] - v[t // 10 + 1]) * (t % 10 / 10)) AS edges
    FROM tenths GROUP BY ALL)
SELECT model, greatest(len(list_filter(edges, lambda edge: edge < yhat)) - 1, 0)::INT AS decile,
    count(*) AS n, avg(y) AS y_mean, avg(yhat) AS yhat_mean
FROM forecasts JOIN edges USING (model) GROUP BY 1, 2"""


def approx_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hurdle forecast calibration using approximate deciles from a single-pass quantile sketch."""
    scored_df = materialize(
        validation_forecasts(spark, data_dir).select(LABEL, FORECAST), "scores"
    )
    return evaluation.estimated_decile_calibration(scored_df)


def tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the hurdle and baseline models under-forecast the high-demand tail."""
    return evaluation.tail_report(
        _load_validation_scores(spark, data_dir), _model_forecast_columns()
    ).drop("bias", "rmse")


TAIL_REPORT_SQL = f"WITH {_MODEL_COMPARISON_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, {threshold} AS thr, count(*) AS n, avg(y) AS mean_y, avg(yhat) AS mean_yhat
    FROM forecasts WHERE forecasts.model = '{model}' AND y >= {threshold}"""
    for model in ("hurdle", "baseline")
    for threshold in evaluation.TAIL_THRESHOLDS
)


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's forecast and residual, for diagnosing bias and ceiling effects."""
    return evaluation.residuals(validation_forecasts(spark, data_dir))


FORECAST_RESIDUALS_SQL = f"""
WITH {VALIDATION_CTES} SELECT shop_id, item_id, y, yhat, y - yhat AS residual FROM scored WHERE yhat IS NOT NULL"""


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the hurdle forecast residuals."""
    scored_df = materialize(
        validation_forecasts(spark, data_dir).select(LABEL, FORECAST), "scores"
    )
    return evaluation.residual_histogram(scored_df)


RESIDUAL_HISTOGRAM_SQL = f"WITH {VALIDATION_CTES} {histogram_sql('SELECT y - yhat AS v, 80 AS bins FROM scored')}"


def shop_month_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by shop and month, and flag whether RMSE is below the five-unit target."""
    forecasts = get_valid_forecasts(tables.outside_scores(spark, data_dir))
    return evaluation.shop_month_accuracy(forecasts, _load_clean_sales(spark, data_dir))


SHOP_MONTH_ACCURACY_SQL = f"""
WITH {VALIDATION_CTES}
SELECT date_block_num, shop_id, count(*) AS n, sum(y) AS actual_units, sum(yhat) AS forecast_units,
    sqrt(avg((y - yhat) ** 2)) AS rmse, rmse < 5 AS meets_goal
FROM compared WHERE yhat IS NOT NULL AND date_block_num <= (SELECT last_block FROM horizon) GROUP BY 1, 2"""


def accuracy_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by months since the last sale, including pairs that have never sold."""
    forecasts = get_valid_forecasts(tables.outside_scores(spark, data_dir))
    return evaluation.accuracy_by_recency(forecasts, _load_clean_sales(spark, data_dir))


ACCURACY_BY_RECENCY_SQL = f"""
WITH {VALIDATION_CTES},
last_sales AS (
    SELECT shop_id, item_id, max(date_block_num) AS last_sale FROM monthly
    WHERE y > 0 AND date_block_num >= 0 AND date_block_num < (SELECT last_block FROM horizon) GROUP BY ALL)
SELECT least(coalesce(date_block_num - last_sale, 99), 99) AS recency, count(*) AS n, avg(y) AS mean_y,
    avg(yhat) AS mean_yhat, sqrt(avg((y - yhat) ** 2)) AS rmse
FROM scored LEFT JOIN last_sales USING (shop_id, item_id) WHERE yhat IS NOT NULL GROUP BY 1"""


def simple_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive, moving-average and seasonal naive forecasts for each historical month."""
    demand = DemandInputs.of(
        tables.daily_sales(spark, data_dir), tables.forecast_requests(spark, data_dir)
    )
    return evaluation.simple_forecast_backtest(demand)


SIMPLE_FORECAST_BACKTEST_SQL = f"""
WITH {feature_ctes_sql()},
tried AS (
    UNPIVOT (
        SELECT date_block_num, y, cnt_lag_1 AS lag_1, cnt_lag_12 AS lag_12, mean_3, mean_6
        FROM features WHERE date_block_num > 0 AND split <> 'test')
    ON lag_1, lag_12, mean_3, mean_6 INTO NAME method VALUE yhat)
SELECT date_block_num, method, count(*) AS n, sqrt(avg((y - yhat) ** 2)) AS rmse, avg(y - yhat) AS bias
FROM tried GROUP BY ALL"""


def smoothing_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exponential smoothing and Croston variants on the last month, across all requested pairs."""
    demand = DemandInputs.of(
        tables.daily_sales(spark, data_dir), tables.forecast_requests(spark, data_dir)
    )
    forecasts = smoothing_forecasts(demand.pairs, demand.monthly, demand.last_block)
    scored_df = evaluation.with_actuals(
        forecasts, _load_clean_sales(spark, data_dir), demand.last_block
    )
    return evaluation.forecast_accuracy(
        scored_df, {method: method for method in SMOOTHING_METHODS}
    )
