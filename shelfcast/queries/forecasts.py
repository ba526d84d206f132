"""Forecast queries that require no training, based on last month's units or external scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.monthly import collect_distinct_blocks
from shelfcast.operators.submission import (
    join_forecasts_to_requests,
    last_month_forecasts,
    get_latest_forecasts,
)
from shelfcast.plans.current_forecasts import CurrentForecasts
from shelfcast.queries.sql import SCORE_CTES, panel_ctes_sql
from shelfcast.sources import tables
from shelfcast.sources.forecast_csv import read_forecast_csv, write_forecast_csv
from shelfcast.sources.storage import create_scratch_folder


def _round_trip_submission(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    path = f"{create_scratch_folder(requests.sparkSession, 'submission')}/forecast"
    write_forecast_csv(join_forecasts_to_requests(requests, forecasts), path)
    return read_forecast_csv(requests.sparkSession, path)


def naive_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submission CSV for all requests from last month's units, as a fallback when no model is available."""
    requests = tables.forecast_requests(spark, data_dir)
    return _round_trip_submission(
        requests,
        last_month_forecasts(
            clean_sales(tables.daily_sales(spark, data_dir)), requests
        ),
    )


LAST_MONTH_SUBMISSION_SQL = f"""
WITH {panel_ctes_sql()}
SELECT id, coalesce(y, 0) AS item_cnt_month
FROM forecast_requests LEFT JOIN (FROM panel WHERE split = 'valid') USING (shop_id, item_id)"""


def scored_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submission CSV for all requests from the latest month of external scores."""
    return _round_trip_submission(
        tables.forecast_requests(spark, data_dir),
        get_latest_forecasts(tables.outside_scores(spark, data_dir)),
    )


SCORED_SUBMISSION_SQL = f"""
WITH {SCORE_CTES}
SELECT id, coalesce(yhat, 0) AS item_cnt_month
FROM forecast_requests LEFT JOIN latest_scores USING (shop_id, item_id)"""


def current_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores into an empty table one month at a time and return the latest valid forecast for each pair."""
    scores = tables.outside_scores(spark, data_dir)
    table = CurrentForecasts(spark, create_scratch_folder(spark, "current-forecasts"))
    for block in collect_distinct_blocks(scores):
        table.merge(scores.filter(F.col(BLOCK) == block))
    return table.read()


CURRENT_FORECASTS_SQL = f"""
WITH {SCORE_CTES}
SELECT shop_id, item_id, date_block_num, yhat FROM scores WHERE yhat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num DESC) = 1"""
