"""Input table schemas and readers. Each table is stored in the data folder as a ``NAME.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import REQUEST_COLUMNS
from shelfcast.functions.numeric import finite_or_null
from shelfcast.sources.csv_files import (
    REQUESTS_LAYOUT,
    SALES_LAYOUT,
    CsvLines,
    read_complete_records,
    read_records,
)

SALES_SCHEMA = "sale_date string, date_block_num int, shop_id bigint, item_id bigint, item_price double, item_cnt_day double"
DAILY_SALES_SCHEMA = f"{SALES_SCHEMA}, loaded_at timestamp_ntz"
REQUESTS_SCHEMA = "id bigint, shop_id bigint, item_id bigint"
SCORES_SCHEMA = "date_block_num int, shop_id bigint, item_id bigint, p double, mu double, baseline double"
CSV_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
    "outside_scores": SCORES_SCHEMA,
    "sales_csv": CSV_LINES_SCHEMA,
    "requests_csv": CSV_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily sales records per shop and item. Negative units are returns."""
    return _read_table(spark, data_dir, "daily_sales")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw forecast requests, one per row."""
    return _read_table(spark, data_dir, "forecast_requests")


def outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an external forecaster's scores, one row per month and shop-item pair."""
    return read_scores(spark, table_path(data_dir, "outside_scores"))


def sales_csv(spark: SparkSession, data_dir: str) -> CsvLines:
    """Read the archive of received sales files, one row per line."""
    return CsvLines(_read_table(spark, data_dir, "sales_csv"), SALES_LAYOUT)


def requests_csv(spark: SparkSession, data_dir: str) -> CsvLines:
    """Read the archive of received request files, one row per line."""
    return CsvLines(_read_table(spark, data_dir, "requests_csv"), REQUESTS_LAYOUT)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read sales for modeling, as Parquet if ``path`` ends in ``.parquet`` and as CSV otherwise."""
    if _is_parquet_path(path):
        return spark.read.schema(SALES_SCHEMA).parquet(path)
    return read_complete_records(spark, path, SALES_LAYOUT)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests, including incomplete ones, as Parquet if ``path`` ends in ``.parquet`` and as CSV otherwise."""
    if _is_parquet_path(path):
        return spark.read.schema(REQUESTS_SCHEMA).parquet(path)
    return read_records(spark, path, REQUESTS_LAYOUT).select(REQUEST_COLUMNS)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read stage scores per month and shop-item pair, replacing NaN and infinite scores with null."""
    scores = spark.read.schema(SCORES_SCHEMA).parquet(path)
    return scores.withColumns(
        {name: finite_or_null(name) for name in ("p", "mu", "baseline")}
    )
