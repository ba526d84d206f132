"""Helpers for building and inspecting small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.rows import create_local_df
from shelfcast.sources.tables import DAILY_SALES_SCHEMA, REQUESTS_SCHEMA, SCORES_SCHEMA


def make_sales_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a daily sales DataFrame from rows built by ``folders.sale``."""
    return create_local_df(spark, rows, DAILY_SALES_SCHEMA)


def make_requests_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a requests DataFrame from (id, shop, item) rows."""
    return create_local_df(spark, rows, REQUESTS_SCHEMA)


def make_scores_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a scores DataFrame from (month, shop, item, p, mu, baseline) rows."""
    return create_local_df(spark, rows, SCORES_SCHEMA)


def make_values_df(
    spark: SparkSession, values: Iterable, data_type: str = "double"
) -> DataFrame:
    """Create a DataFrame with a single column ``v``."""
    return create_local_df(spark, [(value,) for value in values], f"v {data_type}")


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, optionally sorted by the ``order_by`` columns."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column with nulls first."""
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's current physical plan without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("\n+- == Initial Plan ==")[0]
