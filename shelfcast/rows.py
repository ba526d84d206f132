"""DataFrame helpers for creating, exploding, aggregating and assigning IDs to rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROW_ID = "row_id"

RowSpec = Mapping[str, Any]
"""Mapping from column name to a Column expression or literal value."""


def _to_struct_array(specs: Iterable[RowSpec]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in spec.items()))
            for spec in specs
        )
    )


def explode_rows(specs: Iterable[RowSpec]) -> Column:
    """Return a ``select`` expression that explodes each input row into one output row per spec."""
    return F.inline(_to_struct_array(specs))


def aggregate_to_rows(
    df: DataFrame, specs: Iterable[RowSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per spec and group.

    Without ``by``, every spec produces a row even when ``df`` is empty.
    """
    return (
        df.groupBy(*by)
        .agg(_to_struct_array(specs).alias("rows"))
        .select(*by, F.inline("rows"))
    )


def collect_aggregates(df: DataFrame, *aggregates: Column) -> Row:
    """Collect global aggregates to the driver, for use as literals in a later plan."""
    return df.agg(*aggregates).collect()[0]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from Python rows, so the planner knows its size and no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from one JSON literal. ``lit`` creates an expression per element, which is slow for long lists."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` column to distinguish duplicate rows.

    Sorting within partitions keeps the IDs deterministic across task retries, regardless of input order. Random IDs
    could send a row to a different partition on retry, causing data loss or duplicates.
    """
    return df.sortWithinPartitions(df.columns).withColumn(
        ROW_ID, F.monotonically_increasing_id()
    )
