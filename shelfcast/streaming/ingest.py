"""Streaming jobs that ingest incoming sales files and monitor their data quality."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import BLOCK, DAILY_UNITS, LOADED_AT
from shelfcast.operators.cleaning import (
    BAD_PRICE,
    BAD_UNITS,
    INCOMPLETE,
    clean_sales,
    drop_reason,
)
from shelfcast.settings import SalesLimits
from shelfcast.sources.csv_files import LINE_TEXT, SALES_LAYOUT, parse_lines
from shelfcast.sources.tables import SALES_SCHEMA
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.feeds import FileStreamSource

_QUALITY_SCHEMA = (
    "load_day date, n_rows bigint, n_incomplete bigint, n_outliers bigint, "
    "n_kept bigint, n_returns bigint, oldest_month int"
)


@dataclass(frozen=True)
class SalesCsvStream:
    """Appends valid sales CSV records to a Parquet table exactly once. Fields are matched by position, not header."""

    folder: str
    limits: SalesLimits = SalesLimits()

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query. Headers, blank lines and malformed records lack the five numeric fields, so
        cleaning drops them.
        """
        records = parse_lines(source.lines(), SALES_LAYOUT).drop(LINE_TEXT)
        writer = source.writer(clean_sales(records, self.limits), self.folder)
        return writer.format("parquet").start(f"{self.folder}/sales")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records from all committed batches."""
        return spark.read.schema(SALES_SCHEMA).parquet(f"{self.folder}/sales")


def compute_load_quality(
    sales: DataFrame, limits: SalesLimits = SalesLimits()
) -> DataFrame:
    """Count records by validation outcome per load day, with the return count and oldest month of the valid ones."""
    reason = F.col("reason")
    is_valid = reason.isNull()
    return (
        sales.withColumn("reason", drop_reason(limits))
        .groupBy(F.to_date(LOADED_AT).alias("load_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(reason == INCOMPLETE).alias("n_incomplete"),
            F.count_if(reason.isin(BAD_PRICE, BAD_UNITS)).alias("n_outliers"),
            F.count_if(is_valid).alias("n_kept"),
            F.count_if(is_valid & (F.col(DAILY_UNITS) < 0)).alias("n_returns"),
            F.min(F.when(is_valid, F.col(BLOCK))).alias("oldest_month"),
        )
    )


@dataclass(frozen=True)
class LoadQualityStream:
    """Maintains the ``compute_load_quality`` report. State is only one row per day, so it uses Spark's state store."""

    folder: str
    limits: SalesLimits = SalesLimits()

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query. Map-side aggregation means a few state stores are enough for any volume."""
        report = compute_load_quality(source.with_state_stores(4).sales(), self.limits)
        return source.for_each_batch(report, self.folder, self.apply, mode="complete")

    def apply(self, report: DataFrame, batch_id: int) -> None:
        """Publish the complete report as of this micro-batch."""
        table = self._table(report.sparkSession)
        if table.is_applied(batch_id):
            # The state store advances only when the batch is computed, so a replay must still be run.
            report.write.format("noop").mode("overwrite").save()
        else:
            table.replace_all(batch_id, report)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published report."""
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/quality", _QUALITY_SCHEMA)
