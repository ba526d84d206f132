"""Streaming file sources for landing folders, with helpers for starting queries on them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shelfcast.sources.csv_files import LINE_TEXT
from shelfcast.sources.tables import DAILY_SALES_SCHEMA, REQUESTS_SCHEMA

UNLIMITED_FILE_AGE = "365000d"
"""By default Spark skips files a week older than the newest, which would drop backfills with preserved timestamps."""


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads files from a landing folder.

    With a trigger ``interval`` such as "5 minutes", the query keeps polling. Without one, it processes all available
    files and stops, which suits scheduled runs. ``files_per_batch`` splits a backlog into smaller micro-batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def with_state_stores(self, n_partitions: int) -> FileStreamSource:
        """Return a copy in a new session whose queries use ``n_partitions`` shuffle partitions and state stores."""
        session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll | {"spark.sql.shuffle.partitions": n_partitions}
        ).items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        return replace(self, spark=session)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def sales(self) -> DataFrame:
        """Read the folder's Parquet files as a stream of daily sales."""
        return self._reader().schema(DAILY_SALES_SCHEMA).parquet(self.folder)

    def requests(self) -> DataFrame:
        """Read the folder's Parquet files as a stream of forecast requests."""
        return self._reader().schema(REQUESTS_SCHEMA).parquet(self.folder)

    def lines(self) -> DataFrame:
        """Read the folder's text files as a stream of lines."""
        return self._reader().text(self.folder).toDF(LINE_TEXT)

    def writer(self, stream: DataFrame, output_dir: str) -> DataStreamWriter:
        """Create a stream writer with this source's trigger and a checkpoint location under ``output_dir``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        output_dir: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID."""
        return (
            self.writer(stream, output_dir)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )
