"""Schemas and readers for the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one document per row."""
    return _read_table(spark, data_dir, "documents")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return _read_table(spark, data_dir, "pages")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return _read_table(spark, data_dir, "benchmark")
