"""Ingest raw files into typed tables and audit rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import REQUEST_COLUMNS, SALE_DATE, SALES_NUMBERS
from shelfcast.operators.cleaning import (
    DROP_REASONS,
    clean_sales,
    filter_complete_requests,
    drop_reason,
    with_sale_day,
)
from shelfcast.settings import SalesLimits
from shelfcast.sources.csv_files import (
    FILE_ID,
    LINE_NO,
    LINE_TEXT,
    REQUESTS_LAYOUT,
    SALES_LAYOUT,
    CsvLines,
    is_record,
    read_records,
)
from shelfcast.sources.storage import freeing_scratch, replace_table


@freeing_scratch()
def ingest_sales_csv(
    spark: SparkSession, csv_path: str, table: str, limits: SalesLimits = SalesLimits()
) -> DataFrame:
    """Overwrite ``table`` with the valid sales records, including their source file and line number."""
    records = read_records(spark, csv_path, SALES_LAYOUT)
    return replace_table(
        clean_sales(records, limits).select(
            FILE_ID, LINE_NO, SALE_DATE, *SALES_NUMBERS
        ),
        table,
    )


@freeing_scratch()
def ingest_requests_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Overwrite ``table`` with the complete request records, including their source file and line number."""
    records = read_records(spark, csv_path, REQUESTS_LAYOUT)
    return replace_table(
        filter_complete_requests(records).select(FILE_ID, LINE_NO, *REQUEST_COLUMNS),
        table,
    )


def audit_sales_load(
    files: CsvLines, quarantine: str, limits: SalesLimits = SalesLimits()
) -> DataFrame:
    """Overwrite ``quarantine`` with rejected records and their drop reasons, and return per-file counts by outcome.

    Rejection counts come from the written quarantine table, so they always match it and no line is parsed twice.
    """
    classified = files.records().select(
        FILE_ID, LINE_NO, LINE_TEXT, drop_reason(limits).alias("reason")
    )
    rejected = replace_table(classified.filter(F.col("reason").isNotNull()), quarantine)
    lines = files.lines.select(FILE_ID, is_record().alias("is_record"))
    return (
        lines.unionByName(rejected.select(FILE_ID, "reason"), allowMissingColumns=True)
        .groupBy(FILE_ID)
        .agg(
            F.count_if("is_record").alias("n_records"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                for reason in DROP_REASONS
            ),
            (F.count_if("is_record") - F.count("reason")).alias("n_kept"),
        )
    )


def store_clean_sales(
    sales: DataFrame, table: str, limits: SalesLimits = SalesLimits()
) -> DataFrame:
    """Overwrite ``table`` with cleaned sales and their parsed dates, ready for modelling."""
    return replace_table(with_sale_day(clean_sales(sales, limits)), table)
