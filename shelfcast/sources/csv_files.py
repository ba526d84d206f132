"""Readers for raw sales and request CSV files.

Files are read as text lines and parsed afterwards. This preserves the raw text of malformed records for quarantine,
and lets files, streams and archive tables share one parser. A lines DataFrame has a ``line_text`` column and,
where position matters, ``file_id`` and ``line_no`` (1-based; line 1 is the header).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_PRICE,
    DAILY_UNITS,
    ITEM,
    REQUEST_ID,
    SALE_DATE,
    SHOP,
)
from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.parsing import parse_key, parse_number
from shelfcast.sources.storage import materialize

FILE_ID = "file_id"
LINE_NO = "line_no"
LINE_TEXT = "line_text"


@dataclass(frozen=True)
class CsvField:
    """Maps a lowercase CSV header name to its target column and data type."""

    header: str
    column: str
    data_type: str

    def convert(self, text: Column) -> Column:
        """Convert the text to the field's data type, returning null if it is empty or unparseable."""
        if self.data_type == "string":
            return F.nullif(text, F.lit(""))
        if self.data_type == "double":
            return parse_number(text)
        return parse_key(text, self.data_type)


CsvLayout = tuple[CsvField, ...]

SALES_LAYOUT: CsvLayout = (
    CsvField("date", SALE_DATE, "string"),
    CsvField("date_block_num", BLOCK, "int"),
    CsvField("shop_id", SHOP, "bigint"),
    CsvField("item_id", ITEM, "bigint"),
    CsvField("item_price", DAILY_PRICE, "double"),
    CsvField("item_cnt_day", DAILY_UNITS, "double"),
)
REQUESTS_LAYOUT: CsvLayout = (
    CsvField("id", REQUEST_ID, "bigint"),
    CsvField("shop_id", SHOP, "bigint"),
    CsvField("item_id", ITEM, "bigint"),
)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path``, each with its file path and the byte offset of its input split."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias(FILE_ID),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias(LINE_TEXT),
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add per-file line numbers while keeping large files split across tasks.

    IDs are consecutive within a split, and the line counts of the file's preceding splits give the offset. The input
    is materialized first because a second scan may produce different split boundaries.
    """
    split_keys = [FILE_ID, "split_start"]
    lines = materialize(df, "csv-lines")
    preceding_splits = (
        Window.partitionBy(FILE_ID)
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(F.min("line_id").alias("first_id"), F.count("*").alias("n_lines"))
        .select(
            *split_keys,
            (
                null_to_zero(F.sum("n_lines").over(preceding_splits))
                + 1
                - F.col("first_id")
            ).alias("shift"),
        )
    )
    with_offsets = lines.join(materialize(offsets, "csv-splits"), split_keys)
    data_columns = (name for name in df.columns if name not in (*split_keys, "line_id"))
    return with_offsets.select(
        FILE_ID, (F.col("line_id") + F.col("shift")).alias(LINE_NO), *data_columns
    )


def _with_line_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("line_id", F.monotonically_increasing_id())


def _parse_header_names() -> Column:
    """Parse the line into lowercase header names, stripping quotes and whitespace."""
    return F.split(F.trim(F.translate(F.lower(LINE_TEXT), '"\t', "  ")), " *, *")


def _is_header(layout: CsvLayout) -> Column:
    """Return whether a line is a header for ``layout``. The cheap underscore check short-circuits most records."""
    expected_names = sorted(field.header for field in layout)
    return F.col(LINE_TEXT).contains("_") & (
        F.sort_array(_parse_header_names()) == F.lit(expected_names)
    )


def detect_layout(spark: SparkSession, path: str, layout: CsvLayout) -> CsvLayout:
    """Reorder the fields of ``layout`` to match the headers of the files under ``path``.

    Files with conflicting field orders are rejected, since their records would be silently misparsed. A header after
    the first line is treated as a malformed record.
    """
    first_splits = _with_line_ids(
        _scan_lines(spark, path).filter(F.col("split_start") == 0)
    )
    header_names = F.when(
        _is_header(layout), F.array_join(_parse_header_names(), ",")
    ).alias("names")
    first_occurrences = first_splits.groupBy(FILE_ID, header_names).agg(
        F.min("line_id").alias("line_id")
    )
    first_lines = first_occurrences.groupBy(FILE_ID).agg(
        F.min_by("names", "line_id").alias("names")
    )
    header_rows = first_lines.select("names").distinct().collect()
    headers = sorted(row.names for row in header_rows if row.names)
    if not header_rows:
        return layout
    if not headers:
        raise ValueError(
            f"no file in {path} has the header {','.join(field.header for field in layout)}"
        )
    if len(headers) > 1:
        raise ValueError(
            f"all files in {path} must order their fields alike; found {' and '.join(headers)}"
        )
    return tuple(
        sorted(layout, key=lambda field: headers[0].split(",").index(field.header))
    )


def _numeric_columns(layout: CsvLayout) -> list[str]:
    return [field.column for field in layout if field.data_type != "string"]


def parse_lines(
    lines: DataFrame, layout: CsvLayout, as_written: bool = False
) -> DataFrame:
    """Add one typed column per field. Missing fields are null; extra fields make the whole record null.

    If ``as_written`` is set, also add a struct of that name with the numeric values, without truncating months and IDs.
    """
    text = F.col(LINE_TEXT)
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, '"[^"]*+"', "")
    ).otherwise(text)
    n_commas = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    schema = ", ".join(f"{field.column} string" for field in layout)
    raw_fields = F.from_csv(
        F.when(n_commas < len(layout), text), schema, {"escape": '"'}
    )
    typed_fields = F.struct(
        *(
            field.convert(F.col("fields")[field.column]).alias(field.column)
            for field in layout
        )
    )
    if as_written:
        numeric_fields = (
            parse_number(F.col("fields")[name]).alias(name)
            for name in _numeric_columns(layout)
        )
        typed_fields = typed_fields.withField("as_written", F.struct(*numeric_fields))
    # Generators block predicate pushdown. With plain projections, each filter condition would re-parse the line.
    parsed = lines.withColumn("fields", F.explode(F.array(raw_fields)))
    return parsed.select(*lines.columns, F.inline(F.array(typed_fields)))


def is_record() -> Column:
    """Return whether a numbered line is a data record, i.e. neither the file's header nor blank."""
    return (F.col(LINE_NO) > 1) & (F.trim(LINE_TEXT) != "")


@dataclass(frozen=True)
class CsvLines:
    """Numbered CSV lines and the layout used to parse them."""

    lines: DataFrame
    layout: CsvLayout

    @classmethod
    def read(cls, spark: SparkSession, path: str, layout: CsvLayout) -> CsvLines:
        """Read CSV files with headers under ``path``, using each file's path as its ``file_id``."""
        return cls(
            layout=detect_layout(spark, path, layout),
            lines=_with_line_numbers(_with_line_ids(_scan_lines(spark, path))),
        )

    def records(self) -> DataFrame:
        """Return all records, including malformed ones, with their file ID, line number and raw text."""
        return parse_lines(self.lines.filter(is_record()), self.layout)

    def untruncated(self) -> CsvLines:
        """Return a copy that parses months and IDs as doubles, preserving fractional parts."""
        fields = (
            field if field.data_type == "string" else replace(field, data_type="double")
            for field in self.layout
        )
        return CsvLines(self.lines, tuple(fields))


def read_records(
    spark: SparkSession, path: str, layout: CsvLayout, as_written: bool = False
) -> DataFrame:
    """Read all records, including malformed ones, with their file ID and line number. Lines are parsed once, during
    the scan, and the raw text is dropped.
    """
    parsed = parse_lines(
        _with_line_ids(_scan_lines(spark, path)),
        detect_layout(spark, path, layout),
        as_written,
    )
    numbered = _with_line_numbers(
        parsed.withColumn("is_blank", F.trim(LINE_TEXT) == "").drop(LINE_TEXT)
    )
    return numbered.filter((F.col(LINE_NO) > 1) & ~F.col("is_blank")).drop("is_blank")


def read_complete_records(
    spark: SparkSession, path: str, layout: CsvLayout
) -> DataFrame:
    """Read the records whose numeric fields all parse, in a single scan.

    Headers and blank lines have no numeric values, so they are filtered out without computing line numbers.
    """
    parsed = parse_lines(_scan_lines(spark, path), detect_layout(spark, path, layout))
    return parsed.select(*(field.column for field in layout)).dropna(
        subset=_numeric_columns(layout)
    )
