"""Read and write WARC files (ISO 28500). Each record is a row of ``head`` (header lines) and ``block`` (binary content)."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.workers import BATCH_BYTES, to_record_batches, locate, ship_package

VERSION = "WARC/1.0"
CRLF = "\r\n"

# The base-32 alphabets of Spark's ``conv`` and of RFC 4648.
SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
STANDARD_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_SCHEMA = pa.schema({"head": pa.string(), "block": pa.binary()})
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,9})\s*$")


def get_header_field(header: Column | str, name: str) -> Column:
    """Return the first value of a header field, matching its name case-insensitively; null if missing or empty."""
    return F.get(
        F.regexp_extract_all(
            header, F.lit(rf"(?i)\n{re.escape(name)}:[ \t]*+([^\r\n]*[^\s])")
        ),
        0,
    )


def digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``content``, prefixed with ``sha1:``."""

    def format_digest(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        )
        return F.concat(
            F.lit("sha1:"),
            F.translate(F.concat(*groups), SPARK_BASE32, STANDARD_BASE32),
        )

    return F.transform(F.array(F.sha1(content)), format_digest)[0]


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic, name-based UUID, so that record ids are stable across retries and reruns."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha1(F.concat_ws("\n", *key_cols)), pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def build_head(fields: Mapping[str, Column | str], block: Column) -> Column:
    """Build the header for ``block`` with its digest and length. Null fields are omitted; line breaks become spaces."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.octet_length(block),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), _replace_line_breaks(F.lit(value).cast("string")))
        for name, value in all_fields.items()
    )
    return F.concat_ws(CRLF, F.lit(VERSION), *lines)


def _replace_line_breaks(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new folder, using Spark's commit protocol."""
    serialized = F.concat(
        F.col("head").cast("binary"),
        F.lit((2 * CRLF).encode()),
        F.coalesce("block", F.lit(b"")),
    )
    records.select(serialized.cast("string")).write.text(
        folder, compression, lineSep=2 * CRLF
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[str, bytes]]:
    lines = iter(partial(stream.readline, BATCH_BYTES), b"")
    for line in lines:
        if line.startswith(b"WARC/"):
            header = line + b"".join(takewhile(bytes.strip, lines))
            length_match = _CONTENT_LENGTH.search(header)
            yield header.rstrip().decode(errors="replace"), (
                stream.read(int(length_match[1])) if length_match else b""
            )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fs, path in map(locate, batch["path"].to_pylist()):
            with io.BufferedReader(fs.open_input_stream(path), BATCH_BYTES) as stream:
                yield from to_record_batches(
                    _split_records(stream),
                    _RECORD_SCHEMA,
                    lambda record: sum(map(len, record)),
                )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the uncompressed or ``.gz`` files at ``path``. Files are streamed and can be any size.

    Blocks are delimited by ``Content-Length`` and may contain arbitrary bytes. A record without a valid length gets an
    empty block, a truncated record keeps the available bytes, and bytes between records are skipped.
    """
    ship_package(spark)
    paths = spark.read.load(path, format="binaryFile").select("path")
    return paths.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))
