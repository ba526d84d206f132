"""Python worker utilities: shipping this package, slicing input batches and accessing shared storage."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfcast.sources.storage import qualify_path, create_scratch_folder, write_bytes

SLICE_BYTES = 1 << 18
"""Bytes of text processed at a time, which bounds memory use and keeps the arrays in the CPU cache."""

SLICE_ROW_BITS = 10
"""Number of sort key bits needed for a text's index within its slice."""

BATCH_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-sources.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    if not _PACKAGE.is_dir() or any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(spark, f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


@cache
def freeze_imports() -> None:
    """Exclude a worker's loaded objects from the garbage collection after each task, to speed up many short tasks."""
    gc.collect()
    gc.freeze()


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into size-bounded slices of whole texts. A text longer than ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop_by_size = int(
            np.searchsorted(
                end_offsets,
                max_bytes + (end_offsets[start - 1] if start else 0),
                "right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + (1 << SLICE_ROW_BITS))
        yield slice(start, stop)
        start = stop


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into Arrow record batches of about ``BATCH_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_of(row)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
