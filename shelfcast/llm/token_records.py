"""Read and write token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder holds shards in ascending order of ``doc_id``. All numbers are little-endian.

- ``*.records`` has one frame per document: the payload length (8 bytes), the masked checksum of that length (4), the
  payload, and the masked checksum of the payload (4). A checksum is zlib's CRC-32, rotated and offset by a constant
  so that data containing checksums, or a run of zeros, is not mistaken for a valid frame.
- A payload contains a flag for a non-null id (1), the ``doc_id`` (8), the bytes per token id (1), and the token ids:
  2 bytes each if all of them fit, otherwise 4.
- ``*.index`` has, per frame, its offset (8), its size (8) and the number of token ids before it in the shard (8).
- ``manifest.json`` lists the shards and is written last. Every task attempt uses a unique file name and only
  successful attempts are listed, so readers never see partial output from a lost executor.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.tokens import Encoding, resize_ids
from shelfcast.llm.workers import (
    BATCH_BYTES,
    iter_utf8_bytes,
    to_record_batches,
    locate,
    ship_package,
)
from shelfcast.operators.ranges import KeyRanges
from shelfcast.sources.storage import qualify_path, read_json, write_json

MANIFEST = "manifest.json"
CHECKSUM_MASK = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<?qB")
_INDEX_ENTRY = struct.Struct("<QQQ")
_RECORD_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


class CorruptRecordError(ValueError):
    """Raised when a frame fails length or checksum validation, or an index does not match the manifest."""


class Shard(NamedTuple):
    """Shard metadata. ``name`` is the stem of both files, and ``start`` is the token count of all earlier shards."""

    name: str
    n_records: int
    n_tokens: int
    start: int


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + CHECKSUM_MASK) & 0xFFFFFFFF)


def _frame_payload(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def _serialize_record(doc_id: int | None, ids: bytes) -> bytes:
    id_bytes = 4 if np.frombuffer(ids, "<u4").max() >> 16 else 2
    return _frame_payload(
        _PAYLOAD_HEAD.pack(doc_id is not None, doc_id or 0, id_bytes)
        + resize_ids(ids, 4, id_bytes)
    )


def _parse_record(
    frame: bytes, shard: Shard, offset: int, token_offset: int
) -> tuple[int | None, int, bytes]:
    payload = frame[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if _frame_payload(payload) != frame:
        raise CorruptRecordError(
            f"the record at byte {offset} of {shard.name} is damaged"
        )
    has_id, doc_id, id_bytes = _PAYLOAD_HEAD.unpack_from(payload)
    return (
        doc_id if has_id else None,
        shard.start + token_offset,
        resize_ids(payload[_PAYLOAD_HEAD.size :], id_bytes, 4),
    )


def _write_shard(
    folder: str, documents: Iterator[tuple[int | None, bytes]]
) -> Iterator[pa.RecordBatch]:
    first_doc = next(documents, None)
    if first_doc is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"part-{shard_id:06d}-{uuid.uuid4().hex}"
    fs, root = locate(folder)
    fs.create_dir(root)
    n_records = n_tokens = offset = 0
    with (
        fs.open_output_stream(
            f"{root}/{name}.records", buffer_size=BATCH_BYTES
        ) as records_file,
        fs.open_output_stream(
            f"{root}/{name}.index", buffer_size=BATCH_BYTES
        ) as index_file,
    ):
        for doc_id, ids in chain([first_doc], documents):
            frame = _serialize_record(doc_id, ids)
            records_file.write(frame)
            index_file.write(_INDEX_ENTRY.pack(offset, len(frame), n_tokens))
            n_records, n_tokens, offset = (
                n_records + 1,
                n_tokens + len(ids) // 4,
                offset + len(frame),
            )
    yield pa.record_batch(
        {
            "number": [shard_id],
            "name": [name],
            "n_records": [n_records],
            "n_tokens": [n_tokens],
        }
    )


def write_records(
    docs: DataFrame, folder: str, encoding: Encoding, n_shards: int | None = None
) -> list[Shard]:
    """Tokenize each text in full and write one record per row, with one shard per shuffle partition by default.

    A null or empty text is encoded as just the end id. Null ids sort first, rows with the same id are ordered by text,
    and duplicate rows are preserved. Empty input produces a manifest without shards. A folder that already has a
    manifest is never overwritten.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if read_json(spark, f"{folder}/{MANIFEST}") is not None:
        raise FileExistsError(f"{folder} already holds records")
    ranges = KeyRanges.of(docs, F.col("doc_id"), n_shards)
    partitioned = docs.select("doc_id", "text").repartitionById(
        ranges.count, ranges.number(F.col("doc_id"))
    )
    encoder = encoding.encoder(spark)

    def encode_and_write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            zip(batch["doc_id"].to_pylist(), encoder(iter_utf8_bytes(batch["text"])))
            for batch in batches
        )
        return _write_shard(folder, chain.from_iterable(encoded))

    schema = "number bigint, name string, n_records bigint, n_tokens bigint"
    stats = sorted(
        partitioned.sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_and_write, schema)
        .collect()
    )
    starts = accumulate((row.n_tokens for row in stats), initial=0)
    shards = [
        Shard(row.name, row.n_records, row.n_tokens, start)
        for row, start in zip(stats, starts)
    ]
    manifest = {
        "end_id": encoding.end_id,
        "shards": [shard._asdict() for shard in shards],
    }
    write_json(spark, f"{folder}/{MANIFEST}", manifest, replace=False)
    return shards


def _list_shards(spark: SparkSession, folder: str) -> tuple[list[Shard], DataFrame]:
    """Return the shards in the manifest, and a DataFrame of shard ids with one partition per shard."""
    manifest = read_json(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no finished records")
    ship_package(spark)
    shards = [Shard(**entry) for entry in manifest["shards"]]
    return shards, spark.range(len(shards), numPartitions=max(len(shards), 1))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _index_entries(folder: str, shard: Shard) -> np.ndarray:
    fs, path = locate(f"{folder}/{shard.name}.index")
    with fs.open_input_stream(path) as index_file:
        content = index_file.read()
    if len(content) != shard.n_records * _INDEX_ENTRY.size:
        raise CorruptRecordError(
            f"the index of {shard.name} does not list {shard.n_records} records"
        )
    return np.frombuffer(content, "<i8").reshape(-1, 3)


def _scan_shard(folder: str, shard: Shard) -> Iterator[tuple]:
    fs, path = locate(f"{folder}/{shard.name}.records")
    with fs.open_input_stream(path, buffer_size=BATCH_BYTES) as records_file:
        for offset, size, token_offset in _index_entries(folder, shard).tolist():
            yield _parse_record(records_file.read(size), shard, offset, token_offset)


def _scan_shards(
    folder: str, shards: Sequence[Shard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for (shard_id,) in _iter_rows(batches)
        for record in _scan_shard(folder, shards[shard_id])
    )
    return to_record_batches(records, _RECORD_SCHEMA, lambda record: len(record[-1]))


def _scan_indexes(
    folder: str, shards: Sequence[Shard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard_id,) in _iter_rows(batches):
        entries = _index_entries(folder, shards[shard_id])
        yield pa.record_batch(
            [np.full(len(entries), shard_id), *entries.T],
            ["shard", "offset", "size", "before"],
        )


def _fetch_records(
    folder: str, shards: Sequence[Shard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = locate(folder)
    open_shard = lru_cache(maxsize=256)(
        lambda shard_id: fs.open_input_file(f"{root}/{shards[shard_id].name}.records")
    )
    records = (
        _parse_record(
            open_shard(shard_id).read_at(size, offset),
            shards[shard_id],
            offset,
            token_offset,
        )
        for shard_id, offset, size, token_offset in _iter_rows(batches)
    )
    return to_record_batches(records, _RECORD_SCHEMA, lambda record: len(record[-1]))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in stored order as ``doc_id``, ``start`` (global token offset) and ``ids`` (4 bytes each).

    Every frame is validated, and corruption fails the read with ``CorruptRecordError``.
    """
    shards, shard_ids = _list_shards(spark, folder)
    return shard_ids.mapInArrow(
        partial(_scan_shards, qualify_path(spark, folder), shards),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read the same rows as ``read_records``, shuffled by ``seed``. Only index entries are sorted, not token data."""
    shards, shard_ids = _list_shards(spark, folder)
    folder = qualify_path(spark, folder)
    entries = shard_ids.mapInArrow(
        partial(_scan_indexes, folder, shards),
        "shard long, offset long, size long, before long",
    )
    shuffled = entries.orderBy(F.xxhash64(F.lit(seed), "shard", "offset"))
    return shuffled.mapInArrow(
        partial(_fetch_records, folder, shards), from_arrow_schema(_RECORD_SCHEMA)
    )
