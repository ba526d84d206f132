"""Near-duplicate detection with SimHash, using an exact anchor-points similarity join (Afrati et al., 2014).

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1: every 31-bit value
is within one bit of exactly one anchor, its *home* anchor. A value is replicated to every anchor within covering radius
plus threshold, which includes the home anchor of any close value, and is compared with the values that have that home
anchor. Anchors below a value's own home anchor are skipped, because those pairs are found in the opposite direction.

A code over all 64 bits would need tens of thousands of copies of each fingerprint, so each half is covered separately
with a share of the threshold: fingerprints within 4 bits differ by at most 2 in one half or at most 1 in the other.
This gives an average replication factor of 86 over 2**27 anchors, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType
from xxhash import xxh64_intdigest

from shelfcast.llm.components import compute_spanning_edges, with_components
from shelfcast.llm.text import ragged_range, run_starts
from shelfcast.llm.workers import iter_utf8_bytes, ship_package
from shelfcast.rows import array_literal, get_shuffle_partitions
from shelfcast.sources.storage import materialize

HASH_SEED = 42
CODE_LENGTH = 31
CHECK_BITS = 5
COVERING_RADIUS = 1
MAX_DISTANCE = 6

TILE_SIDE = 2048
"""A skewed anchor's comparison matrix is split into tiles with about this many fingerprints per side."""

FREQUENT_HALF_THRESHOLD = 16
"""Halves shared by fewer fingerprints cannot skew an anchor, since only a fixed number of halves map to it."""

PAIR_BATCH_SIZE = 1 << 20


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles, including duplicates.

    Words are split on ASCII whitespace and only A to Z is lower-cased. A text with fewer words than a shingle is one
    shingle. Returns 0 for null or for a text without words.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text_bytes, shingle_words)
                    for text_bytes in iter_utf8_bytes(texts)
                ),
                np.int64,
            )
        )

    return compute_fingerprints(text)


def _anchor_masks_by_syndrome(threshold: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks that lead to an anchor within covering radius plus ``threshold``."""
    masks = [[] for _ in range(1 << CHECK_BITS)]
    for n_flips in range(COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(CODE_LENGTH), n_flips):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _syndrome(value: Column) -> Column:
    """Return the one-based position of the bit in which a value differs from its home anchor, or 0 for an anchor."""
    parity_masks = (
        sum(1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> row & 1)
        for row in range(CHECK_BITS)
    )
    return sum(
        F.shiftleft(F.bit_count(value.bitwiseAND(mask)) % 2, row)
        for row, mask in enumerate(parity_masks)
    )


def _split_into_halves(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into two rows. ``half`` holds 31 of its bits, and the next bit identifies the half."""
    low, high = (
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << CODE_LENGTH) - 1)
        for shift in (0, 32)
    )
    return fingerprints.withColumn(
        "half", F.explode(F.array(low, high + (1 << CODE_LENGTH)))
    )


def _replicate_to_anchors(halves: DataFrame, max_distance: int) -> DataFrame:
    """Explode each half into one row per target ``anchor``, flagging its home anchor with ``at_home``."""
    mask_table = array_literal(
        _anchor_masks_by_syndrome(max_distance // 2)
        + _anchor_masks_by_syndrome((max_distance - 1) // 2),
        "array<int>",
    )
    half, syndrome = F.col("half"), F.col("syndrome")
    masks = F.get(
        mask_table,
        F.shiftleft(F.shiftright(half, CODE_LENGTH), CHECK_BITS).cast("int") + syndrome,
    )
    replicated = halves.withColumn("syndrome", _syndrome(half)).withColumn(
        "flips", F.explode(masks)
    )
    anchor = half.bitwiseXOR(F.col("flips"))
    home_anchor = half.bitwiseXOR(F.expr("shiftleft(1L, syndrome) div 2"))
    return replicated.filter(anchor >= home_anchor).withColumns(
        {"anchor": anchor, "at_home": anchor == home_anchor}
    )


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Assign fingerprints to tiles. Skewed anchors are split into a grid; all others have a single ``tile``.

    Each fingerprint is replicated to all tiles of one column. At its home anchor it is also replicated to all tiles of
    one row and flagged as ``host`` there, so it is compared with each of the anchor's fingerprints in exactly one tile.
    """
    halves = _split_into_halves(fingerprints)
    frequent_halves = _replicate_to_anchors(
        halves.groupBy("half")
        .count()
        .filter(F.col("count") >= FREQUENT_HALF_THRESHOLD),
        max_distance,
    )
    grids = frequent_halves.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(F.col("at_home"), F.col("count"))) / tile_side).alias(
            "n_rows"
        ),
        F.ceil(F.sum("count") / tile_side).alias("n_columns"),
    )
    skewed_anchors = materialize(grids.filter("n_columns > 1"), "crowded-anchors")
    replicated = (
        _replicate_to_anchors(halves, max_distance)
        .join(skewed_anchors, "anchor", "left")
        .fillna(1, ["n_rows", "n_columns"])
    )

    n_rows, n_columns, is_home_anchor, step = map(
        F.col, ("n_rows", "n_columns", "at_home", "step")
    )
    row_bucket = F.pmod(F.xxhash64("fingerprint"), n_rows)
    column_bucket = F.pmod(F.hash("fingerprint"), n_columns)
    n_tiles = F.when(is_home_anchor, n_rows + n_columns - 1).otherwise(n_rows)
    row = F.when(step < n_rows, step).otherwise(row_bucket)
    column = (column_bucket + F.greatest(step - n_rows + 1, F.lit(0))) % n_columns
    return replicated.withColumn(
        "step", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        F.shiftleft(row * n_columns + column, 32)
        .bitwiseOR(F.col("anchor"))
        .alias("tile"),
        (is_home_anchor & (row == row_bucket)).alias("host"),
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches that are sorted by tile so that no tile is split. Each array has one row per input column."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            ]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _find_pairs_within_distance(
    tiles: np.ndarray, is_host: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    host_indices = np.flatnonzero(is_host)
    starts = np.searchsorted(tiles, tiles[host_indices])
    sizes = np.searchsorted(tiles, tiles[host_indices], "right") - starts
    for chunk in np.split(
        np.arange(len(host_indices)),
        run_starts(np.cumsum(sizes) // PAIR_BATCH_SIZE)[1:],
    ):
        pairs = fingerprints[
            np.stack(
                [
                    np.repeat(host_indices[chunk], sizes[chunk]),
                    ragged_range(starts[chunk], sizes[chunk]),
                ]
            )
        ]
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        yield pairs[:, (distances > 0) & (distances <= max_distance)]


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each ``host`` row with all rows in its tile, emitting only spanning edges that preserve connectivity."""
    buffered_pairs, n_buffered = [], 0
    for tiles in _rebatch_by_tile(batches):
        for pairs in _find_pairs_within_distance(*tiles, max_distance):
            if n_buffered >= PAIR_BATCH_SIZE:
                yield pa.record_batch(
                    list(compute_spanning_edges(np.hstack(buffered_pairs))),
                    ["one", "other"],
                )
                buffered_pairs, n_buffered = [], 0
            buffered_pairs.append(pairs)
            n_buffered += pairs.shape[1]
    yield pa.record_batch(
        list(compute_spanning_edges(np.hstack(buffered_pairs))), ["one", "other"]
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    ship_package(fingerprints.sparkSession)
    # An explicit partition count stops AQE from coalescing partitions that are about to grow many times over.
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    tiles = (
        _assign_tiles(distinct, max_distance, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_link_tiles, max_distance), "one bigint, other bigint"
    )


def _row_hash() -> Column:
    """Return a hash that distinguishes rows with the same id but different texts, and null ids from non-null ids."""
    return F.xxhash64(F.col("doc_id").isNull(), "text").alias("row_hash")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", _row_hash(), fingerprint), "fingerprints"
    )
    return with_components(
        fingerprints, "fingerprint", link_fingerprints(fingerprints, max_distance)
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Duplicate rows are all returned. Null texts and texts without words have fingerprint 0 and are linked like any
    other. ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the one with the smallest id, nulls last.

    Ties on id are broken by text hash and then by the other atomic columns. Texts are shuffled once, and duplicate
    rows are dropped both before and after that shuffle, so they cannot cause skew.
    """
    join_keys = ["id_key", "row_hash"]
    id_key = F.coalesce("doc_id", F.lit(0)).alias("id_key")
    members = _assign_components(docs, shingle_words, max_distance).select(
        "root", "doc_id", id_key, "row_hash"
    )
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *join_keys)).alias("first")
    representatives = (
        members.groupBy("root").agg(min_key).select("first.id_key", "first.row_hash")
    )

    keyed_docs = docs.select(F.struct("*").alias("row"), id_key, _row_hash())
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        atomic_cols = (
            field.name
            for field in docs.schema
            if isinstance(field.dataType, AtomicType) and field.name != "text"
        )
        dedup_window = Window.partitionBy(join_keys).orderBy(
            *(F.col("row")[name] for name in atomic_cols)
        )
        keyed_docs = keyed_docs.withColumn(
            "place", F.row_number().over(dedup_window)
        ).filter("place = 1")
    # Use an inner join, because Spark would push a semi join below the window and shuffle every duplicate.
    return keyed_docs.join(representatives, join_keys).select("row.*")
