"""Best-fit packing of documents into training sequences, planned on the histogram of their lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on the counts alone (Krell et al.,
2021). The plan's size depends on the capacity and not on the corpus. Each piece is then assigned a slot in the plan by
its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tokens import Encoding
from shelfcast.rows import array_literal, create_local_df
from shelfcast.sources.storage import materialize

CAPACITY = 2048

MAX_BUCKETS = 1 << 16
"""Bounds the number of equal-sized hash buckets used for ranking. Bucketing avoids skew from common piece lengths."""

MIN_PIECES_PER_BUCKET = 64


class Slots(NamedTuple):
    """Slots for pieces of one length in consecutive sequences: ``per_sequence`` each, starting at ``first_offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Allocate slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Identically filled sequences form a group ``(free space, first sequence, count)``. The best-fitting sequence remains
    the best fit until it has no space for another piece, so whole groups are filled in one step.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_pieces - rank)
            n_filled = min(n_sequences, (n_pieces - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < n_sequences:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan


def split_into_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Only documents longer than ``capacity`` are split, into full pieces and a remainder. A null or empty text yields
    just the end token. Every row counts as a document, including duplicates and null ids. Other columns are ignored.
    """
    id_bytes = encoding.id_bytes
    encoded = docs.select(
        "doc_id", encoding.encode(docs.sparkSession, F.col("text")).alias("ids")
    )
    n_tokens = F.expr(f"length(ids) div {id_bytes}")
    start = F.col("start")
    starts = F.posexplode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity))).alias(
        "piece", "start"
    )
    return encoded.select("*", starts).select(
        "doc_id",
        "piece",
        "start",
        F.least(n_tokens - start, F.lit(capacity)).alias("length"),
        F.substring(
            "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
        ).alias("ids"),
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` per length: the count of pieces in earlier buckets plus the position in the bucket.

    The broadcast table has one row per bucket (``lane``), so at most ``MAX_BUCKETS + capacity`` for any corpus size.
    """
    bucket_size = max(sum(histogram.values()) // MAX_BUCKETS + 1, MIN_PIECES_PER_BUCKET)
    n_buckets = array_literal(
        [histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)],
        "int",
    )
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"), F.get(n_buckets, F.col("length").cast("int"))
    )
    bucketed = pieces.withColumn("lane", bucket)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "rest")
        )
        - 1
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, replacing any existing columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``; other columns are passed through and break ties. Sequences are
    numbered from 0 and filled from offset 0, both without gaps, regardless of input order and partitioning.
    """
    input_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    materialized = materialize(pieces.select(input_cols), "pieces")
    histogram = dict(
        materialized.groupBy("length").count().orderBy("length").take(capacity + 1)
    )
    schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    plan = create_local_df(pieces.sparkSession, plan_slots(histogram, capacity), schema)

    key_cols = ["doc_id", "piece", "length"]
    keyed = materialized.select(
        *key_cols,
        F.struct(*(name for name in input_cols if name not in key_cols)).alias("rest"),
    )
    slot = F.col("rank") - F.col("first_rank")
    candidate_slots = _rank_within_length(keyed, histogram, capacity).join(
        F.broadcast(plan), "length"
    )
    return candidate_slots.filter(slot.between(0, F.col("n_pieces") - 1)).select(
        *(
            name if name in key_cols else F.col("rest")[name].alias(name)
            for name in input_cols
        ),
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")).alias(
            "offset"
        ),
    )


def pack_sequences(
    docs: DataFrame, encoding: Encoding, capacity: int = CAPACITY
) -> DataFrame:
    """Pack documents into one row per training sequence: ``sequence_id``, ``n_tokens`` and unpadded ``input_ids``.

    ``doc_ids``, ``pieces`` and ``lengths`` describe its pieces in order, for attention masks. Documents are handled as
    in ``split_into_pieces``, and empty input produces no sequences.
    """
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, encoding, capacity), capacity
    ).repartition("sequence_id")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    ).alias("parts")
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.piece").alias("pieces"),
        F.col("parts.length").alias("lengths"),
        "n_tokens",
        encoding.as_array(concatenated_ids).alias("input_ids"),
    )
