"""Detect short test items in long documents using size-partitioned MinHash search and exact verification.

The *containment* of an item is the fraction of its distinct word shingles that occur in a document. MinHash estimates
Jaccard similarity instead, which is close to 0 for a short item in a long document. Partitioning by size relates the two
(Zhu et al., 2016). Items are partitioned by shingle count, in powers of two. For each partition, a document is split
into windows of twice that size with 50% overlap. An item's MinHash value matches if it occurs in any window, so an item
is detected even when its fragments are far apart. The item and window sizes convert the containment threshold into a
minimum number of matching values.

Candidates are then verified word for word against the full document, so every reported containment is exact. Case,
punctuation and whitespace are ignored. Documents are never shuffled. Item signatures are computed in parallel and
written to shared storage, from which the search tasks load them through PyArrow.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.text import Words, ragged_range, run_starts
from shelfcast.llm.workers import (
    as_strings,
    to_record_batches,
    locate,
    ship_package,
    slices,
)
from shelfcast.rows import collect_aggregates
from shelfcast.sources.storage import materialize

MIN_STRIDE = 4
"""Maximum shingle count of the items in the smallest size partition."""

SHINGLE_BATCH_SIZE = 1 << 16

_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "n_shingles": pa.int64(), "n_shared": pa.int64()}
)
_MINHASH_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "spelled": pa.string(),
        "size": pa.int64(),
        "signature": pa.binary(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Search configuration. ``miss_rate`` is the worst-case false negative rate for a match at ``min_containment``.

    Items are indexed in blocks of about ``block_bytes``, and each block requires one scan of the documents.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    n_hashes: int = 128
    miss_rate: float = 1e-6
    block_bytes: int = 128 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError(
                f"min_containment must lie in (0, 1], not {self.min_containment}"
            )

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash function."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype="u4"
            )
            | 1
        )

    def agreements_needed(self, item_size: int, window_size: int) -> int:
        """Return the highest threshold on matching MinHash values that stays within the miss rate, and at least 1.

        A value matches if a shared shingle has the minimum hash in both the item and a window. In the worst case,
        it is the only shingle they share.
        """
        min_shared = self.min_containment * item_size
        n = self.n_hashes
        similarity = min_shared / (item_size + window_size - 1)
        binomial_pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n)
        )
        return max(
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)),
            1,
        )


def _shingle_set(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _stride(size: int) -> int:
    return max(1 << (size - 1).bit_length(), MIN_STRIDE)


class _MinHashItem(NamedTuple):
    item_id: int | None
    spelled: str
    size: int
    signature: bytes


def _minhash_item(
    item_id: int | None, text: str, settings: SearchSettings
) -> _MinHashItem:
    words = Words([text])
    shingles = np.unique(words.shingles(settings.shingle_words)[0].astype(np.uint32))
    signature = (shingles[:, None] * settings.multipliers).min(
        axis=0, initial=(1 << 32) - 1
    )
    return _MinHashItem(
        item_id, " ".join(words.spelled(0)), len(shingles), signature.tobytes()
    )


def _minhash_item_batches(
    settings: SearchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = (
        item
        for batch in batches
        for item in zip(batch["item_id"].to_pylist(), as_strings(batch["text"]))
    )
    hashed_items = (_minhash_item(*item, settings) for item in items)
    return to_record_batches(
        hashed_items,
        _MINHASH_ITEM_SCHEMA,
        lambda item: len(item.spelled) + len(item.signature),
    )


class _SizePartition:
    """Sorted index of the MinHash values of similarly sized items, with a bitmap prefilter on their low bits."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray) -> None:
        n_hashes = signatures.shape[1]
        keys = (signatures.astype(np.int64) * n_hashes + np.arange(n_hashes)).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_indices[order // n_hashes].astype(np.int32)
        self._occurs = np.zeros(max(8 << len(keys).bit_length(), 1 << 20), bool)
        self._occurs[signatures & (len(self._occurs) - 1)] = True

    def hits(self, doc_indices: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        """Look up window signatures. Each hit packs a document index (high 32 bits) and a key position (low 32 bits)."""
        candidates = np.flatnonzero(
            self._occurs.take(signatures & (len(self._occurs) - 1))
        )
        window_indices, hash_indices = np.divmod(candidates, signatures.shape[1])
        keys = (
            signatures.ravel()[candidates].astype(np.int64) * signatures.shape[1]
            + hash_indices
        )
        positions = np.searchsorted(self._keys, keys)
        return (doc_indices[window_indices] << 32 | positions)[
            self._keys.take(positions, mode="clip") == keys
        ]

    def agreements(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aggregate distinct ``hits`` into document indices, item indices and the MinHash match count of each pair."""
        doc_indices, positions = np.divmod(hits, 1 << 32)
        n_items = (
            np.searchsorted(self._keys, self._keys[positions], "right") - positions
        )
        pair_keys = (
            np.repeat(doc_indices, n_items) << 32
            | self._items[ragged_range(positions, n_items)]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        return *np.divmod(pairs, 1 << 32), match_counts


class ItemIndex:
    """Size-partitioned MinHash index over one block of items. Raw ``(id, text)`` pairs are hashed first."""

    def __init__(
        self,
        items: Iterable[_MinHashItem | tuple[int | None, str]],
        settings: SearchSettings,
    ) -> None:
        self._settings = settings
        self._multipliers = settings.multipliers
        self._items: list[tuple[int | None, str]] = []
        signatures, sizes = [], []
        for item in items:
            item_id, normalised_text, size, signature = (
                item
                if isinstance(item, _MinHashItem)
                else _minhash_item(*item, settings)
            )
            if size:
                self._items.append((item_id, normalised_text))
                signatures.append(np.frombuffer(signature, np.uint32))
                sizes.append(size)
        min_matches = {
            size: settings.agreements_needed(size, 2 * _stride(size))
            for size in set(sizes)
        }
        self._agreements_needed = np.array([min_matches[size] for size in sizes])
        strides = np.array([_stride(size) for size in sizes])
        self._partitions: dict[int, _SizePartition] = {}
        for stride in np.unique(strides).tolist():
            item_indices = np.flatnonzero(strides == stride)
            self._partitions[stride] = _SizePartition(
                item_indices, np.array([signatures[i] for i in item_indices])
            )

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, int, int]]]:
        """Return the items contained in each text as ``(item_id, n_shingles, n_shared)`` tuples."""
        matches = [[] for _ in texts]
        words = Words(texts)
        width = self._settings.shingle_words
        cached_doc_idx, doc_shingles = None, set()
        for doc_idx, item_idx in sorted(self._candidates(*words.shingles(width))):
            if doc_idx != cached_doc_idx:
                cached_doc_idx = doc_idx
                doc_shingles = _shingle_set(words.spelled(doc_idx), width)
            item_id, normalised_text = self._items[item_idx]
            item_shingles = _shingle_set(normalised_text.split(), width)
            n_shared = len(item_shingles & doc_shingles)
            if n_shared / len(item_shingles) >= self._settings.min_containment:
                matches[doc_idx].append((item_id, len(item_shingles), n_shared))
        return matches

    def _candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return candidate (document, item) index pairs. A very long text uses overlapping chunks to bound memory."""
        candidates = set()
        if not self._partitions:
            return candidates
        chunks = [(shingles, counts)]
        if len(counts) == 1:
            overlap = max(self._partitions)
            step = max(SHINGLE_BATCH_SIZE, overlap)
            parts = (
                shingles[start : start + step + overlap]
                for start in range(0, len(shingles), step)
            )
            chunks = [(part, np.array([len(part)])) for part in parts]
        hits = {
            partition: np.empty(0, np.int64) for partition in self._partitions.values()
        }
        for chunk in chunks:
            for partition, window_doc_indices, signatures in self._windows(*chunk):
                merged = np.sort(
                    np.concatenate(
                        [
                            hits[partition],
                            partition.hits(window_doc_indices, signatures),
                        ]
                    )
                )
                hits[partition] = merged[run_starts(merged)]
        for partition, distinct_hits in hits.items():
            doc_indices, item_indices, match_counts = partition.agreements(
                distinct_hits
            )
            meets_threshold = match_counts >= self._agreements_needed[item_indices]
            candidates.update(
                zip(
                    doc_indices[meets_threshold].tolist(),
                    item_indices[meets_threshold].tolist(),
                )
            )
        return candidates

    def _windows(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[_SizePartition, np.ndarray, np.ndarray]]:
        """Yield each size partition with the document index and MinHash signature of every window.

        A window spans two adjacent blocks of a document. Every second window is reused as a block at the next stride.
        """
        stride = min(self._partitions)
        n_blocks = -(-counts // stride)
        ends = np.cumsum(counts)
        doc_indices = np.repeat(np.arange(len(counts)), n_blocks)
        block_indices = ragged_range(0, n_blocks)
        block_starts = (ends - counts)[doc_indices] + block_indices * stride
        last_positions = ends[doc_indices] - 1
        shingles = shingles.astype(np.uint32)
        block_signatures = shingles[block_starts, None] * self._multipliers
        for offset in range(1, stride):
            np.minimum(
                block_signatures,
                shingles[np.minimum(block_starts + offset, last_positions), None]
                * self._multipliers,
                out=block_signatures,
            )
        while stride <= max(self._partitions):
            next_indices = np.arange(len(doc_indices))
            next_indices[:-1] += doc_indices[1:] == doc_indices[:-1]
            window_signatures = np.minimum(
                block_signatures, block_signatures[next_indices]
            )
            if stride in self._partitions:
                yield self._partitions[stride], doc_indices, window_signatures
            is_even = block_indices % 2 == 0
            block_signatures = window_signatures[is_even]
            doc_indices = doc_indices[is_even]
            block_indices = block_indices[is_even] // 2
            stride = 2 * stride


def _split_items_into_blocks(
    items_df: DataFrame, settings: SearchSettings
) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into enough blocks to keep each index within about ``block_bytes``."""
    distinct_df = (
        items_df.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    )
    (index_bytes,) = collect_aggregates(
        distinct_df, F.sum(F.octet_length("text") + 32 * settings.n_hashes)
    )
    n_blocks = math.ceil((index_bytes or 1) / settings.block_bytes)
    return [
        distinct_df.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx)
        for block_idx in range(n_blocks)
    ]


def _read_minhash_items(path: str) -> Iterator[_MinHashItem]:
    filesystem, file_path = locate(path)
    with filesystem.open_input_file(file_path) as stream:
        for batch in pq.ParquetFile(stream).iter_batches(1024, use_threads=False):
            yield from (_MinHashItem(**item) for item in batch.to_pylist())


@lru_cache(maxsize=1)
def _load_item_index(paths: tuple[str, ...], settings: SearchSettings) -> ItemIndex:
    """Load a block's index once per worker for reuse across tasks. Only the most recent index is cached."""
    return ItemIndex(
        (item for path in paths for item in _read_minhash_items(path)), settings
    )


def _find_contained_items(block_df: DataFrame, settings: SearchSettings) -> Column:
    """Return an array column of the items in ``block_df`` that are contained in the ``text`` column."""
    ship_package(block_df.sparkSession)
    signatures_df = materialize(
        block_df.mapInArrow(
            partial(_minhash_item_batches, settings),
            from_arrow_schema(_MINHASH_ITEM_SCHEMA),
        ),
        "signed-items",
    )
    paths = tuple(sorted(map(unquote, signatures_df.inputFiles())))

    @F.arrow_udf("array<struct<item_id: bigint, n_shingles: bigint, n_shared: bigint>>")
    def search_items(texts: pa.Array) -> pa.Array:
        index = _load_item_index(paths, settings)
        chunk_results = (
            index.search(list(as_strings(texts[chunk]))) for chunk in slices(texts)
        )
        return pa.array(
            [matches for result in chunk_results for matches in result],
            pa.list_(_MATCH_TYPE),
        )

    return search_items("text")


def find_contamination(
    docs_df: DataFrame, items_df: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared`` and ``containment`` for each document-item match.

    ``items_df`` must have ``item_id`` and ``text`` and is deduplicated. An item shorter than one shingle matches only
    a document with exactly the same words. Null texts and texts without words, on either side, never match. Each
    document row is reported separately, null IDs are passed through, and extra columns are ignored.
    """
    result_df = None
    for block_df in _split_items_into_blocks(items_df, settings):
        matches_df = docs_df.select(
            "doc_id", F.inline(_find_contained_items(block_df, settings))
        )
        result_df = (
            matches_df
            if result_df is None
            else materialize(result_df, "contamination").union(matches_df)
        )
    return result_df.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would match, leaving the remaining rows unchanged."""
    for block_idx, block_df in enumerate(_split_items_into_blocks(items_df, settings)):
        if block_idx:
            docs_df = materialize(docs_df, "decontaminated")
        docs_df = docs_df.where(F.size(_find_contained_items(block_df, settings)) == 0)
    return docs_df
