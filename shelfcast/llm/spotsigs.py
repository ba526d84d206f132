"""Document fingerprinting with SpotSigs (Theobald et al., 2008), using only Spark SQL expressions.

Stopwords such as articles are frequent in prose and rare in menus and banners. Each one is the *anchor* of a signature,
which consists of the stopword and a chain of the content words that follow it. Lists, tables and unsupported languages
have long spans without an anchor, so there every word starts a chain. A fingerprint is the set of a text's signatures,
and fingerprints are compared by Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.llm.components import find_roots, with_components
from shelfcast.operators.skew import (
    MAX_BROADCAST_KEYS,
    find_hot_keys,
    salted_left_join,
    join_salted,
)
from shelfcast.rows import ROW_ID, get_shuffle_partitions, collect_aggregates
from shelfcast.sources.storage import materialize

# Articles, forms of "to be" and "to have", and the most common conjunctions, prepositions and pronouns.
STOPWORDS = {
    "en": "a an and are as at be been by for from had has have in is it of on or that the this to was were with",
    "de": "als auf das dem den der des die ein eine für hat im in ist mit nicht sich sind und von war zu",
    "es": "al con de del el en es la las lo los no para por que se son su un una y",
    "fr": "au avec ce dans de des du en est et il la le les pas par pour que qui sont sur un une",
}

MEMBERS_PER_SLICE = 4096
"""Index buckets with more sets than this are split into slices that are searched by different tasks."""

SIGNATURES_PER_TASK = 2_000_000
"""Target number of signatures per task, so that the aggregation fits in memory regardless of corpus size."""

PROBED_SIGNATURES = 500_000
"""Approximate sample size for detecting very frequent signatures. This reduces skew and does not affect results."""


@dataclass(frozen=True)
class SpotSettings:
    """SpotSigs parameters. A chain takes every ``spot_distance``-th content word after an anchor, up to ``chain_length``.

    Spans of up to ``max_gap`` words without an anchor, such as a short menu, start no chains of their own.
    """

    anchors: frozenset[str] = frozenset(" ".join(STOPWORDS.values()).split())
    spot_distance: int = 1
    chain_length: int = 2
    max_gap: int = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def spot_signatures(text: Column, settings: SpotSettings = SpotSettings()) -> Column:
    """Return a text's distinct signatures as sorted 64-bit hashes. Words are case-insensitive alphanumeric runs.

    Chains are truncated at the end of the text. In any span of more than ``max_gap`` words without an anchor, every
    word starts a chain. The same fallback applies to a text that would otherwise have no signatures. A non-empty text
    without words is hashed as a single signature; null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    anchors = sorted(settings.anchors)
    steps = [settings.spot_distance * i for i in range(1, settings.chain_length + 1)]

    def hash_anchor_chains(
        words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        # With n anchors before it, the anchor at position pos is followed by content word pos - n.
        return F.transform(
            F.filter(
                anchor_positions,
                lambda pos, n: pos - n + steps[0] <= F.size(content_words),
            ),
            lambda pos, n: F.xxhash64(
                words[pos],
                *(F.get(content_words, pos - n + step - 1) for step in steps),
            ),
        )

    def hash_shingles(words: Column, start: Column, stop: Column) -> Column:
        return F.transform(
            F.sequence(start, stop - 1),
            lambda pos: F.xxhash64(*(F.get(words, pos + step) for step in (0, *steps))),
        )

    def hash_gaps(words: Column, anchor_positions: Column) -> Column:
        def hash_gap(stop: Column, n: Column) -> Column:
            start = F.coalesce(F.get(anchor_positions, n - 1) + 1, F.lit(0))
            return F.when(
                stop - start > settings.max_gap, hash_shingles(words, start, stop)
            )

        return F.flatten(
            F.array_compact(
                F.transform(
                    F.concat(anchor_positions, F.array(F.size(words))), hash_gap
                )
            )
        )

    def hash_chains(words: Column, positions: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(anchors))
        return F.concat(
            _let(content, lambda bound: hash_anchor_chains(words, positions, bound)),
            hash_gaps(words, positions),
        )

    def build_signatures(words: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(anchors), pos))
        )
        chain_hashes = _let(anchor_positions, lambda bound: hash_chains(words, bound))
        shingles = hash_shingles(words, F.lit(0), F.size(words))
        text_hash = F.array_repeat(F.xxhash64(text), (text != "").cast("int"))
        return _let(
            chain_hashes,
            lambda bound: F.when(F.size(bound) > 0, bound)
            .when(F.size(words) > 0, shingles)
            .otherwise(text_hash),
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(_let(words, build_signatures)))


def fingerprint_to_hex(signatures: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per signature."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Partition by set size, so that sets whose similarity reaches ``threshold`` get the same or adjacent partitions."""
    return F.floor(
        F.log(F.greatest(n_signatures, F.lit(1))) / math.log(1.0001 / threshold)
    )


def thresholded_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``. Two empty sets score 1.

    The similarity cannot exceed the ratio of the set sizes, so the intersection is skipped when that ratio is below
    the threshold.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def score_overlap(n_shared: Column) -> Column:
        jaccard = n_shared / (min_size + max_size - n_shared)
        return F.when(jaccard >= threshold, jaccard).otherwise(0.0)

    pruned = F.when(max_size == 0, 1.0).when(min_size / max_size < threshold, 0.0)
    return pruned.otherwise(_let(F.size(F.array_intersect(left, right)), score_overlap))


def compare_texts(
    df: DataFrame,
    text: str,
    other_cols: list[str],
    threshold: float = 0.8,
    settings: SpotSettings = SpotSettings(),
) -> DataFrame:
    """Fingerprint the ``text`` column and each of ``other_cols``, and compare them within each row.

    Adds ``NAME_fingerprint`` for each of these columns. For each of ``other_cols``, also adds ``NAME_likeness`` (exact
    Jaccard similarity to ``text``) and ``NAME_matches`` (near-duplicate flag). Existing columns with these names are
    replaced.
    """
    fingerprint_cols = {name: f"{name}_fingerprint" for name in (text, *other_cols)}
    fingerprinted = df.withColumns(
        {
            column: spot_signatures(F.col(name), settings)
            for name, column in fingerprint_cols.items()
        }
    )
    results = {}
    for name in other_cols:
        left = F.col(fingerprint_cols[text])
        right = F.col(fingerprint_cols[name])
        similar_size = (
            F.abs(
                length_partition(F.size(left), threshold)
                - length_partition(F.size(right), threshold)
            )
            <= 1
        )
        results[f"{name}_likeness"] = thresholded_jaccard(left, right)
        results[f"{name}_matches"] = similar_size & (
            thresholded_jaccard(left, right, threshold) > 0
        )
    hex_cols = {
        column: fingerprint_to_hex(F.col(column))
        for column in fingerprint_cols.values()
    }
    return fingerprinted.withColumns(results).withColumns(hex_cols)


def _filter_by_row_ids(df: DataFrame, row_ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the row id. If the ids are few enough, broadcast them to avoid shuffling the sets."""
    ids = materialize(row_ids.select(ROW_ID), "row-ids")
    return df.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_KEYS else ids, ROW_ID, how
    )


def _count_unshared_signatures(sets: DataFrame) -> DataFrame:
    """Count the signatures unique to each set as ``n_unshared``. Row ids with no unique signatures are omitted.

    Most signatures occur once, so map-side aggregation would only waste memory. Signatures that repeat within a sample
    of the sets are known to be shared and are filtered out first, which prevents skew from very frequent ones.
    """
    n_postings = collect_aggregates(sets, F.sum("n_signatures"))[0] or 1
    postings = sets.select(ROW_ID, F.explode("signatures").alias("signature"))
    sample = postings.filter(
        F.pmod(F.xxhash64(ROW_ID), math.ceil(n_postings / PROBED_SIGNATURES)) == 0
    )
    frequent = sample.groupBy("signature").count().filter("count > 1")
    n_partitions = max(
        get_shuffle_partitions(sets.sparkSession),
        math.ceil(n_postings / SIGNATURES_PER_TASK),
    )
    partitioned = postings.join(
        F.broadcast(frequent), "signature", "left_anti"
    ).repartition(n_partitions, "signature")
    signature_counts = partitioned.groupBy("signature").agg(
        F.count("*").alias("n_sets"), F.min(ROW_ID).alias(ROW_ID)
    )
    return (
        signature_counts.filter("n_sets = 1")
        .groupBy(ROW_ID)
        .agg(F.count("*").alias("n_unshared"))
    )


def _find_candidate_sets(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Return ``node`` and ``signatures`` for each distinct set that could be a near duplicate of another.

    A set's similarity to any other is bounded by the fraction of its signatures that also occur in other sets.
    """
    first_ids = fingerprints.groupBy("node").agg(F.min(ROW_ID).alias(ROW_ID))
    distinct = _filter_by_row_ids(
        fingerprints,
        fingerprints.select(ROW_ID).join(first_ids, ROW_ID, "left_anti"),
        "left_anti",
    )
    with_counts = distinct.join(_count_unshared_signatures(distinct), ROW_ID, "left")
    shared_fraction = F.try_divide(
        F.col("n_signatures") - null_to_zero("n_unshared"), F.col("n_signatures")
    )
    candidates = _filter_by_row_ids(
        fingerprints, with_counts.filter(shared_fraction >= threshold), "left_semi"
    )
    return materialize(candidates.select("node", "signatures"), "matchable-sets")


def _index_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index from ``bucket`` (a hash of signature and length partition) to set ``node``.

    Uses prefix filtering: with signatures ordered rarest first, two sufficiently similar sets share a signature in
    their prefixes, so only the prefixes are indexed. Signatures unique to one set sort first and need no entry. Each
    set is also indexed in the next partition up, so that it can match larger sets. ``from_last`` is the suffix length:
    the number of the set's signatures from the indexed one onwards.
    """
    postings = sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared_counts = materialize(
        postings.groupBy("signature").count().filter("count > 1"), "shared-signatures"
    )
    hot_keys = find_hot_keys(shared_counts, ["signature"], weight=F.col("count"))
    with_counts = salted_left_join(
        postings, shared_counts, hot_keys, spread_by=["node"]
    ).dropna(subset="count")
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("signature"))
    )
    ranked = with_counts.withColumn("from_last", suffix_length)
    partition = length_partition(F.col("size"), threshold)
    buckets = F.array(
        F.xxhash64("signature", partition), F.xxhash64("signature", partition + 1)
    )
    prefixes = ranked.filter(F.col("from_last") / F.col("size") >= threshold)
    entries = prefixes.select(
        "node", "size", "from_last", F.explode(buckets).alias("bucket")
    )
    return materialize(entries, "signature-index")


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs ``(one, other)`` whose exact Jaccard similarity reaches ``threshold``."""
    pairs = materialize(candidates.filter("one != other").distinct(), "candidates")
    with_left = join_salted(pairs, sets.toDF("one", "one_set"), ["one"], "other")
    with_both = join_salted(
        with_left, sets.toDF("other", "other_set"), ["other"], "one"
    )
    return with_both.filter(
        thresholded_jaccard(F.col("one_set"), F.col("other_set"), threshold) > 0
    ).select("one", "other")


def _build_similarity_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Build enough edges to connect all similar sets, avoiding all-pairs comparison in large near-duplicate clusters.

    The first pass compares each set with one leader per bucket, which connects most of such a cluster. The second pass
    compares only the sets outside a bucket's largest component with the rest of the bucket, since every pair that is
    still unconnected includes one of them. The overlap of two sets is bounded by their suffix lengths from their rarest
    common signature, and they are paired only if that bound can reach the threshold. This prunes texts that share
    little more than long boilerplate.
    """
    index = _index_entries(sets, threshold)
    leaders = index.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_members")
    )
    members = materialize(
        join_salted(index, leaders.filter("n_members > 1"), ["bucket"], "node"),
        "bucket-members",
    )
    roots = find_roots(
        _verified(
            members.select("node", "leader").toDF("one", "other"), sets, threshold
        )
    )

    with_roots = join_salted(members, roots, ["node"], "bucket", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = with_roots.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("top")
    )
    remaining = join_salted(with_roots, largest_components, ["bucket"], "node").filter(
        "root != top.root"
    )
    n_slices = F.ceil(F.col("n_members") / MEMBERS_PER_SLICE)
    left = remaining.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    ).alias("one")
    right = with_roots.withColumn("slice", F.pmod("node", n_slices)).alias("other")
    max_overlap = F.least("one.from_last", "other.from_last")
    max_similarity = max_overlap / (
        F.col("one.size") + F.col("other.size") - max_overlap
    )
    unconnected = F.col("one.root") != F.col("other.root")
    joined = left.join(right, ["bucket", "slice"]).filter(
        unconnected & (max_similarity >= threshold)
    )
    pairs = joined.select(
        F.least("one.node", "other.node"), F.greatest("one.node", "other.node")
    ).toDF("one", "other")
    return _verified(pairs, sets, threshold).union(roots)


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_signatures`` and ``class_id`` for each row.

    ``class_id`` is the smallest id in the row's connected component of similar fingerprints. No similar pair is missed,
    and identical fingerprints are searched only once. Null and empty texts form one cluster, duplicate rows are
    preserved, ``class_id`` is null only if every id in the cluster is null, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    fingerprints = docs.select(
        "doc_id", spot_signatures(F.col("text"), settings).alias("signatures")
    )
    with_nodes = fingerprints.withColumns(
        {"node": F.xxhash64("signatures"), "n_signatures": F.size("signatures")}
    )
    fingerprints = materialize(
        with_nodes.withColumn(ROW_ID, F.monotonically_increasing_id()), "signatures"
    )
    members = fingerprints.select("doc_id", "node", "n_signatures")
    clustered = with_components(
        members,
        "node",
        _build_similarity_edges(
            _find_candidate_sets(fingerprints, threshold), threshold
        ),
    )
    return clustered.select(
        "doc_id", "n_signatures", F.col("component_id").alias("class_id")
    )
