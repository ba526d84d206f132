"""Test SimHash, the anchor-point search and connected components against brute force."""

import random
import re
from collections import Counter

import pytest
import xxhash

from shelfcast.llm import simhash
from shelfcast.llm.components import find_roots
from shelfcast.llm.queries import simhash_components
from shelfcast.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    find_connected_components,
    make_docs,
    generate_text,
    min_component_ids,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def within_hamming_distance(max_distance):
    return (
        lambda left, right: ((left ^ right) & UINT64_MASK).bit_count() <= max_distance
    )


def reference_components(rows):
    members = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    return [
        (*member, component_id)
        for member, component_id in zip(
            members, min_component_ids(members, within_hamming_distance(4))
        )
    ]


def flip_bits(value, rng, n_bits, bit_positions=range(64)):
    return (
        (value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))) + (1 << 63)
    ) % (1 << 64) - (1 << 63)


def cluster_fingerprints(spark, fingerprints, **options):
    edges = simhash.link_fingerprints(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), **options
    ).collect()
    pairs = {frozenset(edge) for edge in edges}
    return find_connected_components(
        fingerprints, lambda left, right: frozenset((left, right)) in pairs
    )


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(
            sample_docs.collect()
        )
    ]
    assert to_multiset(simhash_components(spark, medium_dir)) == to_multiset(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_clusters_match_brute_force_at_hamming_threshold(spark, distance):
    rng = random.Random(distance)
    seeds = [flip_bits(rng.getrandbits(64), rng, 0) for _ in range(400)] + [0, -1]
    fingerprints = seeds + [
        flip_bits(seed, rng, n_bits)
        for seed in seeds
        for n_bits in (distance, distance + 1)
    ]
    assert cluster_fingerprints(
        spark, fingerprints, max_distance=distance
    ) == find_connected_components(fingerprints, within_hamming_distance(distance))


def test_tiling_skewed_anchor_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = list({flip_bits(12345, rng, 5, range(32, 64)) for _ in range(600)})
    fingerprints += [
        flip_bits(fingerprint, rng, 3) for fingerprint in fingerprints[:100]
    ]
    assert cluster_fingerprints(
        spark, fingerprints, tile_side=40
    ) == find_connected_components(fingerprints, within_hamming_distance(4))
    tiles_df = simhash._assign_tiles(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"), 4, 40
    )
    assert (
        max(Counter(row.tile for row in tiles_df.collect()).values())
        < len(fingerprints) / 4
    )


def test_root_is_smallest_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(100, 140), 40)
    edges = (
        [(i, i + 1) for i in range(40)]
        + list(zip(shuffled, shuffled[1:]))
        + [(999, i) for i in range(500, 700)]
    )
    edges += [(rng.randrange(-99, -1), rng.randrange(-99, -1)) for _ in range(70)] + [
        (7, 7),
        (0, 1),
        (1, 0),
    ]
    edge_set = set(edges)
    components = find_connected_components(
        {node for edge in edges for node in edge},
        lambda *pair: pair in edge_set or pair[::-1] in edge_set,
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert to_multiset(
        find_roots(create_local_df(spark, edges, "one bigint, other bigint"))
    ) == to_multiset(expected)


def test_edge_cases_match_brute_force(awkward_docs):
    rows = simhash.near_duplicate_components(awkward_docs).collect()
    assert to_multiset(
        (doc_id, fingerprint & UINT64_MASK, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == to_multiset(reference_components(EDGE_CASE_ROWS))


def test_keeps_one_row_per_component(awkward_docs):
    deduplicated_df = simhash.drop_near_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, None, -(1 << 63), (1 << 63) - 1]
    )


def test_deduplicates_rows_with_same_id_and_text(spark):
    docs = make_docs(
        spark,
        [
            (1, generate_text(1, 30), "fr"),
            (1, generate_text(1, 30), "de"),
            (1, generate_text(1, 30), "de"),
        ],
    )
    assert [row.lang for row in simhash.drop_near_duplicates(docs).collect()] == ["de"]


def test_null_id_is_not_treated_as_zero(spark):
    docs = make_docs(
        spark, [(None, generate_text(1, 30), "de"), (0, generate_text(1, 30), "fr")]
    )
    assert [row.doc_id for row in simhash.drop_near_duplicates(docs).collect()] == [0]


@pytest.mark.parametrize("second_id", [1, 2], ids=["repeated ids", "distinct ids"])
def test_texts_are_shuffled_once(spark, configure, second_id):
    docs = make_docs(
        spark,
        [(1, generate_text(1, 30), "en"), (second_id, generate_text(2, 30), "en")],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduplicated_df._jdf.queryExecution(), "formatted"
    )
    shuffled_columns = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("row#" in columns for columns in shuffled_columns) == 1


def test_empty_input_returns_no_rows(no_docs):
    assert (
        simhash.near_duplicate_components(no_docs).collect()
        == simhash.drop_near_duplicates(no_docs).collect()
        == []
    )
