"""Test SpotSigs signatures and the pruned similarity search against brute force."""

from itertools import groupby

import pytest
import regex

from shelfcast.llm import spotsigs, tables
from shelfcast.llm.spotsigs import SpotSettings, compare_texts, near_duplicate_classes
from shelfcast.operators.skew import ROWS_PER_SALT_SETTING
from shelfcast.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_docs,
    generate_text,
    min_component_ids,
)


def reference_signatures(text, settings=SpotSettings()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    step = settings.spot_distance
    lookahead = settings.spot_distance * settings.chain_length
    signatures, next_words = set(), []
    for word in reversed(words):
        if word not in settings.anchors:
            next_words = [word, *next_words][:lookahead]
        elif len(next_words) >= step:
            signatures.add((word, *next_words[step - 1 :: step]))
    chains = [tuple(words[i : i + lookahead + 1 : step]) for i in range(len(words))]
    for is_anchor, run in groupby(chains, lambda chain: chain[0] in settings.anchors):
        if not is_anchor and len(gap_chains := list(run)) > settings.max_gap:
            signatures.update(gap_chains)
    return frozenset(signatures or chains or ([text] if text else []))


def jaccard(left, right):
    return (
        len(left & right) / (len(left) + len(right) - len(left & right))
        if left or right
        else 1.0
    )


def compare_text_pairs(spark, pairs, **options):
    return compare_texts(
        create_local_df(spark, pairs, "text string, other string"),
        "text",
        ["other"],
        **options,
    )


def make_listing_text(prefix, n_entries):
    return " | ".join(f"{prefix}{i}" for i in range(n_entries))


def test_different_listings_with_shared_footer_do_not_match(spark):
    left, right = (
        f"{make_listing_text(prefix, 100)}\nPrices are subject to change."
        for prefix in ("bolt", "seed")
    )
    row = compare_text_pairs(spark, [(left, right)]).first()
    assert row.other_likeness < 0.05 and not row.other_matches
    docs = make_docs(spark, [(1, left), (2, right), (3, left.replace("bolt50", "nut"))])
    assert {
        row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()
    } == {1: 1, 2: 2, 3: 1}


def test_listing_remains_similar_after_inserting_sentence_anywhere(spark):
    text = make_listing_text("bolt", 100)
    sentence = "Thanks for the kind order."
    variants = [
        f"{text} {sentence}",
        f"{sentence} {text}",
        text.replace("bolt50", f"{sentence} bolt50"),
    ]
    assert all(
        row.other_likeness > 0.85
        for row in compare_text_pairs(
            spark, [(text, variant) for variant in variants]
        ).collect()
    )


def test_boilerplate_without_anchors_does_not_change_fingerprint(spark):
    article = "At a rally to kick off the campaign season, the mayor was very clear."
    row = compare_text_pairs(
        spark, [(article, f"Home News Sports {article.upper()} Contact Imprint")]
    ).first()
    assert (row.other_likeness, row.other_matches, row.other_fingerprint) == (
        1.0,
        True,
        row.text_fingerprint,
    )
    assert len(row.text_fingerprint) == 16 * len(["at", "a", "to", "the", "the", "was"])


@pytest.mark.parametrize(
    "settings", [SpotSettings(), SpotSettings(spot_distance=2, chain_length=3)]
)
def test_similarity_matches_jaccard_of_reference_signatures(spark, settings):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "the of and",
        "word the",
        "no anchor here at",
        "list lacking anchors",
    ]
    pairs = [
        *zip(texts, texts),
        *zip(texts, texts[1:]),
        *(
            (generate_text(n, 99), replace_random_words(generate_text(n, 99), n, n))
            for n in range(20)
        ),
    ]
    expected = [
        jaccard(
            reference_signatures(left, settings), reference_signatures(right, settings)
        )
        for left, right in pairs
    ]
    rows = compare_text_pairs(spark, pairs, settings=settings).collect()
    assert [(row.other_likeness, row.other_matches) for row in rows] == [
        (value, value >= 0.8) for value in expected
    ]


def test_classes_match_brute_force_with_large_near_duplicate_cluster(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(spotsigs, "MEMBERS_PER_SLICE", 16)
    rows = EDGE_CASE_ROWS + [
        (100 + row.doc_id, row.text)
        for row in tables.read_documents(spark, small_dir).collect()
    ]
    rows += [
        (1000 + n, replace_random_words(generate_text(1, 120), n, 1 + n % 9))
        for n in range(150)
    ]
    rows += [(2000 + n, generate_text(2, round(30 * 1.17**n))) for n in range(16)]
    members = [(doc_id, reference_signatures(text)) for doc_id, text, *_ in rows]
    class_ids = min_component_ids(
        members, lambda left, right: jaccard(left, right) >= 0.8
    )
    expected = [
        (doc_id, len(signatures), class_id)
        for (doc_id, signatures), class_id in zip(members, class_ids)
    ]
    assert to_multiset(
        near_duplicate_classes(make_docs(spark, rows, clashing=True))
    ) == to_multiset(expected)


def test_salting_hot_signature_preserves_index_entries(spark, configure):
    rows = [
        (node, [-1, node // 2, 1000 + node // 3, 2000 + node // 5, 3000 + node // 50])
        for node in range(300)
    ]
    signatures_df = create_local_df(
        spark, rows, "node bigint, signatures array<bigint>"
    )
    unsalted_entries = spotsigs._index_entries(signatures_df, 0.8).collect()
    configure(ROWS_PER_SALT_SETTING, 16)
    assert to_multiset(spotsigs._index_entries(signatures_df, 0.8)) == to_multiset(
        unsalted_entries
    )
    assert (
        len(unsalted_entries) == len(rows) * 2 * 2
    )  # Each set's two rarest signatures, in two length partitions


def test_only_distinct_sets_that_can_match_are_indexed(spark, monkeypatch):
    indexed_dfs = []
    original_index_entries = spotsigs._index_entries
    monkeypatch.setattr(spotsigs, "PROBED_SIGNATURES", 300)
    monkeypatch.setattr(
        spotsigs,
        "_index_entries",
        lambda *args: indexed_dfs.append(args[0]) or original_index_entries(*args),
    )
    rows = [
        (n, f"{make_listing_text(f'part{n}x', 50)} Prices are subject to change.")
        for n in range(30)
    ]
    rows += [
        (30, rows[0][1]),
        (31, make_listing_text("bolt", 18)),
        (32, make_listing_text("bolt", 18).replace("bolt1 ", "nut ")),
    ]
    assert (
        jaccard(reference_signatures(rows[31][1]), reference_signatures(rows[32][1]))
        == 0.8
    )

    classes = near_duplicate_classes(make_docs(spark, rows)).collect()

    assert {row.doc_id: row.class_id for row in classes} == {
        n: n for n in range(32)
    } | {30: 0, 32: 31}
    assert [df.count() for df in indexed_dfs] == [2]


def test_prunes_candidate_pairs_sharing_only_boilerplate(spark, monkeypatch):
    candidate_dfs = []
    original_verified = spotsigs._verified
    monkeypatch.setattr(
        spotsigs,
        "_verified",
        lambda *args: candidate_dfs.append(args[0]) or original_verified(*args),
    )
    rows = [
        (node, [*range(17), *range(100 * node, 100 * node + 3)])
        for node in range(1, 61)
    ]
    signatures_df = create_local_df(
        spark, rows, "node bigint, signatures array<bigint>"
    )
    assert spotsigs._build_similarity_edges(signatures_df, 0.8).collect() == []
    assert sum(df.distinct().count() for df in candidate_dfs) <= len(rows)


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        near_duplicate_classes(no_docs).collect()
        == compare_text_pairs(spark, []).collect()
        == []
    )
