"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import pytest
import regex

from shelfcast.llm import tables
from shelfcast.llm.decontamination import (
    SHINGLE_BATCH_SIZE,
    ItemIndex,
    SearchSettings,
    drop_contaminated,
    find_contamination,
)
from shelfcast.llm.queries import benchmark_contamination
from shelfcast.llm.text import Words
from shelfcast.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    make_docs,
    generate_text,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_contamination(docs, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, *_ in docs]
    counts = (
        (doc_id, item_id, len(item), len(item & doc))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item
    )
    return [(*row, row[3] / row[2]) for row in counts if row[3] / row[2] >= 0.8]


def make_benchmark_items(spark, rows):
    return create_local_df(spark, rows, tables.SCHEMAS["benchmark"])


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_docs):
    expected = reference_contamination(
        sample_docs.collect(), tables.read_benchmark(spark, medium_dir).collect()
    )
    assert expected and to_multiset(
        benchmark_contamination(spark, medium_dir)
    ) == to_multiset(expected)


def test_finds_edited_split_and_truncated_items_across_item_and_block_sizes(spark):
    items = [
        (size, generate_text(size, size))
        for size in [*range(5, 42), 68, 69, 132, 133, 300, 900]
    ]
    docs = []
    for size, text in items:
        words = text.split()
        split_text = f"{' '.join(words[: size // 2])} {generate_text(1, 300)} {' '.join(words[size // 2 :])}"
        for variant in (
            ",\n".join(words).upper(),
            replace_random_words(text, size, 1),
            " ".join(words[size // 7 :]),
            split_text,
            text[: len(text) // 2],
        ):
            docs.append(
                (
                    len(docs),
                    f"{generate_text(1000 + len(docs), len(docs) % 97)} {variant} {generate_text(len(docs) + 2000, len(docs) % 5 * 90)}",
                )
            )
    expected = reference_contamination(docs, items)
    assert {row[-1] == 1 for row in expected} == {True, False}
    docs_df = make_docs(spark, docs)
    items_df = make_benchmark_items(spark, items)
    small_block_settings = SearchSettings(block_bytes=80_000)
    assert to_multiset(find_contamination(docs_df, items_df)) == to_multiset(expected)
    assert to_multiset(
        find_contamination(docs_df, items_df, small_block_settings)
    ) == to_multiset(expected)
    clean_ids = {
        row.doc_id
        for row in drop_contaminated(docs_df, items_df, small_block_settings).collect()
    }
    assert clean_ids == set(range(len(docs))) - {row[0] for row in expected}


def test_finds_short_item_anywhere_in_long_document():
    item = generate_text(1, 12)
    words = generate_text(2, SHINGLE_BATCH_SIZE + 500).split()
    index = ItemIndex([(1, item)], SearchSettings())
    for position in (0, SHINGLE_BATCH_SIZE - 4, SHINGLE_BATCH_SIZE, len(words)):
        assert index.search(
            [" ".join([*words[:position], item, *words[position:]])]
        ) == [[(1, 8, 8)]]


@pytest.mark.parametrize(
    ("n_words", "n_parts", "gap"), [(130, 4, 300), (300, 10, 1000), (260, 7, 20_000)]
)
def test_finds_item_split_into_distant_parts(n_words, n_parts, gap):
    filler = f" {generate_text(-1000, gap)} "
    for seed in range(10):
        item = generate_text(seed, n_words)
        parts = (
            item.split()[n_words * n // n_parts : n_words * (n + 1) // n_parts]
            for n in range(n_parts)
        )
        text = filler.join(map(" ".join, parts))
        (expected,) = reference_contamination([(0, text)], [(1, item)])
        assert ItemIndex([(1, item)], SearchSettings()).search([text]) == [
            [expected[1:4]]
        ]


def test_phrase_shared_by_all_items_yields_few_candidates():
    phrase = "which of the following is"
    index = ItemIndex(
        [(i, f"{phrase} {generate_text(i, 40)}") for i in range(200)], SearchSettings()
    )
    texts = Words(
        [
            f"{generate_text(i + 500, 80)} {phrase} {generate_text(i + 900, 80)}"
            for i in range(100)
        ]
    )
    assert len(index._candidates(*texts.shingles(5))) < 200 * 100 / 100


def test_indexes_items_without_collecting_to_driver(spark, monkeypatch):
    items = [(i, generate_text(i, 30)) for i in range(50)]
    docs = [(1, f"{generate_text(99, 40)} {items[7][1]}")]
    items_df = make_benchmark_items(spark, items)
    original_collect = type(items_df).collect
    row_counts = []

    def spy_collect(df):
        collected = original_collect(df)
        row_counts.append(len(collected))
        return collected

    monkeypatch.setattr(type(items_df), "collect", spy_collect)
    assert to_multiset(
        find_contamination(make_docs(spark, docs), items_df)
    ) == to_multiset(reference_contamination(docs, items))
    assert max(row_counts) == 1


def test_edge_cases_match_brute_force(spark, awkward_docs):
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (4, "the"),
        (None, generate_text(9, 20)),
        (5, generate_text(7, 30)),
        (5, generate_text(7, 30)),
        (6, generate_text(10, 15)),
    ]
    assert to_multiset(
        find_contamination(awkward_docs, make_benchmark_items(spark, items))
    ) == to_multiset(reference_contamination(EDGE_CASE_ROWS, items))
    clean_df = drop_contaminated(awkward_docs, make_benchmark_items(spark, items))
    assert clean_df.columns == awkward_docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [1, 2, 3, 4, 6, 7, None]


def test_empty_tables_have_no_contamination(spark, no_docs, awkward_docs):
    assert (
        find_contamination(
            no_docs, make_benchmark_items(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert drop_contaminated(
        awkward_docs, make_benchmark_items(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
