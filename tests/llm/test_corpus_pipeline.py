"""Test that each corpus pipeline stage handles its target rows and leaves the others unchanged."""

import corpus_pipeline
from shelfcast.llm import tables
from shelfcast.sources.storage import materialize
from tests.llm.corpora import to_multiset, make_docs, generate_text


def staged(spark, docs, data_dir):
    """Run the pipeline stages in order and return the collected output of each."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_affects_only_its_target_rows(spark, small_dir):
    benchmark_text = tables.read_benchmark(spark, small_dir).first().text
    rows = [(i, generate_text(i, 1500)) for i in range(10)]
    # The name and email address are synthetic.
    rows += [
        (10, "?! 42"),
        (11, rows[0][1]),
        (12, f"{rows[1][1]} end"),
        (13, f"{generate_text(13, 99)} {benchmark_text}"),
        (14, f"{generate_text(14, 50)} and is of the Qzyx a@example.org"),
    ]
    docs = make_docs(spark, rows)
    *results, sequences = staged(spark, docs, small_dir)
    dropped_ids = [
        set(range(15)) - {row.doc_id for row in stage_rows} for stage_rows in results
    ]
    assert dropped_ids == [{10}, {10, 11, 12}, {10, 11, 12, 13}, {10, 11, 12, 13}]
    sanitised = (14, f"{generate_text(14, 50)} and is of the [REDACTED] [EMAIL]")
    assert to_multiset(results[-1]) == to_multiset(
        make_docs(spark, [*rows[:10], sanitised])
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {*range(10), 14}


def test_each_stage_handles_edge_cases(spark, small_dir, awkward_docs):
    row_counts = [
        stage(spark, awkward_docs, small_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts[:-1] == [8, 8, 13, 13] and row_counts[-1] > 0


def test_empty_input_returns_no_rows(spark, small_dir, no_docs):
    assert staged(spark, no_docs, small_dir) == [[]] * 5


def test_sample_corpus_is_packed_efficiently(spark, small_dir):
    sequences = corpus_pipeline.run(spark, small_dir).collect()
    n_docs = tables.read_documents(spark, small_dir).count()
    assert (
        0.8 * n_docs
        < len({doc_id for row in sequences for doc_id in row.doc_ids})
        < n_docs
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 2048 * len(sequences)
