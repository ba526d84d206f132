"""Test that token records and packed sequences contain exactly the IDs produced by tokenizing each full text."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries, tables, token_records, tokens
from shelfcast.llm.tokens import Encoding, resolve_tokenizer_path
from shelfcast.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_docs,
    generate_text,
    with_conflicting_columns,
)


@cache
def tokenizer(name=queries.TOKENIZER):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text, end_id, name=queries.TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(rows, capacity):
    encoded = ((doc_id, reference_token_ids(text, 0)) for doc_id, text, *_ in rows)
    return [
        (doc_id, start // capacity, tuple(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_sequence_lengths(placements):
    """Assert that ``(sequence, offset, length)`` placements have no gaps or overlaps; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.fixture
def encoding():
    return Encoding(resolve_tokenizer_path(queries.TOKENIZER), end_id=0)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    word_cache = tokens._WordTokenCache(tokenizer(name).to_str())
    rng = random.Random(3)
    assert word_cache.by_word == (name == queries.TOKENIZER)
    parts = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 ​'́Σİße1.-\x00😀漢",
        "'s",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J",
        "\u030c",
        *'!"#&,?]',
        "ᄀ",
        "ᅡ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert word_cache.ids(text.encode()) == pack_token_ids(
            reference_token_ids(text, 0, name)[:-1]
        )


def test_sample_corpus_round_trips_through_record_files(spark, small_dir):
    rows = sorted(tables.read_documents(spark, small_dir).collect())
    encoded = [reference_token_ids(row.text, 1) for row in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert queries.token_record_checksums(spark, small_dir).collect() == expected


def test_edge_cases_round_trip_with_ordered_and_shuffled_reads(
    spark, awkward_docs, tmp_path
):
    output_dir = str(tmp_path / "odd name 100%")
    token_records.write_records(
        awkward_docs,
        output_dir,
        Encoding(resolve_tokenizer_path(queries.TOKENIZER), 70_000),
        n_shards=3,
    )
    rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [reference_token_ids(text, 70_000) for _, text, _ in rows]
    expected = [
        (row[0], start, pack_token_ids(ids))
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert token_records.read_records(spark, output_dir).collect() == expected
    shuffled, same_seed_rows, other_seed_rows = (
        token_records.read_shuffled(spark, output_dir, seed).collect()
        for seed in (1, 1, 2)
    )
    assert (
        to_multiset(shuffled) == to_multiset(expected)
        and shuffled == same_seed_rows
        and shuffled not in (other_seed_rows, expected)
    )


def test_frames_match_documented_layout_and_corruption_is_detected(
    spark, encoding, tmp_path
):
    token_records.write_records(
        make_docs(spark, [(5, "two words")]), str(tmp_path), encoding
    )
    (records_path,), (index_path,) = tmp_path.glob("*.records"), tmp_path.glob(
        "*.index"
    )
    payload = struct.pack("<?qB3H", True, 5, 2, *reference_token_ids("two words", 0))

    def append_masked_crc(data):
        crc = zlib.crc32(data)
        return data + struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    frame = append_masked_crc(struct.pack("<Q", len(payload))) + append_masked_crc(
        payload
    )
    assert (records_path.read_bytes(), index_path.read_bytes()) == (
        frame,
        struct.pack("<3Q", 0, len(frame), 0),
    )
    # Simulate corruption: a modified token ID, a modified length and a truncated file.
    for corrupted in (
        frame[:-6] + b"\xff" + frame[-5:],
        b"\x01" + frame[1:],
        frame[:-1],
    ):
        records_path.write_bytes(corrupted)
        with pytest.raises(PythonException, match="is damaged"):
            token_records.read_records(spark, str(tmp_path)).collect()


def test_ignores_uncommitted_shards_and_does_not_overwrite_committed_output(
    spark, no_docs, encoding, tmp_path
):
    (tmp_path / "part-000000-lost.records").write_bytes(
        b"left by an attempt that never finished"
    )
    with pytest.raises(FileNotFoundError):
        token_records.read_records(spark, str(tmp_path))
    assert token_records.write_records(no_docs, str(tmp_path), encoding) == []
    assert token_records.read_records(spark, str(tmp_path)).collect() == []
    assert token_records.read_shuffled(spark, str(tmp_path), seed=1).collect() == []
    with pytest.raises(FileExistsError):
        token_records.write_records(no_docs, str(tmp_path), encoding)


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_from_length_histogram_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + slot // run.per_sequence,
            run.first_offset + slot % run.per_sequence * run.length,
            run.length,
        )
        for run in packing.plan_slots(Counter(lengths), 24)
        for slot in range(run.n_pieces)
    ]
    assert validate_sequence_lengths(placements) == reference_best_fit(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(4)
    assert (
        len(
            packing.plan_slots(
                {length: rng.randrange(10**10) for length in range(1, 2049)}
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.plan_slots({9: 1}, 8)


def test_sample_corpus_packing_matches_best_fit_decreasing(spark, small_dir):
    rows = queries.packed_pieces(spark, small_dir).collect()
    pieces = reference_chunks(tables.read_documents(spark, small_dir).collect(), 2048)
    expected = [
        (doc_id, piece, 2048 * piece, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, piece, ids in pieces
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    sequence_lengths = validate_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == reference_best_fit([row.length for row in rows], 2048)


def test_packing_skewed_lengths_is_independent_of_partitioning_and_row_order(spark):
    rows = [(i, 0, 7 if i % 2 else 1 + i % 29) for i in range(1500)]
    pieces_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    )
    placements = packing.assign_pieces_to_sequences(pieces_df, 32).collect()
    assert validate_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in placements
    ) == reference_best_fit([row[2] for row in rows], 32)
    assert {row.rank for row in placements} == {"rank"}
    assert to_multiset(
        packing.assign_pieces_to_sequences(
            pieces_df.repartition(5).sortWithinPartitions(F.desc("doc_id")), 32
        )
    ) == to_multiset(placements)


def test_edge_cases_round_trip_through_packed_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a " * 63, "en"),
        (21, "a " * 64, "en"),
        (22, generate_text(1, 90), "en"),
    ]
    encoding = Encoding(resolve_tokenizer_path(queries.TOKENIZER), end_id=0, id_bytes=2)
    actual = []
    for row in packing.pack_sequences(
        make_docs(spark, rows, clashing=True), encoding, 64
    ).collect():
        assert len(row.input_ids) == sum(row.lengths) == row.n_tokens <= 64
        chunks = (
            tuple(row.input_ids[end - length : end])
            for length, end in zip(row.lengths, accumulate(row.lengths))
        )
        actual += zip(row.doc_ids, row.pieces, chunks)
    assert to_multiset(actual) == to_multiset(reference_chunks(rows, 64))


def test_empty_input_returns_no_sequences(no_docs, encoding):
    assert packing.pack_sequences(no_docs, encoding).collect() == []
