"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A *profile* lists the top character n-grams of a text in descending order of frequency. The n-grams have one to three
characters and come from lowercased words padded with ``_``. Ties are broken by length, shortest first, and then
alphabetically. A document is assigned the language with the smallest out-of-place distance to its own profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import CODE_BITS, fold_to_code_points, ragged_range, run_starts
from shelfcast.llm.workers import as_strings, ship_package, slices
from shelfcast.rows import array_literal

UNDETERMINED = "und"

MAX_LANGUAGES = 2000
"""Limits the model size. Input with more distinct labels is rejected, since they cannot all be languages."""

MIN_TEXTS_FOR_MEDIAN = 20
"""With fewer texts than this a profile overfits, so their scores do not generalise to unseen texts."""

# An n-gram is three code points packed into an integer, where 1 is padding and 0 is an unused slot.
_GRAM_BITS = 3 * CODE_BITS
_GRAM_MASK = (1 << _GRAM_BITS) - 1
_CODE_MASK = (1 << CODE_BITS) - 1
_SHIFTS = (2 * CODE_BITS, CODE_BITS, 0)
_PADDING = 1


def _pack_ngram(ngram: str) -> int:
    return sum(
        (_PADDING if character == "_" else ord(character)) << shift
        for character, shift in zip(ngram, _SHIFTS)
    )


def _unpack_ngram(ngram: int) -> str:
    codes = (ngram >> shift & _CODE_MASK for shift in _SHIFTS)
    return "".join("_" if code == _PADDING else chr(code) for code in codes if code)


def _count_ngrams(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts. Return group IDs, n-grams and counts, ordered by n-gram length and then key.

    Only trigrams are sorted. Shorter n-grams are their prefixes, so they are counted by summing contiguous runs.
    """
    codes, offsets = fold_to_code_points(texts, "LM")
    codes = np.maximum(codes, _PADDING).astype(np.uint64)
    group_bits = np.repeat(group_ids.astype(np.uint64) << _GRAM_BITS, np.diff(offsets))
    keys, counts = np.unique(
        group_bits | codes[:-2] << _SHIFTS[0] | codes[1:-1] << _SHIFTS[1] | codes[2:],
        return_counts=True,
    )
    first_in_word, second_in_word = (
        (keys >> shift & _CODE_MASK) != _PADDING for shift in _SHIFTS[:2]
    )
    counts_by_length = []
    for shift, within_word in zip(
        _SHIFTS, (first_in_word, first_in_word | second_in_word, second_in_word)
    ):
        prefixes = keys[within_word] >> shift << shift
        run_offsets = run_starts(prefixes)
        counts_by_length.append(
            (prefixes[run_offsets], np.add.reduceat(counts[within_word], run_offsets))
        )
    keys, counts = map(np.concatenate, zip(*counts_by_length))
    return (
        (keys >> _GRAM_BITS).astype(np.int64),
        (keys & _GRAM_MASK).astype(np.int64),
        counts,
    )


def _build_text_profiles(
    texts: Sequence[str], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated profiles of all texts and the length of each profile."""
    doc_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort(doc_indices * counts.max(initial=0) - counts, kind="stable")
    n_distinct = np.bincount(doc_indices, minlength=len(texts))
    lengths = np.minimum(n_distinct, size)
    return (
        ngrams[order[ragged_range(np.cumsum(n_distinct) - n_distinct, lengths)]],
        lengths,
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of up to ``size`` n-grams per language. A document is classified by its top ``document_size`` n-grams."""

    ngrams: Mapping[str, Sequence[str]]
    size: int = 1000
    document_size: int = 300

    def identify(self, text: Column) -> Column:
        """Return a struct of the nearest language, ``lang``, and a ``score`` from 0 (maximum distance) to 1 (exact match).

        An n-gram missing from a language's profile adds a penalty of ``size``. Ties between languages are broken
        alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
        """

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = [
                prediction
                for chunk in slices(texts)
                for prediction in self._judge(list(as_strings(texts[chunk])))
            ]
            return pa.array(
                predictions, pa.struct([("lang", pa.string()), ("score", pa.float64())])
            )

        return predict_language(text)

    @cached_property
    def _rank_table(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The languages, sorted n-gram vocabulary and rank matrix. The last column is for out-of-vocabulary n-grams."""
        languages = sorted(self.ngrams)
        packed_profiles = [
            [_pack_ngram(ngram) for ngram in self.ngrams[language]]
            for language in languages
        ]
        vocabulary = np.array(sorted({_GRAM_MASK}.union(*packed_profiles)))
        ranks = np.full(
            (len(languages), len(vocabulary)), self.size + self.document_size, np.int32
        )
        for row, profile in zip(ranks, packed_profiles):
            row[np.searchsorted(vocabulary, profile)] = np.arange(len(profile))
        return languages, vocabulary, ranks

    def _judge(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        languages, vocabulary, ranks = self._rank_table
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        ngrams, lengths = _build_text_profiles(texts, self.document_size)
        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        doc_ranks = ragged_range(0, lengths)
        vocab_indices = np.searchsorted(vocabulary, ngrams)
        vocab_indices[vocabulary[vocab_indices] != ngrams] = -1
        rank_diffs = (
            np.minimum(np.abs(row[vocab_indices] - doc_ranks), self.size)
            for row in ranks
        )
        distances = np.array(
            [np.bincount(doc_indices, diffs, len(texts)) for diffs in rank_diffs]
        )
        scores = 1 - distances.min(axis=0) / (self.size * np.maximum(lengths, 1))
        return [
            (
                (languages[nearest_idx], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, nearest_idx, score in zip(
                texts, distances.argmin(axis=0), scores.tolist()
            )
        ]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch["text"]):
            labels = batch["lang"][chunk].dictionary_encode()
            label_indices, ngrams, counts = _count_ngrams(
                list(as_strings(batch["text"][chunk])), labels.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(label_indices),
                    "ngram": ngrams,
                    "n": counts,
                }
            )


def fit_language_profiles(
    labelled_df: DataFrame, size: int = 1000, document_size: int = 300
) -> LanguageProfiles:
    """Fit one profile per ``lang`` on the full ``text``. Rows where either is null are skipped; duplicates are counted."""
    ship_package(labelled_df.sparkSession)
    texts_df = labelled_df.select("lang", "text").dropna()
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams_by_language, "lang string, ngram long, n long"
    )
    counts_df = partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    length = sum(
        (F.col("ngram") % (1 << shift) > 0).cast("int") for shift in _SHIFTS[:2]
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), length, "ngram")
    )
    top_ngrams_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    ranked_ngrams = F.array_sort(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = (
        top_ngrams_df.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    return LanguageProfiles(
        {lang: list(map(_unpack_ngram, ngrams)) for lang, ngrams in profiles},
        size,
        document_size,
    )


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, overwriting existing columns with those names. Predictions use only
    the ``text`` column.
    """
    ship_package(docs_df.sparkSession)
    predictions_df = docs_df.withColumn("lang_pred", profiles.identify(F.col("text")))
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def _compute_median_scores(
    docs_df: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Return the median score of correctly classified texts for each language that has enough of them."""
    if "lang" not in docs_df.columns:
        return {}
    predictions_df = identify_languages(
        docs_df.select("lang", "text").dropna(), profiles
    )
    # Round to limit the number of distinct values that the exact median keeps in memory.
    score = F.when(F.col("lang") == F.col("lang_pred"), F.round("score", 3))
    score_stats = (
        predictions_df.groupBy("lang_pred")
        .agg(F.median(score), F.count(score))
        .collect()
    )
    return {
        lang: median
        for lang, median, n_texts in score_stats
        if n_texts >= MIN_TEXTS_FOR_MEDIAN
    }


def filter_known_languages(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    min_median_ratio: float = 0.6,
) -> DataFrame:
    """Keep rows, unchanged, that score above both ``min_score`` and ``min_median_ratio`` times their language's median.

    Any text in a known script shares letters with some profile, so the threshold scales with the median score of the
    rows labelled with that language in ``lang``. A language with too few such rows falls back to ``min_score``, which
    drops texts that have no letters or use an unknown script.
    An empty model gives no basis for rejecting a text, so all rows that contain a letter are kept.
    """
    if not profiles.ngrams:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    ship_package(docs_df.sparkSession)
    median_scores = _compute_median_scores(docs_df, profiles)
    prediction = profiles.identify(F.col("text"))
    median_map = F.map_from_arrays(
        array_literal(median_scores.keys(), "string"),
        array_literal(median_scores.values(), "double"),
    )
    return docs_df.filter(
        prediction["score"]
        > F.greatest(
            F.lit(min_score), min_median_ratio * median_map[prediction["lang"]]
        )
    )
