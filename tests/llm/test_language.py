"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import base64
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from shelfcast.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs


def reference_profile(texts, size):
    padded = (
        f"_{word}_" for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts["_"]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_language_prediction(text, profiles):
    doc_profile = reference_profile([text], profiles.document_size)

    def distance(lang):
        ranks = {ngram: rank for rank, ngram in enumerate(profiles.ngrams[lang])}
        return sum(
            abs(ranks[ngram] - rank) if ngram in ranks else profiles.size
            for rank, ngram in enumerate(doc_profile)
        )

    nearest_lang = min(sorted(profiles.ngrams), key=distance)
    return nearest_lang, pytest.approx(
        1 - distance(nearest_lang) / (profiles.size * len(doc_profile))
    )


def test_profiles_and_distances_match_reference(sample_docs):
    docs = sample_docs.filter("doc_id < 80")
    profiles = fit_language_profiles(docs, size=200, document_size=120)
    rows = identify_languages(docs, profiles).collect()
    for lang, ngrams in profiles.ngrams.items():
        assert ngrams == reference_profile(
            [row.text for row in rows if row.lang == lang], 200
        )
    assert [(row.lang_pred, row.score) for row in rows] == [
        reference_language_prediction(row.text, profiles) for row in rows
    ]


def test_accuracy_on_held_out_documents(spark, medium_dir, sample_docs):
    held_out = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(sample_docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) / len(held_out) > 0.98


def test_filter_keeps_corpus_and_drops_non_alphabetic_and_unknown_language_texts(
    spark, sample_docs
):
    invalid_rows = [
        (-1, "Это предложение написано по-русски."),
        (-2, "这是一个句子"),
        (-3, "123 456"),
        (-4, None),
        (-5, ""),
    ]
    filtered_df = filter_known_languages(
        sample_docs.union(make_docs(spark, invalid_rows)),
        fit_language_profiles(sample_docs),
    )
    assert tuple(filtered_df.agg(F.count("*"), F.min("doc_id")).first()) == (
        sample_docs.count(),
        0,
    )


def test_filter_drops_unknown_latin_script_texts_and_keeps_short_valid_texts(
    spark, sample_docs
):
    # The sentences and noise are synthetic.
    rng = random.Random(1)
    unknown_texts = [
        "De regering heeft gisteren besloten dat alle scholen volgende week weer open gaan, ondanks de zorgen.",
        "Il governo ha deciso ieri che tutte le scuole riapriranno la prossima settimana, nonostante i dubbi.",
        "Hallitus päätti eilen, että kaikki koulut avataan ensi viikolla vanhempien huolista huolimatta.",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore.",
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)),
        base64.b64encode(rng.randbytes(400)).decode(),
    ]
    short_texts = [
        " ".join(row.text.split()[:5])
        for row in sample_docs.filter("doc_id < 50").collect()
    ]
    unknown_df = make_docs(
        spark, [(-1, text, lang) for text in unknown_texts for lang in ("en", None)]
    )
    docs = sample_docs.union(unknown_df).union(
        make_docs(spark, [(-2, text, None) for text in short_texts])
    )
    filtered_df = filter_known_languages(docs, fit_language_profiles(docs)).filter(
        "doc_id < 0"
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(short_texts)


def test_classifies_all_edge_case_rows(awkward_docs):
    profiles = fit_language_profiles(awkward_docs)
    rows = identify_languages(awkward_docs, profiles).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("de", "en") if has_letter else ("und",))
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    filtered_df = filter_known_languages(awkward_docs, profiles)
    assert filtered_df.columns == awkward_docs.columns and {
        row.score for row in filtered_df.collect()
    } == {"score"}


def test_breaks_ties_alphabetically(spark):
    docs = make_docs(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    rows = identify_languages(docs, fit_language_profiles(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("aa", 1)}


def test_filter_drops_only_non_alphabetic_texts_from_unlabelled_corpus(spark):
    docs = make_docs(
        spark, [(1, "some words"), (2, "слова"), (3, "12 34"), (4, ""), (5, None)]
    )
    unlabelled_df = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {
        row.doc_id
        for row in filter_known_languages(
            unlabelled_df, fit_language_profiles(unlabelled_df)
        ).collect()
    } == {1, 2}


def test_predicts_undetermined_without_training_data(spark, no_docs):
    profiles = fit_language_profiles(no_docs)
    assert identify_languages(no_docs, profiles).collect() == []
    assert (
        identify_languages(make_docs(spark, [(1, "some words")]), profiles)
        .first()
        .lang_pred
        == "und"
    )
