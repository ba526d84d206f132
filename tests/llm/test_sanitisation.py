"""Test PII detection and disclosure risk against reference implementations. All names, addresses and numbers are
synthetic.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.identifiers import IDENTIFIER_PREFILTER_PATTERN, find_identifiers
from shelfcast.llm.queries import personal_data_spans
from shelfcast.llm.sanitisation import SanitisationPolicy, sanitise
from shelfcast.operators.skew import join_salted
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_docs, generate_text


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum((2 * digit - 9 * (digit > 4)) for digit in digits[-2::-2])
    ) % 10 == 0


# Unoptimised regex and validator for each identifier type.
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_term_spans(texts, policy):
    """Return the spans of quasi-identifier terms in each text, using corpus-wide co-occurrence counts."""
    words = [
        [(match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)]
        for text in texts
    ]
    doc_frequency = Counter(
        term for doc_words in words for term in {word for word, *_ in doc_words}
    )
    mentions = list(map(plain_identifiers, texts))
    contexts = defaultdict(lambda: defaultdict(set))
    for doc_idx, text in enumerate(texts):
        for kind, start, end in mentions[doc_idx]:
            overlapping = [
                i
                for i, (_, word_start, word_end) in enumerate(words[doc_idx])
                if word_start < end and word_end > start
            ]
            context = words[doc_idx][
                max(overlapping[0] - policy.window, 0) : overlapping[-1]
                + policy.window
                + 1
            ]
            contexts[kind, text[start:end].lower()][doc_idx].update(
                word for word, *_ in context
            )
    quasi_identifiers = defaultdict(set)
    for terms_by_doc in contexts.values():
        if len({texts[doc_idx] for doc_idx in terms_by_doc}) > 1:
            terms_by_doc = {
                doc_idx: {word for word, *_ in words[doc_idx]}
                for doc_idx in terms_by_doc
            }
        information_content = math.log(len(texts) / len(terms_by_doc))
        for term in set().union(*terms_by_doc.values()):
            docs_with_term = [
                doc_idx for doc_idx, context in terms_by_doc.items() if term in context
            ]
            pmi = math.log(
                len(docs_with_term)
                * len(texts)
                / (len(terms_by_doc) * doc_frequency[term])
            )
            n_texts = len({texts[doc_idx] for doc_idx in docs_with_term})
            if (
                n_texts >= policy.min_texts
                and pmi >= policy.max_disclosure * information_content
            ):
                for doc_idx in docs_with_term:
                    quasi_identifiers[doc_idx].add(term)
    return [
        [
            ("term", word_start, word_end)
            for word, word_start, word_end in words[doc_idx]
            if word in quasi_identifiers[doc_idx]
            and not any(
                word_start < end and word_end > start
                for _, start, end in mentions[doc_idx]
            )
        ]
        for doc_idx in range(len(texts))
    ]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_identifiers_match_reference_patterns_on_adversarial_text():
    rng, kind_counts = random.Random(5), Counter()
    parts = [
        *"0123456789",
        *"..  --+@@()_a",
        "255",
        "256",
        "007",
        "1.2.",
        "@b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "é😀",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(22)))
        spans = find_identifiers(text)
        assert spans == plain_identifiers(text)
        assert not spans or re.search(IDENTIFIER_PREFILTER_PATTERN, text)
        kind_counts.update(span.kind for span in spans)
    assert min(kind_counts[kind] for kind in REFERENCE_PATTERNS) > 50


def test_long_character_runs_do_not_match_or_hang(spark):
    rows = [
        (1, "a" * 500_000 + "@"),
        (2, "7" * 500_000),
        (3, "1.2.3." + "9" * 500_000),
        (4, "+1" + " " * 500_000),
    ]
    assert [row.spans for row in sanitise(make_docs(spark, rows)).collect()] == [[]] * 4


def test_sample_corpus_matches_brute_force(spark, medium_dir, sample_docs):
    docs = sample_docs.collect()
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, medium_dir).collect()
    }
    expected_term_spans = reference_term_spans(
        [doc.text for doc in docs], SanitisationPolicy()
    )
    assert len(rows_by_id) == len(docs) and any(expected_term_spans)
    for doc, term_spans in zip(docs, expected_term_spans):
        identifier_spans, row = plain_identifiers(doc.text), rows_by_id[doc.doc_id]
        counts = [
            sum(span[0] == kind for span in identifier_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert row[1:-1] == (
            *counts,
            hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest(),
            format_spans(identifier_spans + term_spans),
        )
        assert not plain_identifiers(row.text) and (
            identifier_spans or row.text == doc.text
        )


def test_quasi_identifiers_are_minimally_generalised(spark):
    description = "the Quixby Martellus oboist"
    rows = [
        (i, f"note{'s' * i} {description} q@example.org " + "and " * 20 + "Quixby")
        for i in range(3)
    ]
    rows += [
        (i, f"the market and musician {generate_text(i, 8)}") for i in range(3, 60)
    ]
    rows += [
        (i, f"{generate_text(i, 3)} the Zorbitol and Blue Fever") for i in (60, 61)
    ]
    taxonomy = {"oboist": "windplayer", "windplayer": "musician"}
    policy = SanitisationPolicy(
        min_texts=2, broader=taxonomy, protected_terms=["blue fever"]
    )
    texts = {
        row.doc_id: row.text
        for row in sanitise(make_docs(spark, rows), policy).collect()
    }
    assert (
        texts[0]
        == "note the [REDACTED] Mar* musician [EMAIL] " + "and " * 20 + "[REDACTED]"
    )
    assert texts[60] == f"{generate_text(60, 3)} the [REDACTED] and [PROTECTED]"
    assert all(texts[doc_id] == text for doc_id, text in rows[3:60])


@pytest.mark.parametrize("n_near", [0, 3, 9])
def test_masks_name_cooccurring_with_email_at_any_distance(spark, n_near):
    body = "we met and talked " * 10
    pii_texts = [
        f"Dear Quixby {body * (i + 1)}{'Quixby ' * (i < n_near)}q@example.org"
        for i in range(10)
    ]
    other_texts = ["Quixby talked", *(f"Dear {body}{i}" for i in range(90))]
    rows = list(enumerate(pii_texts + other_texts))
    masked_texts = [
        text.replace("Quixby", "[REDACTED]").replace("q@example.org", "[EMAIL]")
        for text in pii_texts
    ]
    sanitised_df = sanitise(make_docs(spark, [*rows, rows[0]])).select("doc_id", "text")
    assert to_multiset(sanitised_df) == to_multiset(
        [*enumerate(masked_texts + other_texts), (0, masked_texts[0])]
    )


def test_duplicate_texts_count_once_towards_min_texts(spark):
    rows = [
        (i, "rare words beside 10.0.0.1" if i < 20 else generate_text(i, 9))
        for i in range(60)
    ]
    sanitised_df = sanitise(make_docs(spark, rows), SanitisationPolicy(min_texts=2))
    assert {row.text for row in sanitised_df.filter("doc_id < 20").collect()} == {
        "rare words beside [IP]"
    }


def test_common_words_are_not_joined_back_to_documents(spark, monkeypatch):
    row_counts_by_join_key = {}

    def spy_join_salted(df, lookup, on, spread_by):
        row_counts_by_join_key[tuple(on)] = df.count()
        return join_salted(df, lookup, on, spread_by)

    monkeypatch.setattr("shelfcast.llm.sanitisation.join_salted", spy_join_salted)
    body = f"{generate_text(1, 200)} mail example org"
    pii_texts = [f"Quixby {body} mail@example.org{'!' * i}" for i in range(3)]

    sanitised_df = sanitise(make_docs(spark, enumerate(pii_texts + [body] * 40)))

    assert [
        row.text.split()[0] for row in sanitised_df.filter("doc_id < 3").collect()
    ] == ["[REDACTED]"] * 3
    # Only the name and its stem reach the join for each document containing PII.
    assert row_counts_by_join_key["entity", "term"] == 2 * len(pii_texts)


@pytest.mark.parametrize("min_texts", [1, 3])
def test_duplicate_rows_and_nulls_match_brute_force(spark, min_texts):
    body = "we met and talked " * 3
    pii_text = f"Quixby Zorbitol {body}10.0.0.1"
    rows = [
        (1, pii_text),
        (1, pii_text),
        (1, f"{pii_text} Vexley"),
        (None, f"Quixby {body}10.0.0.1 Yarwood 10.0.0.2"),
    ]
    rows += [
        (2, f"Quixby Ostrander {body}10.0.0.1 10.0.0.3"),
        (3, f"Ostrander Vexley {body}10.0.0.3"),
    ]
    rows += [(None, None), (4, ""), (5, "Vexley"), *((i, body) for i in range(6, 60))]
    policy = SanitisationPolicy(min_texts=min_texts)
    expected = reference_term_spans([text or "" for _, text in rows], policy)

    actual = sanitise(make_docs(spark, rows), policy).collect()

    assert any(expected)
    assert to_multiset(
        (row.doc_id, format_spans(span for span in row.spans if span.kind == "term"))
        for row in actual
    ) == to_multiset(
        (doc_id, format_spans(spans)) for (doc_id, _), spans in zip(rows, expected)
    )


def test_preserves_other_columns_for_edge_case_rows(spark):
    rows = [
        (None, "😀 a@b.co", None),
        (None, "😀 a@b.co", None),
        (30, "call +4222222222222 now", "en"),
    ]
    expected = [
        (None, "😀 [EMAIL]", None),
        (None, "😀 [EMAIL]", None),
        (30, "cal* [PHONE] [REDACTED]", "en"),
    ]
    docs = make_docs(spark, EDGE_CASE_ROWS + rows, clashing=True)
    actual = sanitise(docs, spans_col="changes")
    assert actual.columns == [*docs.columns, "changes"]
    actual = actual.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        EDGE_CASE_ROWS + expected
    )
    assert {(row.spans, row.row, row.terms) for row in actual} == {
        ("spans", "row", "terms")
    }
    spans = {span for row in actual for span in row.changes}
    assert spans == {
        ("email", 2, 8),
        ("card", 6, 19),
        ("phone", 5, 19),
        ("term", 0, 4),
        ("term", 20, 23),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert sanitise(no_docs).collect() == []


@pytest.mark.parametrize("broader", [{"a": "b", "b": "a"}, {"two words": "b"}])
def test_rejects_invalid_taxonomy(no_docs, broader):
    with pytest.raises(ValueError, match="taxonomy"):
        sanitise(no_docs, SanitisationPolicy(broader=broader))
