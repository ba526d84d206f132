"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

A *protected entity* is a specific e-mail address, IP address, card number or phone number, or a term listed in the
policy. Masking it is not enough if it can be inferred from context, as an address can from a surname. Document
frequencies are therefore computed over the whole corpus for entity ``c``, for term ``t``, and for their co-occurrence.
The term's *disclosure* of the entity is ``PMI(c; t) / IC(c)``, where ``IC(c) = -log p(c)``; it is 1 if the term never
occurs without the entity. In documents where they co-occur, a term that reaches the disclosure threshold is replaced
with its most specific generalisation below the threshold, or redacted if there is none. Documents without an entity
are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfcast.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Span,
    normalise_identifier,
    find_identifiers,
)
from shelfcast.llm.text import Words, ragged_range, run_starts
from shelfcast.llm.workers import (
    SLICE_ROW_BITS,
    as_strings,
    to_record_batches,
    ship_package,
    slices,
)
from shelfcast.operators.skew import join_salted
from shelfcast.sources.storage import materialize

PROTECTED = "protected"
REVEALING = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

TERM_COUNT_SLICE_BYTES = 8 << 20
"""Each task pre-aggregates term counts over this many bytes of text before returning them to Spark."""

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SANITISED_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
_CONTEXT_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_hash": pa.int64(),
        "entity": pa.string(),
        "terms": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected terms, disclosure thresholds and generalisation settings.

    A term is revealing if it reaches ``max_disclosure`` and co-occurs with the entity in ``min_texts`` distinct texts.
    One text suffices by default: a word that only ever occurs with an address may well be its owner's name.
    An entity found in several distinct texts co-occurs with all their words, at any distance. If it is found in only
    one, counts cannot distinguish a name from other rare words, so only terms within ``window`` words are considered.
    Words are generalised through ``broader``, a taxonomy of single lower-case words, and finally truncated to their
    first ``stem_chars`` characters.
    """

    max_disclosure: float = 0.9
    window: int = 5
    min_texts: int = 1
    protected_terms: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    stem_chars: int = 3

    def may_apply(self, text: Column) -> Column:
        """Return a prefilter matching every text with an entity. Other texts are neither shuffled nor rewritten."""
        protected_pattern = "".join(
            f"|(?iu:{re.escape(term)})" for term in self.protected_terms
        )
        return F.coalesce(
            text.rlike(IDENTIFIER_PREFILTER_PATTERN + protected_pattern), F.lit(False)
        )

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entity mentions in the text."""
        if not self.protected_terms:
            return find_identifiers(text)
        return find_identifiers(text) + [
            Span(PROTECTED, *match.span()) for match in self._named.finditer(text)
        ]

    @cached_property
    def _named(self) -> re.Pattern:
        longest_first = "|".join(
            map(re.escape, sorted(self.protected_terms, key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)", re.IGNORECASE)


class _TermHierarchy:
    """Generalisation levels of a word: itself, each broader word in turn, and its stem. All are scored the same way."""

    def __init__(self, policy: SanitisationPolicy) -> None:
        self._broader = dict(policy.broader)
        self._stem_chars = policy.stem_chars
        words = Words([*self._broader, *self._broader.values()])
        if (np.diff(words.first) != 1).any():
            raise ValueError("the taxonomy must consist of single words")
        child_hashes, parent_hashes = np.split(words.hashes(), 2)
        self._narrow = np.sort(child_hashes)
        self._broad = parent_hashes[np.argsort(child_hashes)]
        self._height, frontier = 0, set(self._broader)
        while frontier:
            self._height, frontier = (
                self._height + 1,
                {self._broader[word] for word in frontier} & self._broader.keys(),
            )
            if self._height > len(self._broader):
                raise ValueError("the taxonomy has a cycle")

    def terms(self, words: Words) -> np.ndarray:
        """Return one row of term hashes per level, truncated so that a hash and a text index fit in 64 bits."""
        levels = [words.hashes()]
        for _ in range(self._height):
            indices = np.searchsorted(self._narrow, levels[-1]) % len(self._narrow)
            levels.append(
                np.where(
                    self._narrow[indices] == levels[-1],
                    self._broad[indices],
                    levels[-1],
                )
            )
        levels.append(~words.hashes(self._stem_chars))
        return np.array(levels).view(np.int64) >> SLICE_ROW_BITS

    def spellings(self, word: str) -> list[str]:
        """Return the word's text form at each generalisation level."""
        levels = [word.lower()]
        for _ in range(self._height):
            levels.append(self._broader.get(levels[-1], levels[-1]))
        return [*levels, f"{word[: self._stem_chars]}*"]


def _distinct_terms_per_text(ladder: _TermHierarchy, texts: pa.Array) -> np.ndarray:
    words = Words(list(as_strings(texts)))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.first))
    keys = np.sort(ladder.terms(words) << SLICE_ROW_BITS | text_indices, axis=None)
    return keys[run_starts(keys)] >> SLICE_ROW_BITS


def _count_terms(
    ladder: _TermHierarchy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (
            batch["text"][chunk]
            for chunk in slices(batch["text"], TERM_COUNT_SLICE_BYTES)
        ):
            terms = np.concatenate(
                [
                    _distinct_terms_per_text(ladder, texts[chunk])
                    for chunk in slices(texts)
                ]
            )
            yield pa.record_batch(
                list(np.unique(terms, return_counts=True)), ["term", "n_docs"]
            )


def _extract_context_terms(
    policy: SanitisationPolicy, ladder: _TermHierarchy, text: str
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each entity in a text with the distinct terms in its mentions and their context windows."""
    spans_by_entity: dict[str, list[tuple[int, int]]] = {}
    for span in policy.mentions(text):
        spans_by_entity.setdefault(normalise_identifier(text, span), []).append(
            (span.start, span.end)
        )
    if not spans_by_entity:
        return
    words = Words([text])
    terms = ladder.terms(words)
    for entity, mentions in spans_by_entity.items():
        starts, ends = np.array(mentions).T + words.text_starts[0]
        window_starts = np.maximum(
            np.searchsorted(words.ends, starts, "right") - policy.window, 0
        )
        window_ends = np.minimum(
            np.searchsorted(words.starts, ends) + policy.window, len(words.starts)
        )
        yield entity, np.unique(
            terms[:, ragged_range(window_starts, window_ends - window_starts)]
        )


def _extract_context_batches(
    policy: SanitisationPolicy,
    ladder: _TermHierarchy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    contexts = (
        (*keys, *entity_context)
        for batch in batches
        for *keys, text in zip(
            batch["doc_key"].to_pylist(),
            batch["text_hash"].to_pylist(),
            as_strings(batch["text"]),
        )
        for entity_context in _extract_context_terms(policy, ladder, text)
    )
    return to_record_batches(
        contexts, _CONTEXT_SCHEMA, lambda context: context[-1].nbytes
    )


def _build_entity_contexts(
    candidate_docs: DataFrame, policy: SanitisationPolicy, ladder: _TermHierarchy
) -> DataFrame:
    """Return one row per document and hashed ``entity``, with its context ``terms``, its document frequency
    ``n_entity``, and whether it ``recurs`` in distinct texts.
    """
    texts = candidate_docs.select(
        "doc_key", F.xxhash64("row.text").alias("text_hash"), "row.text"
    )
    raw_contexts = texts.mapInArrow(
        partial(_extract_context_batches, policy, ladder),
        from_arrow_schema(_CONTEXT_SCHEMA),
    )
    contexts = materialize(
        raw_contexts.withColumn("entity", F.xxhash64("entity")), "contexts"
    )
    entity_stats = contexts.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        (F.min("text_hash") != F.max("text_hash")).alias("recurs"),
    )
    max_texts = F.when(F.col("recurs"), F.col("n_entity")).otherwise(1)
    contexts_with_stats = join_salted(
        contexts,
        entity_stats.where(max_texts >= policy.min_texts),
        ["entity"],
        "doc_key",
    )
    return materialize(contexts_with_stats, "counted-contexts")


def _find_cooccurrences(
    candidate_docs: DataFrame, contexts: DataFrame, ladder: _TermHierarchy
) -> DataFrame:
    """Return each ``term`` that co-occurs with an entity, per document.

    A document's recurring entities share the same terms, so these are listed once, with the largest ``n_entity``.
    """

    @F.arrow_udf("array<bigint>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.unique(ladder.terms(Words([text]))) for text in as_strings(texts)],
            pa.list_(pa.int64()),
        )

    recurring = (
        contexts.where("recurs")
        .groupBy("doc_key", "recurs")
        .agg(F.max("n_entity").alias("n_entity"))
    )
    matched_docs = candidate_docs.select("doc_key", "row.text").join(
        materialize(recurring, "recurring-entities"), "doc_key"
    )
    doc_terms = materialize(
        matched_docs.withColumn("terms", extract_terms("text")).drop("text"),
        "document-terms",
    )
    window_terms = contexts.where(~F.col("recurs")).select(doc_terms.columns)
    return (
        window_terms.union(doc_terms)
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )


def _is_revealing(policy: SanitisationPolicy, n_docs: int, n_both: str) -> Column:
    """Check the disclosure threshold using ``n_term``, ``n_entity`` and the co-occurrence count column ``n_both``."""
    information_content = F.log(F.lit(n_docs) / F.col("n_entity"))
    mutual_information = information_content + F.log(F.col(n_both) / F.col("n_term"))
    return (mutual_information >= policy.max_disclosure * information_content) & (
        mutual_information > 0
    )


def _find_revealing_terms(
    docs: DataFrame,
    candidate_docs: DataFrame,
    policy: SanitisationPolicy,
    ladder: _TermHierarchy,
) -> DataFrame:
    """Return, per ``doc_key``, the ``terms`` that reach the disclosure threshold for an entity in that document.

    Most terms are too frequent to qualify even if they occurred in all of the entity's documents, especially for rarer
    entities, so they are pruned first. This bound is exact for an entity in a single text, whose duplicates all have
    the same terms. For recurring entities, the remaining co-occurrences are counted and joined back to their documents.
    """
    contexts = _build_entity_contexts(candidate_docs, policy, ladder)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_terms, ladder), "term bigint, n_docs bigint"
    )
    frequencies = partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_term"))
    is_revealing = partial(_is_revealing, policy, docs.count())
    cooccurrences = join_salted(
        _find_cooccurrences(candidate_docs, contexts, ladder),
        frequencies,
        ["term"],
        "doc_key",
    )
    rare_terms = cooccurrences.where(is_revealing(n_both="n_entity")).drop("n_entity")

    recurring_entities = contexts.where("recurs").drop("terms").distinct()
    candidate_terms = materialize(
        rare_terms.join(recurring_entities, ["doc_key", "recurs"], "left"),
        "candidate-terms",
    )
    single_text_terms = candidate_terms.where(~F.col("recurs"))
    recurring_candidates = candidate_terms.where("recurs")
    pair_counts = recurring_candidates.groupBy(
        "entity", "n_entity", "term", "n_term"
    ).agg(F.count("*").alias("n_both"), F.count_distinct("text_hash").alias("n_texts"))
    if policy.min_texts > 1:
        pair_counts = pair_counts.where(F.col("n_texts") >= policy.min_texts)
    revealing_pairs = materialize(
        pair_counts.where(is_revealing(n_both="n_both")).select("entity", "term"),
        "revealing-terms",
    )
    recurring_terms = join_salted(
        recurring_candidates,
        revealing_pairs.hint("merge"),
        ["entity", "term"],
        "doc_key",
    )
    return (
        recurring_terms.unionByName(single_text_terms)
        .groupBy("doc_key")
        .agg(F.collect_set("term").alias("terms"))
    )


def _generalise_terms(
    ladder: _TermHierarchy, text: str, mentions: Sequence[Span], terms: Sequence[int]
) -> Iterator[tuple[Span, str]]:
    """Yield the span and replacement of every revealing word outside the entity mentions."""
    words = Words([text])
    is_revealing = np.isin(ladder.terms(words), terms)
    mention_mask = np.zeros(len(text), bool)
    for mention in mentions:
        mention_mask[mention.start : mention.end] = True
    for word_index in np.flatnonzero(is_revealing[0]):
        start, end = (
            int(offsets[word_index] - words.text_starts[0])
            for offsets in (words.starts, words.ends)
        )
        if not mention_mask[start:end].any():
            levels = zip(ladder.spellings(text[start:end]), is_revealing[:, word_index])
            yield Span(REVEALING, start, end), next(
                (term for term, unsafe in levels if not unsafe), REDACTION_PLACEHOLDER
            )


def _sanitise_text(
    policy: SanitisationPolicy,
    ladder: _TermHierarchy,
    text: str,
    terms: Sequence[int] | None,
) -> tuple[str, list[Span]]:
    mentions = policy.mentions(text)
    replacements = {mention: f"[{mention.kind.upper()}]" for mention in mentions}
    if terms:
        replacements.update(_generalise_terms(ladder, text, mentions, terms))
    parts, cursor = [], 0
    for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [text[cursor : span.start], replacements[span]]
            cursor = span.end
    return "".join(parts) + text[cursor:], list(replacements)


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    spans_col: str | None = "spans",
) -> DataFrame:
    """Sanitise each row's ``text``: mask mentions with placeholders like ``[EMAIL]`` and generalise revealing words.

    ``spans_col``, unless None, is added or replaced. It lists the ``kind``, ``start`` and ``end`` of every change, in
    code points of the original text, ordered by kind (``email``, ``ip``, ``card``, ``phone``, ``protected``, ``term``)
    and then by position. Null and empty texts are unchanged and have no spans. Duplicate rows are all returned, and
    each counts as a document. Ids may be null, and no other column is modified.
    """
    ship_package(docs.sparkSession)
    ladder = _TermHierarchy(policy)
    is_candidate = policy.may_apply(F.col("text"))
    candidate_docs = docs.where(is_candidate).select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key")
    )

    @F.arrow_udf(from_arrow_type(_SANITISED_TYPE))
    def sanitise_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, terms in batches:
            for chunk in slices(texts):
                rows = zip(as_strings(texts[chunk]), terms[chunk].to_pylist())
                yield pa.array(
                    [_sanitise_text(policy, ladder, *row) for row in rows],
                    _SANITISED_TYPE,
                )

    docs_with_terms = candidate_docs.join(
        _find_revealing_terms(docs, candidate_docs, policy, ladder).hint("merge"),
        "doc_key",
        "left",
    )
    sanitised = docs_with_terms.select(
        "row", sanitise_batches("row.text", "terms").alias("new")
    ).select(
        F.col("row").withField("text", F.col("new.text")).alias("row"), "new.spans"
    )
    unchanged = docs.where(~is_candidate).select(
        F.struct("*").alias("row"), F.array().cast(from_arrow_type(_SPANS_TYPE))
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | (
        {spans_col: F.col("spans")} if spans_col else {}
    )
    return sanitised.union(unchanged).select(
        *(column.alias(name) for name, column in columns.items())
    )
