"""Synthetic test documents and brute-force helpers shared across tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import tables
from shelfcast.rows import create_local_df

CONFLICTING_COLUMNS = (
    "block class_id component_id count doc_key fingerprint host identity ids item_id key lang_pred length node offset "
    "piece place rank root row rule score signatures slice spans start terms text_hash verdict"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which about a quarter of the words are English stop words."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and", "is"]) if rng.random() < 0.25 else word
        for word in rare_words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = "".join(rng.choices("wxyz", k=7))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\n\x0b", "en"),
    (4, "12 34 ... !!!", "en"),
    (5, "Word", "en"),
    (6, "Größe İstanbul ΣΊΣΥΦΟΣ 漢字 😀 a b\x00c é <|endoftext|>", "de"),
    (7, generate_text(7, 60), "en"),
    (7, generate_text(7, 60), "en"),
    (7, generate_text(8, 40), None),
    (None, generate_text(9, 50), "en"),
    (None, None, None),
    (-(1 << 63), generate_text(7, 60).upper(), "en"),
    ((1 << 63) - 1, generate_text(10, 80_000), "en"),
]


def make_docs(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (doc_id, text, *(lang or ["en"]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    docs = create_local_df(spark, full_rows, tables.SCHEMAS["documents"]).coalesce(2)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_component_ids(
    members: Sequence[tuple[int | None, Hashable]], has_edge: Callable
) -> list[int | None]:
    """For each ``(doc_id, node)``, return the smallest non-null ID in the node's component, if any."""
    components = find_connected_components((node for _, node in members), has_edge)
    min_ids = {}
    for doc_id, node in sorted(
        (member for member in members if member[0] is not None),
        key=lambda member: member[0],
    ):
        min_ids.setdefault(components[node], doc_id)
    return [min_ids.get(components[node]) for _, node in members]
