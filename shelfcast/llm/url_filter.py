"""Allow or block URLs based on rules and a domain blocklist, using Bloom filter cascades.

Each URL has a few *lookup keys*: a suffix of its host, optionally followed by a prefix of its path. The cascades are
built over the universe of all URL keys, so lookups are exact and the pages need no join or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bloom_cascade import MAX_LISTED_KEYS, build_cascade
from shelfcast.rows import array_literal, collect_aggregates
from shelfcast.sources.storage import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(column: Column | str) -> Column:
    return F.translate(column, _UPPER_CASE, _UPPER_CASE.lower())


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lower-cased host, between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _make_lookup_key_builder(entries: DataFrame) -> Callable[[Column, Column], Column]:
    """Return a function that builds a URL's lookup keys for every host depth and path length in ``entries``."""
    depths, lengths = collect_aggregates(
        entries,
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    )

    def build_keys(host: Column, path: Column) -> Column:
        def build_keys_at_depth(depth: Column) -> Column:
            suffix = F.call_function("substring_index", host, F.lit("."), -depth)
            return F.transform(
                array_literal(lengths, "int"),
                lambda length: F.concat(suffix, F.left(path, length)),
            )

        return F.flatten(F.transform(array_literal(depths, "int"), build_keys_at_depth))

    return build_keys


def _shard_keys(keys: DataFrame, max_keys: int) -> Iterator[DataFrame]:
    n_shards = math.ceil(keys.count() / max_keys)
    return (
        keys.filter(F.pmod(F.xxhash64("key"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )


def _with_matching_entries(
    urls: DataFrame, output_col: str, entries: DataFrame, n_urls: int, max_keys: int
) -> DataFrame:
    """Add ``output_col`` with each URL's matching entries. A list too large for one cascade takes one pass per shard."""
    keys = _make_lookup_key_builder(entries)(F.col("host"), F.col("path"))
    universe = urls.select(F.explode(keys).alias("key"))
    urls = urls.withColumn(output_col, F.array().cast("array<string>"))
    for shard_id, shard in enumerate(
        _shard_keys(entries.select(F.concat("host", "path").alias("key")), max_keys)
    ):
        matches = F.filter(keys, build_cascade(shard, universe, n_urls).contains)
        urls = (materialize(urls, "judged-urls") if shard_id else urls).withColumn(
            output_col, F.concat(output_col, matches)
        )
    return urls


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    max_keys: int = MAX_LISTED_KEYS // 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page, replacing any columns with those names.

    ``rules`` has columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match applies and is reported in ``rule`` as host
    plus path; block rules win ties. If no rule matches, a URL is blocked when its host is a ``host`` in
    ``blocked_domains`` or a subdomain of one.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. A null rule path is treated as
    empty, and entries without a host or with an unknown verdict are ignored. Duplicate rows are preserved.
    """
    normalized = rules.select(
        "verdict",
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    filter_lists = {
        ALLOW: normalized.filter(F.col("verdict") == ALLOW),
        BLOCK: normalized.filter(F.col("verdict") == BLOCK),
        "listed": blocked_domains.select(
            _ascii_lower("host").alias("host"), F.lit("").alias("path")
        ),
    }
    urls = pages.select(
        F.struct("*").alias("row"),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    n_urls = pages.count()
    for name, entries in filter_lists.items():
        urls = _with_matching_entries(
            urls, name, entries.filter(F.col("host") != ""), n_urls, max_keys
        )

    def build_sort_keys(verdict: str) -> Column:
        return F.transform(
            verdict,
            lambda rule: F.struct(
                F.length(rule), F.lit(verdict).alias("verdict"), rule.alias("rule")
            ),
        )

    with_best_rule = urls.withColumn(
        "best", F.array_max(F.concat(build_sort_keys(ALLOW), build_sort_keys(BLOCK)))
    )
    verdict = F.coalesce(
        "best.verdict", F.when(F.size("listed") > 0, BLOCK).otherwise(ALLOW)
    )
    columns = {name: F.col("row")[name] for name in pages.columns}
    columns |= {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("best.rule"),
        "verdict": verdict,
    }
    return with_best_rule.select(
        *(column.alias(name) for name, column in columns.items())
    )
