"""Bloom filter cascades are exact over their key universe, and URL verdicts follow the allow/block rules."""

import random

import duckdb
from pyspark.sql import functions as F

from shelfcast.llm.bloom_cascade import build_cascade
from shelfcast.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from shelfcast.llm.url_filter import classify_urls
from shelfcast.rows import create_local_df
from tests.llm.corpora import to_multiset, with_conflicting_columns


def judged(spark, urls, rules, blocked_hosts, **options):
    pages = with_conflicting_columns(create_local_df(spark, zip(urls), "url string"))
    rules = create_local_df(spark, rules, "verdict string, host string, path string")
    verdicts = classify_urls(
        pages,
        rules,
        create_local_df(spark, zip(blocked_hosts), "host string"),
        **options,
    )
    return verdicts.select("url", "host", "path", "rule", "verdict")


def test_cascade_is_exact_and_uses_few_bytes_per_key(spark):
    universe = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), (F.col("id") % 30 == 0).alias("listed")
    )
    cascade = build_cascade(universe.filter("listed"), universe.union(universe), 60_000)
    assert universe.filter(cascade.contains(F.col("key")) != F.col("listed")).isEmpty()
    assert len(cascade.levels) >= 3
    assert 8 * sum(len(level.words) for level in cascade.levels) < 3 * 2000


def test_url_verdicts_match_sql_without_joins_shuffles_or_python_udfs(
    spark, medium_dir
):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
    verdicts = url_verdicts(spark, medium_dir)
    assert to_multiset(verdicts) == to_multiset(
        connection.sql(URL_VERDICTS_SQL).fetchall()
    )
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Join", "Exchange", "Python"))


def test_classifies_edge_case_urls(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/1?q=/de/#x",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.example.com?next=http://b.net/", "a.example.com", "", None, "allow"),
        (
            "http://É.example.com/de/\nx",
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        ("http://a.spam.org/fr/", "a.spam.org", "/fr/", "org/fr/", "allow"),
        ("http://a.spam.org/fr", "a.spam.org", "/fr", None, "block"),
        ("http://a.spam.org/fr", "a.spam.org", "/fr", None, "block"),
        ("http://both.test/x", "both.test", "/x", "both.test", "block"),
        ("://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("allow", "both.test", None),
        ("block", "BOTH.test", ""),
        ("block", None, "/"),
        (None, "planet", "/"),
    ]
    actual = judged(
        spark,
        [row[0] for row in expected],
        URL_RULES + edge_case_rules,
        ["Spam.org", "spam.org", None, ""],
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_blocklist_exceeding_max_keys_is_applied_in_shards(spark):
    blocked_ids = set(random.Random(6).sample(range(400), 90))
    urls = [f"http://www.site{site_id}.test/" for site_id in range(300)]
    actual = judged(
        spark, urls, [], [f"site{site_id}.test" for site_id in blocked_ids], max_keys=50
    )
    assert {row.url for row in actual.filter("verdict = 'block'").collect()} == {
        urls[n] for n in blocked_ids if n < 300
    }


def test_empty_input_returns_no_rows(spark):
    assert judged(spark, [], URL_RULES, []).collect() == []
