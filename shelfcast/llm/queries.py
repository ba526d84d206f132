"""Predefined queries that run the operators over the full ``documents`` or ``pages`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import tables
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.identifiers import IDENTIFIER_KINDS
from shelfcast.llm.language import identify_languages, fit_language_profiles
from shelfcast.llm.packing import split_into_pieces, assign_pieces_to_sequences
from shelfcast.llm.sanitisation import sanitise
from shelfcast.llm.simhash import near_duplicate_components
from shelfcast.llm.spotsigs import near_duplicate_classes
from shelfcast.llm.token_records import read_records, write_records
from shelfcast.llm.tokens import Encoding, resolve_tokenizer_path
from shelfcast.llm.url_filter import classify_urls
from shelfcast.rows import create_local_df
from shelfcast.sources.storage import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"

# Verdict, host and path of each URL rule.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Tracking, adult, gambling, pharmacy and link-farm sites, blocked when no URL rule matches.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = tables.read_documents(spark, data_dir).withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate component, linking fingerprints within Hamming distance 4."""
    components = near_duplicate_components(
        tables.read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_record_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "token-records")
    encoding = Encoding(resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=1)
    write_records(tables.read_documents(spark, data_dir), output_dir, encoding)
    n_tokens = F.expr("length(ids) div 4").alias("n_tokens")
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_records(spark, output_dir).select("doc_id", "start", n_tokens, checksum)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, linking spot signatures with a Jaccard similarity of 0.8 or more."""
    return near_duplicate_classes(tables.read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has 80% or more of the item's five-word shingles."""
    return find_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, identifier span digest, modified spans and sanitised text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "text",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and return each piece's sequence and offset."""
    pieces = split_into_pieces(
        tables.read_documents(spark, data_dir),
        Encoding(resolve_tokenizer_path(TOKENIZER, tokenizer_dir), end_id=0),
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    blocklist = create_local_df(spark, zip(BLOCKED_DOMAINS), "host string")
    return classify_urls(
        tables.read_pages(spark, data_dir).select("page_id", "url"), rules, blocklist
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
blocked AS (SELECT unnest({BLOCKED_DOMAINS}) AS host)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule,
       coalesce(r.verdict, CASE WHEN EXISTS (FROM blocked b WHERE ends_with('.' || u.host, '.' || b.host))
                                THEN 'block' ELSE 'allow' END) AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY u.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
