"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. All stages except the last preserve their input columns, including extra columns of any name. Text is
never truncated, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import tables
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import filter_known_languages, fit_language_profiles
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.queries import TOKENIZER
from shelfcast.llm.sanitisation import sanitise
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tokens import Encoding, resolve_tokenizer_path
from shelfcast.sources.storage import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the corpus labels and drop documents that have no letters or match no profile.

    Null and empty texts are dropped. Rows with a null ``lang`` and extra copies of a row do not affect the fit but are
    filtered like any other row. If the corpus has no labels, every document containing a letter is kept.
    """
    return filter_known_languages(docs, fit_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance of at most 4 and keep the smallest id per cluster.

    Null texts and texts without words form one cluster. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any ``benchmark`` item in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and the words that reveal them, then recompute ``n_chars``.

    All rows are kept, including duplicates. Text without identifiers, including null or empty text, is unchanged.
    """
    sanitised = sanitise(docs, spans_col=None)
    return sanitised.withColumn("n_chars", F.length("text").cast("bigint")).select(
        docs.columns
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens, one sequence per row.

    Null or empty text encodes to just the EOS token. Oversized documents are chunked, and duplicates are all packed.
    """
    return pack_sequences(
        docs, Encoding(resolve_tokenizer_path(TOKENIZER), end_id=0, id_bytes=2)
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's output is materialized as Parquet and read
    back by the next stage.
    """
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
