"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

A page is a sequence of blocks, each either main text or boilerplate. The CRF is trained on *labelled pages*, which have
``html`` and a ``main_text`` with one block per line. Each page is then decoded in full within its input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.crf import Chain, ChainModel, fit_chain_model
from shelfcast.llm.html_blocks import parse_page
from shelfcast.llm.page_features import CONTENT, HEADINGS, build_feature_chain, roles
from shelfcast.llm.workers import as_strings, to_record_batches, ship_package, slices

_EXAMPLE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "relations": pa.list_(pa.string()),
        "labels": pa.list_(pa.bool_()),
    }
)


def _apply_html_udf(extract_fn: Callable[[str], str | None]) -> Column:
    @F.arrow_udf("string")
    def extract_page_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for chunk in slices(pages):
                yield pa.array(map(extract_fn, as_strings(pages[chunk])), pa.string())

    return extract_page_text("html")


def sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to ``max_pages`` distinct pages deterministically, based on the hash of ``html``."""
    n_buckets = max(pages_df.count() // (2 * max_pages), 1)
    sample_df = pages_df.where(
        F.col("html").isNotNull() & (F.xxhash64("html") % n_buckets == 0)
    )
    return (
        sample_df.distinct()
        .orderBy(F.xxhash64("html"), *pages_df.columns)
        .limit(max_pages)
    )


def _extract_article_text(markup: str) -> str | None:
    page = parse_page(markup)
    if sum(element.tag == "article" for element in page.elements) != 1:
        return None
    roles_by_element = {None: {"outside"}}
    for element in page.elements:
        direct_roles = roles(element.tag, element.attributes) - {CONTENT}
        roles_by_element[element] = (
            set()
            if element.tag == "article"
            else roles_by_element[element.parent] | direct_roles
        )
    allowed_roles = {True: {"header"}, False: set()}
    main_lines = [
        block.text
        for block in page.blocks
        if roles_by_element[block.element]
        <= allowed_roles[block.element.tag in HEADINGS]
    ]
    return "\n".join(main_lines) or None


def label_by_markup(pages_df: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to ``max_pages`` pages and return those with exactly one ``article`` element as weakly labelled pages.

    ``main_text`` is the article text, excluding elements marked up as navigation, ads, comments or other boilerplate.
    """
    ship_package(pages_df.sparkSession)
    return (
        sample_pages(pages_df.select("html"), max_pages)
        .withColumn("main_text", _apply_html_udf(_extract_article_text))
        .dropna()
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_example(
        markup: str, main_text: str
    ) -> tuple[list[str], list[str], list[bool]]:
        page = parse_page(markup)
        main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        features, relations = build_feature_chain(page)
        return (
            list(map(" ".join, features)),
            relations,
            [block.text in main_lines for block in page.blocks],
        )

    rows = (
        row
        for batch in batches
        for row in map(build_example, *map(as_strings, batch.columns))
    )
    return to_record_batches(rows, _EXAMPLE_SCHEMA, lambda row: sum(map(len, row[0])))


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2000, max_blocks: int = 500
) -> ChainModel:
    """Train the CRF on a sample of up to ``max_pages`` labelled pages, excluding those with over ``max_blocks`` blocks.

    Both limits apply only to training. Rows with nulls are dropped and the rest are deduplicated. With no training
    examples, the model predicts no main text.
    """
    ship_package(labelled_df.sparkSession)
    sample_df = sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    examples_df = sample_df.mapInArrow(
        _build_training_examples, from_arrow_schema(_EXAMPLE_SCHEMA)
    ).where(F.size("labels") <= max_blocks)
    chains = [
        (
            Chain([feature_names.split(" ") for feature_names in features], relations),
            labels,
        )
        for features, relations, labels in examples_df.collect()
    ]
    return fit_chain_model(chains)


def predict_main_text(model: ChainModel, markup: str) -> str:
    """Return the blocks of a page that the model labels as main text, joined by spaces in document order."""
    page = parse_page(markup)
    return " ".join(
        block.text
        for block, is_main in zip(page.blocks, model.decode(build_feature_chain(page)))
        if is_main
    )


def extract_main_text(pages_df: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the main text extracted from ``html``, overwriting any existing column of that name.

    Null HTML or a page without main text yields an empty string. Pages are never truncated, a block with tied label
    scores is treated as boilerplate, and duplicate rows are preserved.
    """
    ship_package(pages_df.sparkSession)
    return pages_df.withColumn(
        "text", _apply_html_udf(lambda markup: predict_main_text(model, markup))
    )
