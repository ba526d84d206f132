"""Fixtures for small document tables. All text in these tests is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import tables
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs


@pytest.fixture
def awkward_docs(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls, empty and very long texts, duplicate rows and IDs, and collisions with operator columns."""
    return make_docs(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    """An empty documents table."""
    return make_docs(spark, [])


@pytest.fixture
def sample_docs(spark: SparkSession, medium_dir: str) -> DataFrame:
    """The sample corpus."""
    return tables.read_documents(spark, medium_dir)
