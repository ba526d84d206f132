"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import folders


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local session shared by all tests, with code caches sized for the codegen of thousands of small queries."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=1g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest sample dataset."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample dataset with enough shop-item pairs to evaluate models and estimates."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables with edge-case values."""
    return folders.write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def single_month_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables with one row each."""
    return folders.write_single_month_folder(tmp_path_factory.mktemp("single"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty tables."""
    return folders.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def lopsided_dirs(tmp_path_factory: pytest.TempPathFactory) -> list[str]:
    """Two datasets: sales with no valid requests or scores, and requests and scores with no valid sales."""
    sales = [folders.sale(block, 1, 10, 1.0) for block in (0, 2, 5)]
    return [
        folders.write_folder(
            tmp_path_factory.mktemp("unasked"),
            daily_sales=sales,
            forecast_requests=[(None, 1, 10)],
        ),
        folders.write_folder(
            tmp_path_factory.mktemp("unsold"),
            daily_sales=[folders.sale(3, 1, 10, None, None)],
            forecast_requests=[(0, 1, 10)],
            outside_scores=[(3, 1, 10, 0.5, 2.0, None), (4, 1, 10, None, 2.0, None)],
        ),
    ]


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Synthetic sales with a signal that any working model should learn."""
    sales, requests = folders.make_synthetic_demand()
    return folders.write_folder(
        tmp_path_factory.mktemp("planted"),
        daily_sales=sales,
        forecast_requests=requests,
    )


@pytest.fixture(params=["small_dir", "odd_dir", "single_month_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small, edge-case, single-month and empty datasets."""
    return request.getfixturevalue(request.param)
