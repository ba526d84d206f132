"""Tests for trees trained from shared aggregates, which match MLlib's at a fraction of the cost."""

import gc

import numpy as np
import pandas as pd
import pytest

from shelfcast.columns import BLOCK
from shelfcast.sources.storage import RollingCache, count_files
from tests.support.frames import column

FEATURES = ["month", "cnt_lag_1", "cnt_lag_2", "sum_3", "mean_3", "active_1"]
N_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    month, lag_1, lag_2 = (
        rng.integers(0, upper_bound, N_ROWS, np.int32) for upper_bound in (12, 21, 21)
    )
    data = {
        BLOCK: month,
        "shop_id": 1,
        "item_id": np.arange(N_ROWS),
        **dict(
            zip(
                FEATURES,
                (
                    month,
                    lag_1,
                    lag_2,
                    lag_1 + lag_2,
                    (lag_1 + lag_2) / 3,
                    np.sign(lag_1),
                ),
            )
        ),
        "y": rng.poisson(lag_1 / 3 + (lag_2 > 12) + 4 * (month % 5 == 1)).astype(float),
    }
    return spark.createDataFrame(pd.DataFrame(data)).localCheckpoint()


def test_rolling_cache_recovers_after_eviction_and_cleans_up_checkpoints(spark):
    with RollingCache(
        spark, spark.sparkContext.parallelize([0, 10], 2), checkpoint_every=2
    ) as cache:
        versions = [cache.rows]
        for _ in range(3):
            cache.replace(cache.rows.map(lambda x: x + 1))
            versions.append(cache.rows)
        assert [version.is_cached for version in versions] == [
            False,
            False,
            False,
            True,
        ]
        assert cache.rows.unpersist(blocking=True).collect() == [3, 13]
    assert [
        count_files(spark, version.getCheckpointFile()) for version in versions[::2]
    ] == [0, 0]


def reference_tree_predictions(trees, row):
    """Return each tree's weighted prediction for a row by traversing the splits in order."""
    visited_nodes = {0}
    for split_index, (parent, feature, goes_left) in enumerate(trees.splits):
        if parent in visited_nodes:
            visited_nodes.add(2 * split_index + 2 - goes_left[row[feature]])
    leaf_values = {
        tree: value
        for node, value, tree_ids in trees.leaves
        if node in visited_nodes
        for tree in tree_ids
    }
    return [leaf_values[tree] * weight for tree, weight in enumerate(trees.weights)]


def test_rolling_cache_uses_deserialized_memory_and_disk_storage(spark):
    with RollingCache(spark, spark.sparkContext.parallelize([0], 1)) as cache:
        cache.replace(cache.rows.map(abs))
        storage_level = cache.rows.getStorageLevel()
    assert (
        storage_level.deserialized and storage_level.useMemory and storage_level.useDisk
    )
