"""Measure feature drift in the validation and forecast months relative to the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURE_COLUMNS, PAIR_MONTH, SPLIT
from shelfcast.operators.ranges import with_preceding_sums
from shelfcast.rows import create_local_df
from shelfcast.sources.storage import materialize

MONITORED_FEATURES = [
    name
    for name in FEATURE_COLUMNS
    if name not in (*PAIR_MONTH, "month", "year", "month_sin", "month_cos")
]

_SPLITS = ("train", "valid", "test")
_SCHEMA = "feature string, split string, n long, n_train long, mean_value double, train_mean double, distance double"


def feature_drift(matrix: DataFrame, decimals: int = 6) -> DataFrame:
    """Compare each monitored feature in the validation and test splits with the training split.

    Returns row counts, means and the exact Kolmogorov-Smirnov distance, which is null if either split is empty.
    Values are compared after rounding to ``decimals`` places, and only aggregated value counts are shuffled.
    """
    values = F.array(*(F.col(name).cast("double") for name in MONITORED_FEATURES))
    value_groups = matrix.select(
        SPLIT, F.posexplode(values).alias("feature", "value")
    ).groupBy("feature", "value")
    value_counts = value_groups.agg(
        *(F.count_if(F.col(SPLIT) == split).alias(split) for split in _SPLITS)
    )
    rounded_counts = value_counts.groupBy(
        "feature", F.round("value", decimals).alias("level")
    ).agg(
        *(
            F.sum(F.col(split) * F.col("value")).alias(f"{split}_sum")
            for split in _SPLITS
        ),
        *(F.sum(split).alias(split) for split in _SPLITS),
    )
    rounded_counts = materialize(rounded_counts, "feature-levels")
    split_sizes = (
        rounded_counts.filter("feature = 0")
        .agg(*(F.sum(split).alias(split) for split in _SPLITS))
        .fillna(0)
        .first()
    )

    def ecdf(split: str) -> Column:
        return F.try_divide(
            F.col(f"{split}_before") + F.col(split), F.lit(split_sizes[split])
        )

    summary = (
        with_preceding_sums(rounded_counts, ["feature"], [F.asc("level")], _SPLITS)
        .groupBy("feature")
        .agg(
            *(
                F.try_divide(F.sum(f"{split}_sum"), F.sum(split)).alias(f"{split}_mean")
                for split in _SPLITS
            ),
            *(
                F.max(F.abs(ecdf(split) - ecdf("train"))).alias(f"{split}_distance")
                for split in _SPLITS[1:]
            ),
        )
    )
    stats_by_feature = {row.feature: row.asDict() for row in summary.collect()}
    rows = (
        (
            name,
            split,
            split_sizes[split],
            split_sizes.train,
            *map(
                stats_by_feature.get(index, {}).get,
                (f"{split}_mean", "train_mean", f"{split}_distance"),
            ),
        )
        for index, name in enumerate(MONITORED_FEATURES)
        for split in _SPLITS[1:]
    )
    return create_local_df(matrix.sparkSession, rows, _SCHEMA)
