"""Salted lookup joins for skewed data, where one shop, item or pair accounts for a large share of the rows.

Spark broadcasts small lookup tables automatically. Otherwise, both sides are shuffled and all rows with the same join
key go to one task. Adaptive query execution splits skewed partitions only for some plan shapes, so hot keys are
detected up front and salted, and their lookup rows are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import PAIR
from shelfcast.rows import get_shuffle_partitions
from shelfcast.sources.storage import materialize

ROWS_PER_SALT_SETTING = "spark.shelfcast.join.rowsPerSlice"
DEFAULT_ROWS_PER_SALT = 500_000

MAX_BROADCAST_KEYS = 4_000_000
"""Broadcast limit for hot keys (64 MB), enough for two trillion rows. Larger key sets use a regular join."""

SALT = "slice"


@dataclass(frozen=True)
class HotKeys:
    """The salt count for each hot key in ``columns``, indexed by key hash. Salting is skipped if there are none."""

    columns: tuple[str, ...]
    slices: DataFrame | None = None

    @property
    def slice_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return list(self.columns) if self.slices is None else [*self.columns, SALT]

    def spread(self, df: DataFrame, *hash_cols: str) -> DataFrame:
        """Assign each row one of its key's salt values, determined by hashing ``hash_cols``."""
        return self._with_slice(
            df, lambda n_salts: F.pmod(F.xxhash64(*hash_cols), n_salts)
        )

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every salt value of its key."""
        return self._with_slice(
            lookup, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    def _with_slice(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.slices is None:
            return df
        with_salt_counts = df.join(
            self.slices, F.xxhash64(*self.columns) == F.col("hot_key"), "left"
        )
        return with_salt_counts.select(
            *df.columns, salt_fn(F.coalesce("n_slices", F.lit(1))).alias(SALT)
        )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], weight: int | Column = 1
) -> HotKeys:
    """Find keys that exceed the rows-per-salt threshold, counting each input row as ``weight`` rows of the join."""
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    n_salts = F.ceil(F.sum(F.lit(weight)) / rows_per_salt).alias("n_slices")
    hot_keys = (
        df.groupBy(F.xxhash64(*columns).alias("hot_key"))
        .agg(n_salts)
        .filter("n_slices > 1")
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return HotKeys(tuple(columns))
    materialized = materialize(hot_keys, "hot-keys")
    return HotKeys(
        tuple(columns),
        F.broadcast(materialized) if n_hot_keys <= MAX_BROADCAST_KEYS else materialized,
    )


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    extra_keys: Sequence[str] = (),
    spread_by: Sequence[str] = PAIR,
) -> DataFrame:
    """Left join on ``hot_keys.columns`` and ``extra_keys``. Salting reduces skew without changing the result.

    ``spread_by`` must distinguish a hot key's rows and be deterministic across task retries: use IDs, not float sums.
    """
    return (
        hot_keys.spread(df, *spread_by)
        .join(hot_keys.copied(lookup), [*hot_keys.slice_keys, *extra_keys], "left")
        .drop(SALT)
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with every key salted. ``df`` is scanned twice, so it should be cheap to read.

    Lookup rows are replicated only for the salt values their key has in ``df``, so rare keys avoid replication while
    hot keys are distributed across all partitions. See ``salted_left_join`` for the requirements on ``spread_by``.
    """
    salted = df.withColumn(
        SALT, F.pmod(F.xxhash64(spread_by), get_shuffle_partitions(df.sparkSession))
    )
    replicated_lookup = salted.select(*on, SALT).distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, SALT], how).drop(SALT)
