"""Range partitioning and running totals for processing data in key order without a single-task bottleneck.

``repartitionByRange`` samples its input and therefore evaluates it twice. For wide or expensive rows, prefer
partitioning by boundaries computed from a narrow column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.rows import array_literal, get_shuffle_partitions
from shelfcast.sources.storage import materialize


@dataclass(frozen=True)
class KeyRanges:
    """The lower bound of each key range, in ascending order. Keys are integers or structs of integers."""

    starts: tuple
    key_type: str

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_ranges: int | None = None) -> KeyRanges:
        """Compute up to ``n_ranges`` ranges with similar row counts, defaulting to one per shuffle partition."""
        keys = df.select(key.alias("key")).dropna()
        partitioned = keys.repartitionByRange(
            n_ranges or get_shuffle_partitions(df.sparkSession), "key"
        )
        lower_bounds = (
            partitioned.groupBy(F.spark_partition_id()).agg(F.min("key")).collect()
        )
        return cls(tuple(sorted(start for _, start in lower_bounds)), keys.dtypes[0][1])

    @property
    def count(self) -> int:
        """The number of ranges, which is at least one even if there are no keys."""
        return max(len(self.starts), 1)

    def number(self, key: Column) -> Column:
        """Find the zero-based index of the range containing ``key`` by binary search. Null keys map to range 0."""
        steps = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                self.start(acc + step) <= key, acc + step
            ).otherwise(acc),
        )

    def start(self, index: Column) -> Column:
        """Return the lower bound of the range at ``index``, or null if the index is out of bounds."""
        starts = [
            start.asDict() if isinstance(start, Row) else start for start in self.starts
        ]
        return F.get(array_literal(starts, self.key_type), index)


def with_preceding_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add ``NAME_before``, each column's sum over the preceding rows in its group. ``order_by`` must have no ties.

    Groups are range-partitioned, so only one subtotal per range is combined in a single task. ``df`` is scanned twice.
    """
    ranged = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    keys = [*by, "range"]

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return null_to_zero(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*by).orderBy("range")
    range_window = Window.partitionBy(keys).orderBy(*order_by)
    subtotals = ranged.groupBy(keys).agg(*(F.sum(name).alias(name) for name in columns))
    offsets = subtotals.select(
        *keys,
        *(
            sum_preceding(name, group_window).alias(f"{name}_before")
            for name in columns
        ),
    )
    running_sums = {
        f"{name}_before": F.col(f"{name}_before") + sum_preceding(name, range_window)
        for name in columns
    }
    return ranged.join(offsets, keys).withColumns(running_sums)
