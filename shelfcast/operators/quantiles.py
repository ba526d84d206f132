"""Scalable quantile computation for DataFrame columns.

Spark's exact ``percentile`` collects every distinct value of a group in one task. ``quantiles`` never shuffles raw
values. The first scan builds a histogram with buckets about 1% wide and records each bucket's min and max, which
identifies the bucket containing each target rank. Later scans split only those buckets into 4,096 sub-ranges, until
every rank falls on a range's min or max, or in a range of identical values. A double has 52 bits of precision, so
five scans always suffice, and data with many duplicate values usually needs only one.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.numeric import as_column, finite_or_null
from shelfcast.rows import create_local_df
from shelfcast.sources.storage import materialize

Levels = Sequence[float | Fraction]
_Rank = tuple[Hashable, int]

_GLOBAL_GROUP = 0
_BUCKETS_PER_DOUBLING = 64
_SPLITS_PER_SCAN = 4096


@dataclass(frozen=True)
class Quantiles:
    """A group's value count and its quantiles, in the order requested."""

    count: int
    values: tuple[float, ...]


@dataclass(frozen=True)
class _ValueRange:
    """A contiguous range of one group's sorted values, within a single bucket from the first scan."""

    group: Hashable
    bucket: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int, tolerance: int) -> float | None:
        """Return the range's min or max if it is within ``tolerance`` ranks of ``rank``, otherwise None."""
        if rank - self.first_rank <= tolerance or self.low == self.high:
            return self.low
        return (
            self.high if self.first_rank + self.size - 1 - rank <= tolerance else None
        )


def _bucket_id(value: Column) -> Column:
    """Return a bucket ID based on the value's sign and magnitude. All doubles map to fewer than 270,000 IDs."""
    magnitude = F.coalesce(
        F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_DOUBLING), F.lit(0)
    )
    return magnitude * 3 + F.signum(value).cast("long")


def _measure(
    values: DataFrame, parent: str, *cell: Column | str
) -> dict[Hashable, list[Row]]:
    """Collect the count, min and max of each histogram cell, keyed by ``parent`` and sorted by min."""
    stats_df = values.groupBy(parent, *cell).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    stats_by_parent = defaultdict(list)
    for row in sorted(stats_df.collect(), key=lambda row: row.low):
        stats_by_parent[row[parent]].append(row)
    return stats_by_parent


def _build_value_ranges(
    cell_stats: Iterable[Row], group: Hashable, first_rank: int
) -> list[_ValueRange]:
    ranges = []
    for cell in cell_stats:
        ranges.append(
            _ValueRange(group, cell.bucket, first_rank, cell.size, cell.low, cell.high)
        )
        first_rank += cell.size
    return ranges


def _find_range_for_rank(ranges: Sequence[_ValueRange], rank: int) -> _ValueRange:
    return ranges[bisect_right(ranges, rank, key=lambda r: r.first_rank) - 1]


def _split_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Split each range into equal-width sub-ranges. Broadcasting is safe: there is at most one range per target rank."""
    bounds_df = create_local_df(
        values.sparkSession,
        [(i, r.group, r.bucket, r.low, r.high) for i, r in enumerate(ranges)],
        f"run int, group {dict(values.dtypes)['group']}, bucket bigint, start double, end double",
    )
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    candidates_df = values.filter(
        value.between(min(r.low for r in ranges), max(r.high for r in ranges))
    )
    in_range_df = candidates_df.join(
        F.broadcast(bounds_df), ["group", "bucket"]
    ).filter(value.between(start, end))
    subrange_stats = _measure(
        in_range_df,
        "run",
        "bucket",
        F.floor((value - start) / (end - start) * _SPLITS_PER_SCAN),
    )
    return {
        r: _build_value_ranges(subrange_stats[i], r.group, r.first_rank)
        for i, r in enumerate(ranges)
    }


def _find_values_at_ranks(
    values: DataFrame,
    range_by_rank: dict[_Rank, _ValueRange],
    tolerances: dict[Hashable, int],
    costly: bool,
) -> dict[_Rank, float]:
    """Return the value at each rank, given the range containing it and each group's rank tolerance."""
    while unresolved := {
        r
        for (group, rank), r in range_by_rank.items()
        if r.value_at(rank, tolerances[group]) is None
    }:
        if costly:
            values = materialize(values, "quantile-values")
            costly = False
        subranges = _split_ranges(values, list(unresolved))
        range_by_rank = {
            (group, rank): _find_range_for_rank(subranges.get(r, [r]), rank)
            for (group, rank), r in range_by_rank.items()
        }
    return {
        (group, rank): r.value_at(rank, tolerances[group])
        for (group, rank), r in range_by_rank.items()
    }


def quantiles_by(
    df: DataFrame,
    value: Column | str,
    levels: Levels,
    by: Column | str,
    rank_error: float = 0.0,
    costly: bool = False,
) -> dict[Hashable, Quantiles]:
    """Compute quantiles of each group's finite values, interpolating level q at position ``q * (count - 1)``.

    Groups may be of any size, but the grouping key must be low-cardinality and non-null, such as a month or model
    name. Positions are computed as fractions, so an integer position returns exactly the value at that rank. Results
    are exact unless ``rank_error``, a fraction of the group's count, allows the scans to stop early. Set ``costly``
    if ``df`` is expensive to recompute: its values are then materialized when more than one scan is needed.
    """
    values = (
        df.select(
            as_column(by).alias("group"),
            finite_or_null(as_column(value).cast("double")).alias("value"),
        )
        .filter(F.col("value").isNotNull())
        .withColumn("bucket", _bucket_id(F.col("value")))
    )
    ranges = {
        group: _build_value_ranges(stats, group, 0)
        for group, stats in _measure(values, "group", "bucket").items()
    }
    counts = {
        group: sum(r.size for r in group_ranges)
        for group, group_ranges in ranges.items()
    }
    positions = {
        group: [Fraction(str(level)) * (count - 1) for level in levels]
        for group, count in counts.items()
    }
    range_by_rank = {
        (group, rank): _find_range_for_rank(ranges[group], rank)
        for group in ranges
        for position in positions[group]
        for rank in (math.floor(position), math.ceil(position))
    }
    tolerances = {
        group: math.floor(count * rank_error) for group, count in counts.items()
    }
    value_by_rank = _find_values_at_ranks(values, range_by_rank, tolerances, costly)

    def interpolate(group: Hashable, position: Fraction) -> float:
        lower = value_by_rank[group, math.floor(position)]
        upper = value_by_rank[group, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return {
        group: Quantiles(
            counts[group], tuple(interpolate(group, p) for p in positions[group])
        )
        for group in ranges
    }


def quantiles(
    df: DataFrame, value: Column | str, levels: Levels, rank_error: float = 0.0
) -> Quantiles | None:
    """Compute quantiles of an entire column (see ``quantiles_by``). Return None if it has no finite values."""
    return quantiles_by(df, value, levels, F.lit(_GLOBAL_GROUP), rank_error).get(
        _GLOBAL_GROUP
    )


def approx_quantiles(
    value: Column | str, levels: Sequence[float], rank_error: float
) -> Column:
    """Return a single-pass quantile aggregate accurate to ``rank_error``, for input that is expensive to recompute."""
    return F.percentile_approx(value, list(levels), math.ceil(2 / rank_error))
