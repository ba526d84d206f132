"""Monthly demand tables updated incrementally from sales batches, including late-arriving records.

The tables store unclipped, additive totals, so merging a batch needs no earlier raw sales and the result does not
depend on batch boundaries. ``MonthlyTable`` is optimized for reads by month, ``PairLedger`` for lookups by pair.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAILY_PRICE,
    DAILY_UNITS,
    LOADED_AT,
    PAIR,
    PAIR_MONTH,
    PRICE,
    UNITS,
)
from shelfcast.functions.numeric import clip_units
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.monthly import collect_distinct_blocks
from shelfcast.rows import collect_aggregates
from shelfcast.settings import SalesLimits
from shelfcast.sources.versioned import VersionedTable

_SCHEMA = "date_block_num int, shop_id bigint, item_id bigint, n_rows bigint, net_units double, price_sum double"
_TOTAL_COLUMNS = ("n_rows", "net_units", "price_sum")

LEDGER_BUCKETS = 256
"""Number of hash buckets for the pair key. Ledger files are sorted by bucket to enable data skipping on lookups."""


def loaded_between(start: datetime | None, end: datetime | None) -> Column:
    """Return a predicate for load timestamps in ``(start, end]``; None leaves that side unbounded."""

    def timestamp_literal(value: datetime) -> Column:
        return F.lit(value.isoformat()).cast("timestamp_ntz")

    is_after_start = (
        F.lit(True) if start is None else F.col(LOADED_AT) > timestamp_literal(start)
    )
    return (
        is_after_start
        if end is None
        else is_after_start & (F.col(LOADED_AT) <= timestamp_literal(end))
    )


def compute_batch_cutoffs(sales: DataFrame, num_batches: int) -> list[datetime]:
    """Split the load timestamp range into ``num_batches`` equal intervals and return the end of each."""
    min_ts, max_ts = collect_aggregates(sales, F.min(LOADED_AT), F.max(LOADED_AT))
    if min_ts is None:
        return []
    return [
        max_ts - (max_ts - min_ts) * remaining / num_batches
        for remaining in reversed(range(num_batches))
    ]


def _to_partial_totals(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.select(*PAIR_MONTH, F.lit(1), DAILY_UNITS, DAILY_PRICE).toDF(
        *PAIR_MONTH, *_TOTAL_COLUMNS
    )


def _sum_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(PAIR_MONTH).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _totals_to_demand(totals_df: DataFrame) -> DataFrame:
    units = clip_units("net_units")
    price = F.col("price_sum") / F.col("n_rows")
    return totals_df.select(
        *PAIR_MONTH, "n_rows", "net_units", units.alias(UNITS), price.alias(PRICE)
    )


class MonthlyTable:
    """Monthly totals loaded from either numbered batches (``merge``) or a growing sales table (``catch_up``).

    Only the months affected by a batch are read and rewritten.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, limits: SalesLimits = SalesLimits()
    ) -> None:
        self.table = VersionedTable(spark, table_dir, _SCHEMA)
        self.limits = limits

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the record count, net units, clipped units and mean price for each pair-month."""
        return _totals_to_demand(self.table.read(months))

    def merge(
        self, batch_id: int, batch_df: DataFrame, watermark: datetime | None = None
    ) -> None:
        """Merge a batch of raw sales, skipping it if ``batch_id`` (zero-based) has already been applied."""
        if self.table.is_applied(batch_id):
            return
        cleaned_df = clean_sales(batch_df, self.limits)
        months = collect_distinct_blocks(cleaned_df)
        merged_df = _sum_totals(
            _to_partial_totals(cleaned_df).unionByName(self.table.read(months))
        )
        bookmark = {
            "months": months,
            "loaded_through": watermark and watermark.isoformat(),
        }
        self.table.replace_months(batch_id, merged_df, bookmark)

    def catch_up(self, sales: DataFrame, cutoffs: Iterable[datetime]) -> None:
        """Merge sales loaded after the watermark, one batch per cutoff, skipping cutoffs at or before it."""
        for cutoff in cutoffs:
            watermark = self.loaded_through()
            if watermark is None or cutoff > watermark:
                self.merge(
                    self.table.next_version(),
                    sales.filter(loaded_between(watermark, cutoff)),
                    cutoff,
                )

    def loaded_through(self) -> datetime | None:
        """Return the watermark, which is the last cutoff merged by ``catch_up``."""
        watermark_iso = self.table.current().bookmark.get("loaded_through")
        return watermark_iso and datetime.fromisoformat(watermark_iso)

    def last_block(self) -> int | None:
        """Return the latest month from the table metadata, without scanning any data."""
        return max(map(int, self.table.current().parts), default=None)

    def last_changed_months(self) -> list[int]:
        """Return the months affected by the latest batch."""
        return self.table.current().bookmark.get("months", [])


def _bucket_id() -> Column:
    return F.pmod(F.hash(*PAIR), LEDGER_BUCKETS).alias("bucket")


def _aggregate_into_buckets(parts: DataFrame) -> DataFrame:
    return (
        _sum_totals(parts)
        .select("*", _bucket_id())
        .sortWithinPartitions("bucket", *PAIR)
    )


class PairLedger:
    """Append-only ledger of per-batch totals. Existing files are rewritten only during compaction."""

    def __init__(
        self, spark: SparkSession, table_dir: str, limits: SalesLimits = SalesLimits()
    ) -> None:
        self.table = VersionedTable(spark, table_dir, f"{_SCHEMA}, bucket int")
        self.limits = limits

    def merge(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Merge a batch of raw sales and return the full monthly history of its pairs.

        The write is skipped if ``batch_id`` (zero-based) has already been applied. The pairs come from the appended
        totals, and their buckets are observed during the write. Only a replay or a compaction has to rescan the
        batch, since neither writes the batch's totals as a separate part.
        """
        cleaned_df = clean_sales(batch_df, self.limits)
        if self.table.is_applied(batch_id):
            return self.read(cleaned_df)
        observation = Observation()
        totals_df = _aggregate_into_buckets(_to_partial_totals(cleaned_df)).observe(
            observation, F.collect_set("bucket").alias("buckets")
        )
        self.table.append(batch_id, totals_df, compact=_aggregate_into_buckets)
        appended_df = self.table.read_appended(batch_id)
        if appended_df is None:
            return self.read(cleaned_df)
        # Skip the lookup for the first batch, which is often a full backfill and has no prior history.
        return (
            _totals_to_demand(appended_df)
            if batch_id == 0
            else self.read(appended_df, observation.get["buckets"])
        )

    def read(self, pairs: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Return the full monthly history of ``pairs``, with the same schema as ``MonthlyTable.read``.

        Only their buckets are scanned. If ``buckets`` is omitted, computing them takes an extra pass over ``pairs``.
        """
        if buckets is None:
            buckets = [
                bucket for (bucket,) in pairs.select(_bucket_id()).distinct().collect()
            ]
        pruned_df = self.table.read().filter(F.col("bucket").isin(buckets))
        return _totals_to_demand(
            _sum_totals(
                pruned_df.join(pairs.select(PAIR).distinct(), PAIR, "left_semi")
            )
        )
