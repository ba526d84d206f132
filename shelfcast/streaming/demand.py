"""Streaming jobs that maintain monthly and lifetime demand aggregates per shop-item pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import PAIR, PAIR_MONTH, PRICE, UNITS
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.history import lifetime_totals
from shelfcast.plans.monthly_table import MonthlyTable, PairLedger
from shelfcast.settings import SalesLimits
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.feeds import FileStreamSource

_PAIR_HISTORY_SCHEMA = (
    "shop_id bigint, item_id bigint, months_sold int, last_sale_month int, "
    "units_sold double, last_price double, changed_in_batch bigint"
)


@dataclass(frozen=True)
class MonthlySalesStream:
    """Merges each micro-batch of daily sales into the monthly table."""

    folder: str
    limits: SalesLimits = SalesLimits()

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query."""
        return source.for_each_batch(source.sales(), self.folder, self.apply)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""
        self._monthly(sales.sparkSession).merge(batch_id, sales)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read clipped units and mean price per pair and month, across all committed batches."""
        return self._monthly(spark).read().select(*PAIR_MONTH, UNITS, PRICE)

    def _monthly(self, spark: SparkSession) -> MonthlyTable:
        return MonthlyTable(spark, f"{self.folder}/monthly", self.limits)


def _get_latest_histories(changes: DataFrame) -> DataFrame:
    value_columns = (name for name in changes.columns if name not in PAIR)
    return changes.groupBy(PAIR).agg(
        *(F.max_by(name, "changed_in_batch").alias(name) for name in value_columns)
    )


@dataclass(frozen=True)
class PairHistoryStream:
    """Maintains each pair's number of months with sales, last sale month, lifetime units and last price.

    A late-arriving return can cancel out a month's sales, so these cannot be running totals. Each batch is appended to
    a ledger, from which the affected pairs are re-aggregated and appended as change records. Files for other pairs
    are not rewritten.
    """

    folder: str
    limits: SalesLimits = SalesLimits()

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query."""
        return source.for_each_batch(source.sales(), self.folder, self.apply)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, then publish its pairs. If the job stops in between, the replay only publishes."""
        history_table = self._pairs(sales.sparkSession)
        if history_table.is_applied(batch_id):
            return
        ledger = PairLedger(sales.sparkSession, f"{self.folder}/ledger", self.limits)
        updated_totals = lifetime_totals(ledger.merge(batch_id, sales))
        changes = updated_totals.withColumn(
            "changed_in_batch", F.lit(batch_id).cast("long")
        )
        history_table.append(batch_id, changes, compact=_get_latest_histories)

    def read(self, spark: SparkSession, since_batch: int = 0) -> DataFrame:
        """Read the latest record for each pair that changed in ``since_batch`` or later (all pairs by default)."""
        changes = (
            self._pairs(spark).read().filter(F.col("changed_in_batch") >= since_batch)
        )
        return _get_latest_histories(changes).drop("changed_in_batch")

    def _pairs(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/pairs", _PAIR_HISTORY_SCHEMA)
