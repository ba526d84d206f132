"""Incrementally refresh a table of history features from new and late-arriving sales.

Only newly loaded records are aggregated; earlier monthly totals are stored alongside the features. A record affects
only its own pair's rows, from its month onward. Each pair is therefore stale from its earliest month with new
records, or else from the first month missing from the table. Only stale rows are compared with the stored ones, and
only changed months are rewritten. All rows for pairs that are no longer requested are deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, LABEL, PAIR, PAIR_MONTH, UNITS
from shelfcast.functions.demand import trailing_stats
from shelfcast.operators.cleaning import clean_sales, requested_pairs
from shelfcast.operators.history import with_history
from shelfcast.operators.monthly import collect_distinct_blocks
from shelfcast.operators.panel import DemandInputs, build_dense_panel
from shelfcast.plans.monthly_table import MonthlyTable, loaded_between
from shelfcast.rows import collect_aggregates
from shelfcast.settings import SalesLimits
from shelfcast.sources.storage import materialize
from shelfcast.sources.versioned import VersionedTable

VALUE_COLUMNS = [LABEL, "cnt_lag_1", "cnt_lag_12", "sum_6", "sold_cum_lag1"]

_SCHEMA = (
    "date_block_num int, shop_id bigint, item_id bigint, "
    "y double, cnt_lag_1 double, cnt_lag_12 double, sum_6 double, sold_cum_lag1 int"
)


def build_history_rows(demand: DemandInputs) -> DataFrame:
    """Compute the history feature rows from scratch."""
    df = with_history(build_dense_panel(demand)).withColumns(
        {LABEL: F.col(UNITS), "sum_6": trailing_stats(6)["sum_6"]}
    )
    return df.select(*PAIR_MONTH, *VALUE_COLUMNS)


class HistoryTable:
    """A feature table with one row per requested pair and month, holding the month's units and four lagged features."""

    def __init__(
        self, spark: SparkSession, path: str, limits: SalesLimits = SalesLimits()
    ) -> None:
        self.monthly = MonthlyTable(spark, f"{path}/monthly", limits)
        self.table = VersionedTable(spark, f"{path}/features", _SCHEMA)

    def read(self) -> DataFrame:
        """Read the current table snapshot."""
        return self.table.read()

    def rebuild(
        self, sales: DataFrame, requests: DataFrame, loaded_through: datetime
    ) -> None:
        """Rebuild the full panel from sales loaded up to ``loaded_through``."""
        demand = self._demand(sales, requests, loaded_through)
        self._commit(build_history_rows(demand), demand, whole=True)

    def refresh(
        self, sales: DataFrame, requests: DataFrame, loaded_through: datetime
    ) -> DataFrame:
        """Incrementally apply sales loaded up to ``loaded_through`` and return the upserted rows.

        ``change_type`` marks each row as an ``insert`` or an ``update``.
        """
        demand = self._demand(sales, requests, loaded_through)
        changes = materialize(self._changes(demand, sales), "changes")
        has_dropped_pairs = (
            not self.table.read([0]).join(demand.pairs, PAIR, "left_anti").isEmpty()
        )
        stored = (
            self.read().join(demand.pairs, PAIR)
            if has_dropped_pairs
            else self.table.read(collect_distinct_blocks(changes))
        )
        unchanged = stored.join(changes, PAIR_MONTH, "left_anti")
        self._commit(
            unchanged.unionByName(changes.drop("change_type")),
            demand,
            whole=has_dropped_pairs,
        )
        return changes

    def _demand(
        self, sales: DataFrame, requests: DataFrame, loaded_through: datetime
    ) -> DemandInputs:
        self.monthly.catch_up(sales, [loaded_through])
        return DemandInputs(
            self.monthly.read(), requested_pairs(requests), self.monthly.last_block()
        )

    def _stale_pairs(self, demand: DemandInputs, sales: DataFrame) -> DataFrame:
        """Return the requested pairs with stale or missing rows, and the first month to recompute for each."""
        bookmark = self.table.current().bookmark
        watermark = (
            datetime.fromisoformat(bookmark["loaded_through"]) if bookmark else None
        )
        new_sales = clean_sales(
            sales.filter(loaded_between(watermark, None)), self.monthly.limits
        )
        first_affected = new_sales.groupBy(PAIR).agg(
            F.min(BLOCK).alias("first_touched")
        )
        n_stored_months = bookmark.get("n_months", 0)
        stored = self.table.read([n_stored_months - 1]).select(
            *PAIR, F.lit(n_stored_months).alias("first_missing")
        )
        stale_from = F.least("first_touched", F.coalesce("first_missing", F.lit(0)))
        return (
            demand.pairs.join(first_affected, PAIR, "left")
            .join(stored, PAIR, "left")
            .select(*PAIR, F.greatest(stale_from, F.lit(0)).alias("stale_from"))
            .filter(F.col("stale_from") < demand.n_months)
        )

    def _changes(self, demand: DemandInputs, sales: DataFrame) -> DataFrame:
        stale_pairs = materialize(self._stale_pairs(demand, sales), "stale-pairs")
        (start_month,) = collect_aggregates(
            stale_pairs, F.coalesce(F.min("stale_from"), F.lit(demand.n_months))
        )
        history = build_history_rows(
            DemandInputs(demand.monthly, stale_pairs.select(PAIR), demand.last_block)
        )
        recomputed = history.join(stale_pairs, PAIR).filter(
            F.col(BLOCK) >= F.col("stale_from")
        )
        stored = self.table.read(range(start_month, demand.n_months)).select(
            *PAIR_MONTH, F.struct(*VALUE_COLUMNS).alias("old")
        )
        change_type = F.when(F.col("old").isNull(), "insert").when(
            F.col("old") != F.struct(*VALUE_COLUMNS), "update"
        )
        diff = recomputed.join(stored, PAIR_MONTH, "left").select(
            *PAIR_MONTH, change_type.alias("change_type"), *VALUE_COLUMNS
        )
        return diff.filter(F.col("change_type").isNotNull())

    def _commit(self, df: DataFrame, demand: DemandInputs, whole: bool) -> None:
        bookmark = {
            "loaded_through": self.monthly.loaded_through().isoformat(),
            "n_months": demand.n_months,
        }
        self.table.replace_months(self.table.next_version(), df, bookmark, only=whole)
