"""Streaming jobs that serve forecast requests and track actual demand against published forecasts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import BLOCK
from shelfcast.operators.evaluation import shop_month_errors
from shelfcast.operators.monthly import collect_distinct_blocks
from shelfcast.operators.submission import (
    join_forecasts_to_requests,
    get_latest_forecasts,
    get_valid_forecasts,
)
from shelfcast.plans.monthly_table import MonthlyTable
from shelfcast.settings import SalesLimits
from shelfcast.sources.storage import fingerprint_files
from shelfcast.sources.tables import read_scores
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.feeds import FileStreamSource

_RESPONSES_SCHEMA = "id bigint, shop_id bigint, item_id bigint, has_score boolean, item_cnt_month double"
_TRACKING_SCHEMA = (
    "date_block_num int, shop_id bigint, n bigint, actual_units double, "
    "forecast_units double, n_exceeded bigint, rmse double"
)


@lru_cache(maxsize=8)
def _load_latest_forecasts(
    spark: SparkSession, scores_path: str, files: str
) -> DataFrame:
    """Load the latest month's forecasts. ``files`` is the scores' file fingerprint, used only for cache invalidation."""
    return get_latest_forecasts(read_scores(spark, scores_path))


@dataclass(frozen=True)
class RequestStream:
    """Responds to each request exactly once, using the latest month in ``scores_path`` at processing time."""

    folder: str
    scores_path: str

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query."""
        return source.for_each_batch(source.requests(), self.folder, self.apply)

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Append the responses for one micro-batch."""
        spark = requests.sparkSession
        responses_table = self._answers(spark)
        if not responses_table.is_applied(batch_id):
            forecasts = _load_latest_forecasts(
                spark, self.scores_path, fingerprint_files(spark, [self.scores_path])
            )
            responses_table.append(
                batch_id, join_forecasts_to_requests(requests, forecasts)
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the responses from all committed batches."""
        return self._answers(spark).read()

    def _answers(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/answers", _RESPONSES_SCHEMA)


@dataclass(frozen=True)
class ForecastTrackingStream:
    """Tracks each shop's demand to date against its forecast, for every month in the table at ``scores_path``.

    Each batch refreshes the months it affects. When the scores change, the next batch or restart does a full refresh.
    """

    folder: str
    scores_path: str
    limits: SalesLimits = SalesLimits()

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the query. All months' sales are retained, so a month scored later has complete actuals."""
        self._publish(source.spark)
        return source.for_each_batch(source.sales(), self.folder, self.apply)

    def apply(self, sales: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch and refresh the tracking table."""
        self._monthly(sales.sparkSession).merge(batch_id, sales)
        self._publish(sales.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the published tracking table."""
        return self._tracking(spark).read()

    def _publish(self, spark: SparkSession) -> None:
        """Refresh the tracking table. Each version bookmarks its sales and scores inputs, so a replay is a no-op."""
        monthly = self._monthly(spark)
        tracking = self._tracking(spark)
        n_batches = monthly.table.next_version()
        last_bookmark = tracking.current().bookmark
        bookmark = {
            "batches": n_batches,
            "scores": fingerprint_files(spark, [self.scores_path]),
        }
        if last_bookmark == bookmark:
            return
        is_incremental = last_bookmark == bookmark | {"batches": n_batches - 1}
        forecasts = get_valid_forecasts(read_scores(spark, self.scores_path))
        months = (
            monthly.last_changed_months()
            if is_incremental
            else collect_distinct_blocks(forecasts)
        )
        errors = shop_month_errors(
            forecasts.filter(F.col(BLOCK).isin(months)), monthly.read(months)
        )
        tracking.replace_months(
            tracking.next_version(), errors, bookmark, only=not is_incremental
        )

    def _monthly(self, spark: SparkSession) -> MonthlyTable:
        return MonthlyTable(spark, f"{self.folder}/monthly", self.limits)

    def _tracking(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/tracking", _TRACKING_SCHEMA)
