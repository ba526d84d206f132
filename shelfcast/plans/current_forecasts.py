"""Maintain a table of the latest valid forecast per pair from score batches that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, FORECAST, PAIR
from shelfcast.operators.submission import get_valid_forecasts
from shelfcast.sources.versioned import VersionedTable

_SCHEMA = "shop_id bigint, item_id bigint, date_block_num int, yhat double, version int"


def _get_latest_per_pair(forecasts: DataFrame) -> DataFrame:
    precedence = F.shiftleft(F.col(BLOCK).cast("long"), 32) + F.col("version")
    return forecasts.groupBy(PAIR).agg(
        *(
            F.max_by(name, precedence).alias(name)
            for name in (BLOCK, FORECAST, "version")
        )
    )


class CurrentForecasts:
    """A merge-on-read table where the latest month takes precedence, so replayed and out-of-order batches are safe.

    Merges are append-only. Superseded forecasts are filtered out on read and removed during compaction.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest forecast and its month for each pair."""
        return _get_latest_per_pair(self.table.read()).drop("version")

    def merge(self, scores: DataFrame) -> None:
        """Upsert forecasts by pair. Rows missing either stage score never overwrite an existing forecast.

        Reissued scores for the same month replace the stored ones.
        """
        version = self.table.next_version()
        incoming = get_valid_forecasts(scores).select(
            *PAIR, BLOCK, FORECAST, F.lit(version).alias("version")
        )
        self.table.append(version, incoming, compact=_get_latest_per_pair)
