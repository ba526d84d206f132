"""Build the dense panel: a gap-free monthly series per requested pair, from block 0 through the forecast month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, ITEM, LABEL, PAIR, PRICE, SHOP, SPLIT, UNITS
from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.cleaning import clean_sales, requested_pairs
from shelfcast.operators.monthly import (
    block_literal,
    last_block,
    monthly_sales,
    filter_to_pairs,
)
from shelfcast.operators.skew import SALT, HotKeys
from shelfcast.rows import get_shuffle_partitions
from shelfcast.settings import SalesLimits
from shelfcast.sources.storage import materialize

_SENTINEL_BLOCK = -1


@dataclass(frozen=True)
class DemandInputs:
    """Feature engineering inputs: monthly sales of all pairs, the pairs to forecast, and the last known month."""

    monthly: DataFrame
    pairs: DataFrame
    last_block: int | None

    @classmethod
    def of(
        cls, sales: DataFrame, requests: DataFrame, limits: SalesLimits = SalesLimits()
    ) -> DemandInputs:
        """Build from raw tables without materializing. Use when the monthly sales are read only once."""
        valid_sales = clean_sales(sales, limits)
        return cls(
            monthly_sales(valid_sales),
            requested_pairs(requests),
            last_block(valid_sales),
        )

    @classmethod
    def stored(
        cls, sales: DataFrame, requests: DataFrame, limits: SalesLimits = SalesLimits()
    ) -> DemandInputs:
        """Build from raw tables, materializing the monthly sales for reuse so the daily table is scanned once."""
        monthly = materialize(monthly_sales(clean_sales(sales, limits)), "monthly")
        return cls(monthly, requested_pairs(requests), last_block(monthly))

    @property
    def forecast_block(self) -> int | None:
        """The month to forecast, or None if there are no sales."""
        return None if self.last_block is None else self.last_block + 1

    @property
    def n_months(self) -> int:
        """The length of each pair's series."""
        return 0 if self.last_block is None else max(self.last_block + 2, 0)

    def before(self, block: int) -> DemandInputs:
        """Return the inputs as of the start of ``block``, which becomes the forecast month."""
        return DemandInputs(
            self.monthly.filter(F.col(BLOCK) < block), self.pairs, block - 1
        )


def series_window(df: DataFrame) -> WindowSpec:
    """Return a window partitioned by pair and ordered by month.

    Its size is bounded by the number of months, even for hot pairs. Each pair has a single salt value, so including
    the salt column does not change the result but lets Spark reuse the existing partitioning and avoid a shuffle.
    """
    return Window.partitionBy(
        [name for name in (ITEM, SALT, SHOP) if name in df.columns]
    ).orderBy(BLOCK)


def get_panel_partition_count(spark: SparkSession) -> int:
    """Return a fixed partition count, which stops AQE from coalescing partitions that are about to be exploded."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def build_dense_panel(
    demand: DemandInputs, grouped_by: HotKeys = HotKeys((ITEM, SHOP))
) -> DataFrame:
    """Return units and mean price for every requested pair and month, filling gaps with 0 units and a null price.

    Only the sparse rows and one sentinel row per requested pair are shuffled. Each row is then exploded within its
    partition to fill the months up to the pair's next row. The panel is therefore already partitioned by
    ``grouped_by.slice_keys``, so per-pair windows and joins on those keys do not shuffle it.
    """
    sentinels = demand.pairs.select(F.lit(_SENTINEL_BLOCK).alias(BLOCK), *PAIR)
    observed = demand.monthly.filter(F.col(BLOCK) >= 0).select(
        BLOCK, *PAIR, UNITS, PRICE
    )
    sparse = grouped_by.spread(
        observed.unionByName(sentinels, allowMissingColumns=True), SHOP
    )
    partitioned = sparse.repartition(
        get_panel_partition_count(sparse.sparkSession), *grouped_by.slice_keys
    )

    window = series_window(partitioned)
    intervals = partitioned.withColumns(
        {
            "is_requested": F.first(BLOCK).over(window) == _SENTINEL_BLOCK,
            "start": F.greatest(BLOCK, F.lit(0)),
            "end": F.coalesce(
                F.lead(BLOCK).over(window) - 1, block_literal(demand.forecast_block)
            ),
        }
    ).filter(F.col("is_requested") & (F.col("start") <= F.col("end")))
    exploded = intervals.withColumnRenamed(BLOCK, "origin").withColumn(
        BLOCK, F.explode(F.sequence("start", "end"))
    )
    is_observed = F.col(BLOCK) == F.col("origin")
    fill_exprs = {
        UNITS: F.when(is_observed, F.col(UNITS)).otherwise(0.0),
        PRICE: F.when(is_observed, F.col(PRICE)),
    }
    return exploded.withColumns(fill_exprs).select(partitioned.columns)


def time_split(last_known_block: int | None) -> Column:
    """Assign each month to a split: ``train`` before the last known month, ``valid`` for it and ``test`` after it."""
    block = F.col(BLOCK)
    validation_block = block_literal(last_known_block)
    return (
        F.when(block < validation_block, "train")
        .when(block == validation_block, "valid")
        .otherwise("test")
    )


def with_labels(panel: DataFrame, last_known_block: int | None) -> DataFrame:
    """Add each row's ``split`` and its units as the label ``y``, which is null in the forecast month."""
    split = time_split(last_known_block)
    return panel.withColumns(
        {LABEL: F.when(split != "test", F.col(UNITS)), SPLIT: split}
    )


def label_balance(demand: DemandInputs) -> DataFrame:
    """Summarize the split and class balance of each panel month.

    ``n_rows`` counts all rows (the input to the sale stage) and ``n_sold`` counts rows with a sale (the input to the
    units stage). Rows with no sales are counted without building the dense panel.
    """
    n_pairs = demand.pairs.count()
    months = demand.pairs.sparkSession.range(
        demand.n_months if n_pairs else 0, numPartitions=1
    )
    sales_stats = (
        filter_to_pairs(demand.monthly.filter(F.col(UNITS) > 0), demand.pairs)
        .groupBy(BLOCK)
        .agg(F.count("*").alias("n_sold"), F.avg(UNITS).alias("mean_units_sold"))
    )
    split = time_split(demand.last_block)
    n_sold = F.when(split != "test", null_to_zero("n_sold"))
    return (
        months.select(F.col("id").cast("int").alias(BLOCK))
        .join(sales_stats, BLOCK, "left")
        .select(
            BLOCK,
            split.alias(SPLIT),
            F.lit(n_pairs).cast("long").alias("n_rows"),
            n_sold.alias("n_sold"),
            (n_sold / n_pairs).alias("sold_share"),
            "mean_units_sold",
        )
    )
