"""Build the feature matrix.

The dense panel is the largest table in the pipeline, so it is never shuffled. The requested pairs are partitioned into
equal-sized ranges of shop and item, which avoids skew from hot shops or items. Each partition receives its pairs'
sales and one copy of the statistics for each of its items and shops before it is exploded into months. Derived
features widen the rows, so they are computed last, after any sorting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    FEATURE_COLUMNS,
    ITEM,
    LABEL,
    PAIR,
    PRICE,
    SHOP,
    SPLIT,
    UNITS,
)
from shelfcast.concurrency import run_concurrently
from shelfcast.functions import demand as derived
from shelfcast.functions.calendar import calendar_features, cyclic_month
from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.history import with_history_at_block, with_history
from shelfcast.operators.monthly import (
    block_literal,
    global_month_stats,
    item_month_stats,
    shop_month_stats,
)
from shelfcast.operators.panel import (
    DemandInputs,
    build_dense_panel,
    get_panel_partition_count,
    with_labels,
)
from shelfcast.operators.prices import resolve_price_cap
from shelfcast.operators.ranges import KeyRanges
from shelfcast.operators.skew import SALT, find_hot_keys, salted_left_join
from shelfcast.rows import array_literal
from shelfcast.settings import FeatureSettings
from shelfcast.sources.storage import materialize

CHAIN_STATS = ["global_mean", "global_sum", "global_pairs"]
ITEM_STATS = ["item_mean", "item_shops", "item_price_mean"]
SHOP_STATS = ["shop_mean", "shop_items"]


def _fill_nulls_with_zero(df: DataFrame, stat_cols: list[str]) -> DataFrame:
    return df.withColumns(
        {name: null_to_zero(name).cast("double") for name in stat_cols}
    )


def _collect_monthly_map(stat_cols: list[str]) -> Column:
    """Aggregate ``stat_cols`` into a map keyed by month. Its size is bounded by the number of months."""
    return F.map_from_entries(F.collect_list(F.struct(BLOCK, F.struct(*stat_cols))))


def _lookup_monthly_stats(
    df: DataFrame, monthly_map: Column, stat_cols: list[str]
) -> DataFrame:
    enriched = df.withColumn("found", monthly_map[F.col(BLOCK)]).select(
        *df.columns, "found.*"
    )
    return _fill_nulls_with_zero(enriched, stat_cols)


def panel_with_item_stats(demand: DemandInputs) -> DataFrame:
    """Build the dense panel with history columns and the previous month's item statistics (0 if missing)."""
    hot_keys = find_hot_keys(demand.pairs, [ITEM], weight=demand.n_months)
    item_stats = (
        item_month_stats(demand.monthly)
        .groupBy(ITEM)
        .agg(_collect_monthly_map(ITEM_STATS).alias("by_month"))
    )
    joined = with_history(build_dense_panel(demand, grouped_by=hot_keys)).join(
        hot_keys.copied(item_stats), hot_keys.slice_keys, "left"
    )
    return _lookup_monthly_stats(joined, F.col("by_month"), ITEM_STATS).drop(
        "by_month", SALT
    )


def _chain_stats_by_month(monthly: DataFrame) -> Column:
    return global_month_stats(monthly).agg(_collect_monthly_map(CHAIN_STATS)).scalar()


def _range_partition_pairs(demand: DemandInputs, order: Sequence[str]) -> DataFrame:
    """Return one row per pair, range-partitioned, with the monthly maps ``of_pair``, ``of_item`` and ``of_shop``.

    Item maps are unioned in as rows with a null shop, and shop maps as rows with a null item. Nulls sort first, so a
    ``first`` window function copies each map to the matching pairs in its range.
    """
    ranges = KeyRanges.of(
        demand.pairs,
        F.struct(*order),
        get_panel_partition_count(demand.pairs.sparkSession),
    )
    pairs = demand.pairs.select(*PAIR, ranges.number(F.struct(*order)).alias(SALT))

    def replicate_per_range(
        stats: DataFrame, join_key: str, monthly_map: Column
    ) -> DataFrame:
        return (
            pairs.select(join_key, SALT)
            .distinct()
            .join(stats.groupBy(join_key).agg(monthly_map), join_key)
        )

    sales = demand.monthly.groupBy(PAIR).agg(
        _collect_monthly_map([UNITS, PRICE]).alias("of_pair")
    )
    item_stats = replicate_per_range(
        item_month_stats(demand.monthly),
        ITEM,
        _collect_monthly_map(ITEM_STATS).alias("of_item"),
    )
    shop_stats = replicate_per_range(
        shop_month_stats(demand.monthly),
        SHOP,
        _collect_monthly_map(SHOP_STATS).alias("of_shop"),
    )
    return (
        pairs.join(sales, PAIR, "left")
        .unionByName(item_stats, allowMissingColumns=True)
        .unionByName(shop_stats, allowMissingColumns=True)
        .repartitionById(ranges.count, SALT)
        .withColumn(
            "of_item",
            F.first("of_item").over(Window.partitionBy(SALT, ITEM).orderBy(SHOP)),
        )
        .withColumn(
            "of_shop",
            F.first("of_shop").over(Window.partitionBy(SALT, SHOP).orderBy(ITEM)),
        )
        .dropna(subset=PAIR)
    )


def enriched_panel(demand: DemandInputs, order: Sequence[str] = PAIR) -> DataFrame:
    """Build the dense panel with history columns and the previous month's chain, item and shop statistics.

    The result is partitioned into ascending ranges of shop and item; ``order`` sets the order of those two keys.
    """
    map_cols = ["of_pair", "of_item", "of_shop", "of_chain"]
    panel = (
        _range_partition_pairs(demand, order)
        .withColumn("of_chain", _chain_stats_by_month(demand.monthly))
        .withColumn(BLOCK, F.explode(array_literal(range(demand.n_months), "int")))
        .withColumns({name: F.col(name)[F.col(BLOCK)] for name in map_cols})
        .select(BLOCK, *PAIR, SALT, *(f"{name}.*" for name in map_cols))
    )
    return with_history(
        _fill_nulls_with_zero(panel, [UNITS, *ITEM_STATS, *SHOP_STATS, *CHAIN_STATS])
    ).drop(SALT)


def _enrich_forecast_month(demand: DemandInputs) -> DataFrame:
    df = with_history_at_block(
        demand.pairs, demand.monthly, demand.forecast_block
    ).filter(F.col(BLOCK) >= 0)
    last_month = demand.monthly.filter(F.col(BLOCK) == block_literal(demand.last_block))
    # Materialize so the planner knows the table's size and can broadcast it if small enough, avoiding a shuffle.
    shop_stats = materialize(shop_month_stats(last_month), "shop-stats")
    for join_key, stats in ((ITEM, item_month_stats(last_month)), (SHOP, shop_stats)):
        df = salted_left_join(
            df, stats, find_hot_keys(demand.pairs, [join_key]), [BLOCK]
        )
    return _lookup_monthly_stats(
        _fill_nulls_with_zero(df, ITEM_STATS + SHOP_STATS),
        _chain_stats_by_month(last_month),
        CHAIN_STATS,
    )


def _row_features(demand: DemandInputs, settings: FeatureSettings) -> dict[str, Column]:
    return {
        **calendar_features(),
        **cyclic_month(),
        **derived.price_features(
            resolve_price_cap(demand.monthly, demand.pairs, settings)
        ),
        **derived.trailing_stats(3),
        **derived.trailing_stats(6),
        **derived.activity_flags(),
        **derived.intermittency_features(settings.count_selling_months),
        **derived.trend_features(),
        **derived.lifetime_features(),
    }


def _build_labelled_panel(
    demand: DemandInputs, settings: FeatureSettings, order: Sequence[str] = PAIR
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the labelled, enriched panel and the expressions for its row-level features."""
    panel, feature_exprs = run_concurrently(
        demand.pairs.sparkSession,
        [
            partial(enriched_panel, demand, order),
            partial(_row_features, demand, settings),
        ],
    )
    return with_labels(panel, demand.last_block), feature_exprs


def _project_features(panel: DataFrame, feature_exprs: dict[str, Column]) -> DataFrame:
    return panel.withColumns(feature_exprs).select(*FEATURE_COLUMNS, LABEL, SPLIT)


def build_feature_matrix(
    demand: DemandInputs,
    settings: FeatureSettings = FeatureSettings(),
    ordered: bool = False,
) -> DataFrame:
    """Return all features for every panel row, followed by the label ``y`` and the ``split``.

    If ``ordered`` is true, each split is sorted by shop, item and month, ready for a write partitioned by split.
    """
    panel, feature_exprs = _build_labelled_panel(demand, settings)
    if ordered:
        panel = panel.sortWithinPartitions(SPLIT, *PAIR, BLOCK)
    return _project_features(panel, feature_exprs)


def split_features(
    demand: DemandInputs, settings: FeatureSettings = FeatureSettings()
) -> tuple[DataFrame, ...]:
    """Return the training, validation and forecast splits, computed once for a model that need not be persisted.

    The panel is sorted by split and materialized before derived features are added, so each consumer computes only
    the columns it needs. Rows are clustered by item and month so that their shared values compress well, both here
    and in downstream tables.
    """
    panel, feature_exprs = _build_labelled_panel(demand, settings, [ITEM, SHOP])
    sorted_panel = panel.drop(UNITS, PRICE).sortWithinPartitions(
        SPLIT, ITEM, BLOCK, SHOP
    )
    matrix = _project_features(
        materialize(sorted_panel, "features", partition_by=SPLIT), feature_exprs
    )
    return tuple(
        matrix.filter(F.col(SPLIT) == split) for split in ("train", "valid", "test")
    )


def forecast_month_features(
    demand: DemandInputs, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build features for the forecast month only, using one row per pair instead of the full panel."""
    enriched, feature_exprs = run_concurrently(
        demand.pairs.sparkSession,
        [
            partial(_enrich_forecast_month, demand),
            partial(_row_features, demand, settings),
        ],
    )
    return enriched.withColumns(feature_exprs).select(FEATURE_COLUMNS)
