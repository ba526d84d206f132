"""Inventory allocation: ABC classification, inter-shop stock transfers and rolling inventory simulation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_PRICE,
    DAILY_UNITS,
    FORECAST,
    ITEM,
    LABEL,
    PAIR,
    PAIR_MONTH,
    SHOP,
    UNITS,
)
from shelfcast.functions.numeric import clip_units, null_to_zero
from shelfcast.operators.monthly import block_literal, last_block, monthly_sales
from shelfcast.operators.ranges import with_preceding_sums
from shelfcast.operators.skew import join_salted
from shelfcast.operators.stock import LAST_MONTH_POLICY, MODEL_POLICY, POLICIES
from shelfcast.rows import (
    array_literal,
    create_local_df,
    explode_rows,
    collect_aggregates,
)
from shelfcast.settings import StockSettings
from shelfcast.sources.storage import materialize

_STOCK_COLUMNS = [LABEL, "on_hand", "target", "order_qty", "end_inv", "lost"]
_STOCK_FIELDS = ", ".join(f"{name} double" for name in _STOCK_COLUMNS)


def assign_abc_classes(
    sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Return the revenue, revenue rank and ABC class of each item in the cleaned sales. Ties share a rank.

    ``share_above`` is the share of total positive revenue from higher-ranked items. An item is class A if that share
    is below ``a_share``, class B if it is below ``b_share``, and class C otherwise.
    """
    revenue = F.round(F.sum(F.col(DAILY_PRICE) * F.col(DAILY_UNITS)), 4).cast(
        "decimal(28, 4)"
    )
    item_revenue = materialize(
        sales.groupBy(ITEM).agg(revenue.alias("revenue")), "item-revenue"
    )
    is_positive = F.col("revenue") > 0
    (total_positive_revenue,) = collect_aggregates(
        item_revenue, F.sum(F.when(is_positive, F.col("revenue"))).cast("double")
    )
    revenue_groups = item_revenue.groupBy("revenue").agg(
        F.count("*").alias("n"), F.sum("revenue").alias("total")
    )
    ranked = with_preceding_sums(
        revenue_groups, [], [F.desc("revenue")], ["n", "total"]
    )
    share_above = F.when(
        is_positive, F.col("total_before").cast("double") / total_positive_revenue
    )
    return join_salted(item_revenue, ranked, ["revenue"], ITEM).select(
        ITEM,
        F.col("revenue").cast("double"),
        (F.col("n_before") + 1).alias("revenue_rank"),
        share_above.alias("share_above"),
        F.when(share_above < a_share, "A")
        .when(share_above < b_share, "B")
        .otherwise("C")
        .alias("priority"),
    )


def plan_stock_transfers(orders: DataFrame) -> DataFrame:
    """Plan whole-unit transfers from shops above their ``target`` to shops below it.

    The largest surplus is matched to the largest shortage first. Each item's surplus and shortage units are numbered
    separately and joined on that number, which avoids a cross join of its shops. The stock cap bounds the number of
    exploded rows per shop-item pair.
    """
    surplus = F.col("on_hand") - F.col("target")
    imbalances = orders.select(
        *PAIR, (surplus > 0).alias("gives"), F.floor(F.abs(surplus)).alias("n")
    ).filter("n > 0")
    ranked = with_preceding_sums(
        imbalances, [ITEM, "gives"], [F.desc("n"), F.asc(SHOP)], ["n"]
    )
    units = ranked.withColumn(
        "unit",
        F.explode(F.sequence(F.col("n_before") + 1, F.col("n_before") + F.col("n"))),
    )
    surplus_units = units.filter("gives").select(
        ITEM, "unit", F.col(SHOP).alias("from_shop_id")
    )
    shortage_units = units.filter("NOT gives").select(
        ITEM, "unit", F.col(SHOP).alias("to_shop_id")
    )
    transfers = surplus_units.join(shortage_units, [ITEM, "unit"])
    return transfers.groupBy(ITEM, "from_shop_id", "to_shop_id").agg(
        F.count("*").alias("units")
    )


def _build_policy_series(
    forecasts: DataFrame, sales: DataFrame, start_block: int, end_block: int
) -> DataFrame:
    """Build ``actuals`` and ``forecasts`` arrays over the inclusive block range for each policy and forecast pair."""

    def collect_monthly_map(name: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(F.col(name).isNotNull(), F.struct(BLOCK, name)))
        ).alias(name)

    def build_series(name: str, lag: int = 0) -> Column:
        return F.transform(
            F.sequence(F.lit(start_block), F.lit(end_block)),
            lambda month: null_to_zero(F.col(name)[month - lag]),
        )

    monthly = monthly_sales(
        sales.filter(F.col(BLOCK).between(start_block - 1, end_block))
    )
    combined = forecasts.select(*PAIR_MONTH, FORECAST).unionByName(
        monthly, allowMissingColumns=True
    )
    pairs = (
        combined.groupBy(PAIR)
        .agg(collect_monthly_map(FORECAST), collect_monthly_map(UNITS))
        .filter(F.size(FORECAST) > 0)
    )
    policies = {
        MODEL_POLICY: build_series(FORECAST),
        LAST_MONTH_POLICY: build_series(UNITS, lag=1),
    }
    policy_rows = explode_rows(
        {"policy": policy, "forecasts": values} for policy, values in policies.items()
    )
    return materialize(pairs, "scored-series").select(
        *PAIR, build_series(UNITS).alias("actuals"), policy_rows
    )


def simulate_rolling_inventory(
    forecasts: DataFrame, sales: DataFrame, settings: StockSettings = StockSettings()
) -> DataFrame:
    """Simulate both policies for every forecast month after the first, carrying ending inventory forward.

    Safety stock is based on the policy's forecast errors in the previous month. The first month's units sold are used
    as the opening inventory, and unmet demand is lost rather than backordered.
    """
    end_block = last_block(sales)
    forecasts = forecasts.filter(F.col(BLOCK).between(0, block_literal(end_block)))
    (start_block,) = collect_aggregates(forecasts, F.min(BLOCK))
    if start_block is None or start_block == end_block:
        schema = (
            f"policy string, {BLOCK} int, {SHOP} bigint, {ITEM} bigint, {_STOCK_FIELDS}"
        )
        return create_local_df(sales.sparkSession, [], schema)
    series = _build_policy_series(forecasts, sales, start_block, end_block)
    errors = series.select(
        "policy",
        F.posexplode(F.zip_with("actuals", "forecasts", lambda y, yhat: y - yhat)),
    )
    error_stddevs = sorted(
        errors.groupBy("policy", "pos").agg(F.stddev_pop("col")).collect()
    )
    policy_sigmas = [
        [sigma for name, _, sigma in error_stddevs if name == policy]
        for policy in POLICIES
    ]
    sigmas = F.map_from_arrays(
        F.lit(list(POLICIES)), array_literal(policy_sigmas, "array<double>")
    )[F.col("policy")]

    def simulate_month(acc: Column, index: Column) -> Column:
        demand = F.col("actuals")[index]
        on_hand = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["end_inv"], F.col("actuals")[0]
        )
        target = clip_units(
            F.col("forecasts")[index] + settings.safety_factor * sigmas[index - 1]
        )
        available = F.greatest(on_hand, target)
        sold = F.least(available, demand)
        month = F.struct(
            index + start_block,
            demand,
            on_hand,
            target,
            available - on_hand,
            available - sold,
            demand - sold,
        )
        return F.concat(acc, F.array(month).cast(months_type))

    months_type = f"array<struct<{BLOCK} int, {_STOCK_FIELDS}>>"
    months = F.aggregate(
        F.sequence(F.lit(1), F.lit(end_block - start_block)),
        F.array().cast(months_type),
        simulate_month,
    )
    return series.select("policy", *PAIR, F.inline(months)).select(
        "policy", *PAIR_MONTH, *_STOCK_COLUMNS
    )
