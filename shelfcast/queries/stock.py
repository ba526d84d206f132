"""Inventory queries: order planning from external model scores and policy comparisons against a lag-1 baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import FORECAST, LABEL, PAIR
from shelfcast.functions.demand import lag_name
from shelfcast.operators import allocation, safety_stock, stock
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.submission import get_valid_forecasts
from shelfcast.plans.orders import plan_orders_from_scores
from shelfcast.queries.evaluation import validation_forecasts
from shelfcast.queries.sql import (
    VALIDATION_CTES,
    clip_sql,
    histogram_sql,
    monthly_ctes_sql,
)
from shelfcast.sources import tables
from shelfcast.sources.storage import materialize, create_scratch_folder

_OUTCOME_CTES = f"""{VALIDATION_CTES},
policies AS (
    UNPIVOT (
        SELECT shop_id, item_id, y, on_hand, yhat AS modelo_final, on_hand AS baseline_lag1
        FROM scored WHERE yhat IS NOT NULL)
    ON modelo_final, baseline_lag1 INTO NAME policy VALUE forecast),
levels AS (
    SELECT *, unnest([90, 95, 97, 99]) AS planned_pct, unnest([1.2816, 1.6449, 1.8808, 2.3263])::DOUBLE AS z
    FROM (SELECT *, stddev_pop(y - forecast) OVER (PARTITION BY policy) AS sigma FROM policies)),
all_outcomes AS (
    SELECT *, {clip_sql("forecast + z * sigma")} AS target, greatest(on_hand, target) AS available,
        available - on_hand AS order_qty, least(available, y) AS sales, available - sales AS end_inv, y - sales AS lost
    FROM levels),
outcomes AS (FROM all_outcomes WHERE planned_pct = 95)"""


def _materialize_validation_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        validation_forecasts(spark, data_dir).select(
            *PAIR, LABEL, lag_name(1), FORECAST
        ),
        "scores",
    )


def next_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return next month's orders: forecast plus safety stock, minus on-hand inventory."""
    return plan_orders_from_scores(
        tables.daily_sales(spark, data_dir),
        tables.outside_scores(spark, data_dir),
        tables.forecast_requests(spark, data_dir),
        f"{create_scratch_folder(spark, 'orders')}/orders",
    )


NEXT_MONTH_ORDERS_SQL = f"""
WITH {VALIDATION_CTES},
wanted AS (
    SELECT DISTINCT shop_id, item_id, (SELECT last_block FROM horizon) AS date_block_num,
        (SELECT coalesce(stddev_pop(y - yhat), 0) FROM scored) AS sigma
    FROM forecast_requests WHERE id IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL),
upcoming AS (SELECT date_block_num - 1 AS date_block_num, shop_id, item_id, yhat AS forecast FROM scores)
SELECT shop_id, item_id, coalesce(forecast, 0) AS yhat, coalesce(y, 0) AS on_hand,
    {clip_sql("yhat + 1.6449 * sigma")} AS target, greatest(target - on_hand, 0) AS order_qty
FROM wanted
LEFT JOIN upcoming USING (date_block_num, shop_id, item_id)
LEFT JOIN monthly USING (date_block_num, shop_id, item_id)
WHERE date_block_num IS NOT NULL"""


def stock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each pair's order, sales, ending inventory, lost sales and costs in the last month, per policy."""
    return stock.policy_outcomes(_materialize_validation_forecasts(spark, data_dir))


STOCK_OUTCOMES_SQL = f"""
WITH {_OUTCOME_CTES}
SELECT policy, shop_id, item_id, y, on_hand, target, order_qty, sales, end_inv, lost,
    end_inv AS holding_cost, 4 * lost AS stockout_cost
FROM outcomes"""


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service and cost KPIs for the model and baseline policies."""
    return stock.policy_kpis(stock_outcomes(spark, data_dir)).drop("demand_units")


POLICY_COMPARISON_SQL = f"""
WITH {_OUTCOME_CTES}
SELECT policy, sum(sales) / (sum(y) + 1e-9) AS fill_rate, avg((lost = 0)::INT) AS service_level,
    sum(lost) AS lost_units, sum(end_inv) AS ending_inventory, sum(end_inv + 4 * lost) AS total_cost,
    sum(end_inv) AS holding_cost, 4 * sum(lost) AS stockout_cost
FROM outcomes GROUP BY ALL"""


def stock_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of per-pair ending inventory and lost sales for each policy."""
    return stock.stock_distributions(stock_outcomes(spark, data_dir))


STOCK_DISTRIBUTIONS_SQL = f"""
WITH {_OUTCOME_CTES},
measures AS (
    UNPIVOT (SELECT policy, end_inv, lost, 50 AS bins FROM outcomes) ON end_inv, lost INTO NAME measure VALUE v)
{histogram_sql("FROM measures", "policy", "measure")}"""


def stockout_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both policies' total cost at twelve per-unit stockout costs to show the model's break-even point."""
    return stock.stockout_cost_sensitivity(stock_outcomes(spark, data_dir))


STOCKOUT_COST_SENSITIVITY_SQL = f"WITH {_OUTCOME_CTES}" + " UNION ALL ".join(f"""
    SELECT {cost} AS stockout_cost_per_unit, model - lag1 AS delta_model_minus_lag1,
        model AS total_cost_model, lag1 AS total_cost_lag1
    FROM (
        SELECT coalesce(sum(end_inv + {cost} * lost) FILTER (policy = 'modelo_final'), 0) AS model,
            coalesce(sum(end_inv + {cost} * lost) FILTER (policy = 'baseline_lag1'), 0) AS lag1
        FROM outcomes)""" for cost in stock.STOCKOUT_COSTS)


def service_level_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and achieved service level at each target service level, for both policies."""
    return stock.service_level_sweep(_materialize_validation_forecasts(spark, data_dir))


SERVICE_LEVEL_SWEEP_SQL = f"""
WITH {_OUTCOME_CTES}
SELECT policy, planned_pct, z, sum(order_qty) AS order_units, sum(sales) / (sum(y) + 1e-9) AS fill_rate,
    avg((lost = 0)::INT) AS service_level, sum(end_inv + 4 * lost) AS total_cost
FROM all_outcomes GROUP BY ALL"""


def banded_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare safety stock sized per forecast band with a single pooled size for all pairs."""
    return stock.banded_safety_stock(_materialize_validation_forecasts(spark, data_dir))


BANDED_SAFETY_STOCK_SQL = f"""
WITH {VALIDATION_CTES},
banded AS (
    SELECT *, list_max(list_filter({list(stock.FORECAST_BANDS)}, lambda low: low <= yhat))::DOUBLE AS band
    FROM scored WHERE yhat IS NOT NULL),
sized AS (
    SELECT *, 'pooled' AS sizing, stddev_pop(y - yhat) OVER () AS sigma FROM banded
    UNION ALL SELECT *, 'banded', stddev_pop(y - yhat) OVER (PARTITION BY band) FROM banded),
stocked AS (SELECT *, greatest(on_hand, least(yhat + 1.6449 * sigma, 20)) AS available FROM sized)
SELECT band, sizing, any_value(sigma) AS sigma, sum(available - on_hand) AS order_units,
    sum(least(available, y)) / (sum(y) + 1e-9) AS fill_rate, avg((available >= y)::INT) AS service_level,
    sum(greatest(available - y, 4 * (y - available))) AS total_cost
FROM stocked GROUP BY ALL"""


def safety_factor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest safety factor that would have met each target fill rate in the last month."""
    return safety_stock.safety_factor_search(
        _materialize_validation_forecasts(spark, data_dir)
    )


def item_priority_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's revenue and ABC class, to prioritise items for extra safety stock."""
    return allocation.assign_abc_classes(
        clean_sales(tables.daily_sales(spark, data_dir))
    )


ITEM_PRIORITY_CLASSES_SQL = f"""
WITH {monthly_ctes_sql()},
items AS (SELECT item_id, round(sum(item_price * item_cnt_day), 4) AS revenue FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank, sum(greatest(revenue, 0)) OVER () AS earned,
        sum(revenue) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS above
    FROM items)
SELECT item_id, revenue, revenue_rank, CASE WHEN revenue > 0 THEN coalesce(above, 0) / earned END AS share_above,
    CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS priority
FROM ranked"""


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan per-item stock transfers from overstocked shops to shops below next month's target."""
    return allocation.plan_stock_transfers(next_month_orders(spark, data_dir))


STOCK_TRANSFERS_SQL = f"""
WITH sides AS (SELECT *, on_hand > target AS gives, floor(abs(on_hand - target)) AS n FROM ({NEXT_MONTH_ORDERS_SQL})),
queues AS (SELECT *, sum(n) OVER (PARTITION BY item_id, gives ORDER BY n DESC, shop_id) AS upto FROM sides WHERE n > 0)
SELECT item_id, giver.shop_id AS from_shop_id, taker.shop_id AS to_shop_id,
    (least(giver.upto, taker.upto) - greatest(giver.upto - giver.n, taker.upto - taker.n))::BIGINT AS units
FROM queues AS giver JOIN queues AS taker USING (item_id)
WHERE giver.gives AND NOT taker.gives AND units > 0"""


def carried_stock_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each pair's orders, ending inventory and lost sales over the scored months, with stock carryover."""
    forecasts = get_valid_forecasts(tables.outside_scores(spark, data_dir))
    return allocation.simulate_rolling_inventory(
        forecasts, clean_sales(tables.daily_sales(spark, data_dir))
    )


CARRIED_STOCK_SQL = f"""
WITH RECURSIVE {VALIDATION_CTES},
usable AS (FROM scores WHERE yhat IS NOT NULL AND date_block_num BETWEEN 0 AND (SELECT last_block FROM horizon)),
grid AS (
    SELECT *, unnest(range((SELECT min(date_block_num) FROM usable), (SELECT last_block + 1 FROM horizon)))::INT
        AS date_block_num
    FROM (SELECT DISTINCT shop_id, item_id FROM usable)),
lagged AS (SELECT date_block_num + 1 AS date_block_num, shop_id, item_id, y AS last_y FROM monthly),
series AS (
    SELECT grid.*, coalesce(y, 0) AS y, unnest(['modelo_final', 'baseline_lag1']) AS policy,
        unnest([coalesce(yhat, 0), coalesce(last_y, 0)]) AS forecast
    FROM grid
    LEFT JOIN usable USING (date_block_num, shop_id, item_id)
    LEFT JOIN monthly USING (date_block_num, shop_id, item_id)
    LEFT JOIN lagged USING (date_block_num, shop_id, item_id)),
spreads AS (SELECT policy, date_block_num + 1 AS date_block_num, stddev_pop(y - forecast) AS sigma FROM series GROUP BY ALL),
targets AS (SELECT *, {
    clip_sql("forecast + 1.6449 * sigma")
} AS target FROM series JOIN spreads USING (policy, date_block_num)),
opening AS (
    SELECT policy, date_block_num + 1 AS date_block_num, shop_id, item_id, y AS on_hand
    FROM series WHERE date_block_num = (SELECT min(date_block_num) FROM usable)
    UNION ALL
    SELECT policy, date_block_num + 1, shop_id, item_id, greatest(greatest(on_hand, target) - y, 0)
    FROM opening JOIN targets USING (policy, date_block_num, shop_id, item_id))
SELECT policy, date_block_num, shop_id, item_id, y, on_hand, target, greatest(target - on_hand, 0) AS order_qty,
    greatest(on_hand + order_qty - y, 0) AS end_inv, greatest(y - on_hand - order_qty, 0) AS lost
FROM opening JOIN targets USING (policy, date_block_num, shop_id, item_id)"""
