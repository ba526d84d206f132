"""Find the minimum safety stock that would have met a fill-rate goal.

An understocked pair gains one unit of sales per unit of safety stock, from the point where its stock target exceeds
its stock on hand until the target covers its demand. Total sales are therefore piecewise linear, with two breakpoints
per understocked pair. Aggregating the breakpoints by bin gives exact sales at all 4,096 grid points in one pass
without a sort; the next pass subdivides the bin in which the goal is reached.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST, LABEL
from shelfcast.functions.forecasts import naive_forecast, residual
from shelfcast.operators.stock import stock_target
from shelfcast.rows import explode_rows, aggregate_to_rows, collect_aggregates
from shelfcast.settings import UNITS_CAP

FILL_RATE_GOALS = (90, 95, 97, 99)

_SEARCH_BINS = 4096
_STOCK_TOLERANCE = 1e-9
_FILL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _SearchInterval:
    """Lower and upper bounds on the safety stock needed to sell ``shortfall`` additional units."""

    shortfall: float
    low: float = 0.0
    high: float = UNITS_CAP

    @property
    def step(self) -> float:
        """The width of one bin."""
        return (self.high - self.low) / _SEARCH_BINS

    def narrowed(self, bins: dict[int, Row]) -> _SearchInterval:
        """Narrow the interval to the bin where the shortfall is covered. Bin -1 holds the breakpoints below ``low``."""
        slope = offset = 0.0
        for index in range(-1, _SEARCH_BINS):
            if index in bins:
                slope = slope + bins[index].slope
                offset = offset + bins[index].offset
            if (
                index >= 0
                and slope * (index + 1) * self.step - offset >= self.shortfall
            ):
                break
        if index not in bins and slope > 0:
            exact_stock = self.low + (self.shortfall + offset) / slope
            return _SearchInterval(self.shortfall, exact_stock, exact_stock)
        return _SearchInterval(
            self.shortfall,
            self.low + index * self.step,
            self.low + (index + 1) * self.step,
        )


def _available_stock(safety_stock: float) -> Column:
    return F.greatest(naive_forecast(), stock_target(safety_stock))


def _fulfilled_units(safety_stock: float) -> Column:
    return F.least(_available_stock(safety_stock), F.col(LABEL))


def _sales_breakpoints(scored: DataFrame) -> DataFrame:
    """Return the safety stock levels at which each understocked pair's sales start (+1) and stop (-1) increasing."""
    start = _available_stock(0.0) - F.col(FORECAST)
    end = residual()
    understocked = scored.filter(F.col(LABEL) > _available_stock(0.0))
    return understocked.select(
        explode_rows([{"stock": start, "change": 1}, {"stock": end, "change": -1}])
    )


def _find_min_safety_stocks(
    scored: DataFrame, shortfalls: dict[int, float]
) -> dict[int, float]:
    """Find the minimum safety stock covering each goal's shortfall, in at most three passes shared by all goals."""
    breakpoints = _sales_breakpoints(scored)
    searches = {
        goal: _SearchInterval(shortfall) for goal, shortfall in shortfalls.items()
    }
    while pending := {
        goal: search
        for goal, search in searches.items()
        if search.high - search.low > _STOCK_TOLERANCE
    }:
        grids = explode_rows(
            {"goal": goal, "low": search.low, "step": search.step}
            for goal, search in pending.items()
        )
        distance = F.col("stock") - F.col("low")
        bin_sums = (
            breakpoints.select("*", grids)
            .withColumn(
                "cell", F.greatest(F.floor(distance / F.col("step")), F.lit(-1))
            )
            .filter(F.col("cell") < _SEARCH_BINS)
            .groupBy("goal", "cell")
            .agg(
                F.sum("change").alias("slope"),
                F.sum(F.col("change") * distance).alias("offset"),
            )
        )
        bins_by_goal = defaultdict(dict)
        for row in bin_sums.collect():
            bins_by_goal[row.goal][row.cell] = row
        searches |= {
            goal: search.narrowed(bins_by_goal[goal])
            for goal, search in pending.items()
        }
    return {goal: search.high for goal, search in searches.items()}


def safety_factor_search(
    scored: DataFrame, goals: Sequence[int] = FILL_RATE_GOALS
) -> DataFrame:
    """Return the minimum safety factor ``z`` for each goal (in percent), with its fill rate and ending inventory.

    All three are null if there is no demand or no factor can reach the goal. ``scored`` is scanned several times.
    """
    sigma, demand, fulfilled = collect_aggregates(
        scored, F.stddev_pop(residual()), F.sum(LABEL), F.sum(_fulfilled_units(0.0))
    )
    shortfalls = (
        {goal: demand * (goal / 100 - _FILL_TOLERANCE) - fulfilled for goal in goals}
        if demand
        else {}
    )
    stocks = {goal: 0.0 for goal, shortfall in shortfalls.items() if shortfall <= 0}
    if sigma:
        stocks |= _find_min_safety_stocks(
            scored, {goal: units for goal, units in shortfalls.items() if units > 0}
        )

    def build_goal_metrics(goal: int) -> dict:
        stock = stocks.get(goal, 0.0)
        measures = {
            "z": F.lit(stock / sigma if stock else 0.0),
            "fill_rate": F.try_divide(F.sum(_fulfilled_units(stock)), F.sum(LABEL)),
            "ending_inventory": F.sum(
                _available_stock(stock) - _fulfilled_units(stock)
            ),
        }
        return {"goal_pct": goal} | {
            name: F.when(F.lit(goal in stocks), value)
            for name, value in measures.items()
        }

    return aggregate_to_rows(scored, (build_goal_metrics(goal) for goal in goals))
