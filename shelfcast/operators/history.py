"""What is known about a pair at the start of a month.

The history columns are the lags ``cnt_lag_k`` and, over all strictly earlier months from block 0, ``last_price``,
``last_sale_month`` (both null if there is none), ``sold_cum_lag1`` (selling months) and ``sales_cum_lag1`` (units).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, PAIR, PRICE, UNITS
from shelfcast.functions.demand import lag_name
from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.monthly import block_literal
from shelfcast.operators.panel import series_window

LAGS = (1, 2, 3, 4, 5, 6, 12)


def _cumulative_history_columns(
    units: Column, price: Column, over: Callable[[Column], Column]
) -> dict[str, Column]:
    """The history columns that reach back to block 0; ``over`` says which rows an aggregate covers."""
    block = F.col(BLOCK)
    return {
        "last_price": over(F.max_by(price, F.when(price.isNotNull(), block))),
        "last_sale_month": over(F.max(F.when(units > 0, block))),
        "sold_cum_lag1": over(F.count(F.when(units > 0, 1))).cast("int"),
        "sales_cum_lag1": null_to_zero(over(F.sum(units))),
    }


def with_history(panel: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the history columns to every row of a dense panel. They share one sort; unused ones are pruned."""
    series = series_window(panel)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    lagged = {
        lag_name(months): F.lag(UNITS, months, 0.0).over(series) for months in lags
    }
    return panel.withColumns(
        lagged
        | _cumulative_history_columns(
            F.col(UNITS), F.col(PRICE), lambda total: total.over(earlier)
        )
    )


def with_history_at_block(
    pairs: DataFrame, monthly: DataFrame, block: int | None, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add one month's units and history columns to a table of distinct pairs, without building the panel."""
    month = block_literal(block)
    age = month - F.col(BLOCK)
    counted = {UNITS: 0} | {lag_name(months): months for months in lags}
    measures = {
        name: F.sum(F.when(age == months, F.col(UNITS)))
        for name, months in counted.items()
    }
    measures |= _cumulative_history_columns(
        F.when(age > 0, F.col(UNITS)),
        F.when(age > 0, F.col(PRICE)),
        lambda total: total,
    )
    history = (
        monthly.filter(F.col(BLOCK).between(0, month))
        .groupBy(PAIR)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    zero_filled = {
        name: null_to_zero(name)
        for name in [*counted, "sold_cum_lag1", "sales_cum_lag1"]
    }
    return pairs.join(history, PAIR, "left").withColumns({BLOCK: month, **zero_filled})


def lifetime_totals(monthly: DataFrame) -> DataFrame:
    """Per pair, over all its months: selling months, the last of them, units sold and the last known price."""
    to_date = _cumulative_history_columns(
        F.col(UNITS), F.col(PRICE), lambda total: total
    )
    return monthly.groupBy(PAIR).agg(
        to_date["sold_cum_lag1"].alias("months_sold"),
        to_date["last_sale_month"].alias("last_sale_month"),
        to_date["sales_cum_lag1"].alias("units_sold"),
        to_date["last_price"].alias("last_price"),
    )
