"""Row-level features derived from a pair's history columns (see ``operators.history``).

Each function returns named expressions for ``DataFrame.withColumns``. None of them needs a shuffle, so they are
added last, after the narrow rows have been joined.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK
from shelfcast.functions.numeric import clip, flag

EPSILON = 1e-6
"""Added to denominators that are often zero, so that zero prior sales give a very large ratio instead of null."""

MAX_RECENCY = 99


def lag_name(months: int) -> str:
    """Return the name of the column holding the pair's units lagged by ``months``."""
    return f"cnt_lag_{months}"


def _lag_columns(months: int) -> list[Column]:
    return [F.col(lag_name(lag)) for lag in range(1, months + 1)]


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def _count_months_with_sales(months: int) -> Column:
    return _sum_columns(flag(units > 0) for units in _lag_columns(months))


def trailing_stats(months: int) -> dict[str, Column]:
    """Return the trailing sum, mean, population standard deviation and maximum. Months before block 0 count as 0."""
    values = _lag_columns(months)
    total = _sum_columns(values)
    maximum = F.greatest(*values)
    mean = total / months
    deviations = [value - mean for value in values]
    stddev = F.sqrt(
        _sum_columns(deviation * deviation for deviation in deviations) / months
    )
    return {
        f"sum_{months}": total,
        f"mean_{months}": mean,
        f"std_{months}": F.when(maximum == F.least(*values), 0.0).otherwise(stddev),
        f"max_{months}": maximum,
    }


def trend_features() -> dict[str, Column]:
    """Return features comparing last month's units with the 3-month and 12-month lags."""
    lag_1, lag_3, lag_12 = (F.col(lag_name(lag)) for lag in (1, 3, 12))
    return {
        "trend_1_3": lag_1 - lag_3,
        "trend_1_12": lag_1 - lag_12,
        "ratio_1_12": lag_1 / (lag_12 + EPSILON),
    }


def activity_flags() -> dict[str, Column]:
    """Flag sales last month, count months with sales in the last three, and flag no sales in the last six."""
    return {
        "active_1": _count_months_with_sales(1),
        "nz_3": _count_months_with_sales(3),
        "dead_6": flag(_count_months_with_sales(6) == 0),
    }


def intermittency_features(count_selling_months: bool = False) -> dict[str, Column]:
    """Return demand frequency, size and interval features for the last six months.

    All are derived from ``nz_6``, which is an any-sale flag unless ``count_selling_months`` is set.
    """
    nonzero = (
        _count_months_with_sales(6)
        if count_selling_months
        else flag(_count_months_with_sales(6) > 0)
    )
    return {
        "nz_6": nonzero,
        "rate_6": nonzero / 6,
        "mean_nonzero_6": _sum_columns(_lag_columns(6)) / (nonzero + EPSILON),
        "interval_6": 6 / (nonzero + EPSILON),
    }


def recency() -> Column:
    """Return the months since the previous sale, capped at ``MAX_RECENCY``. Pairs with no prior sale get the cap."""
    return F.least(F.col(BLOCK) - F.col("last_sale_month"), F.lit(MAX_RECENCY))


def lifetime_features() -> dict[str, Column]:
    """Return the pair's recency and cumulative sales features."""
    return {
        "recency": recency(),
        "never_sold_before": flag(F.col("sold_cum_lag1") == 0),
        "log_sales_cum_lag1": F.log1p("sales_cum_lag1"),
    }


def log_price(price: Column | str, cap: float) -> Column:
    """Return ``ln(1 + price)`` after clipping the price to ``[0, cap]``."""
    return F.log1p(clip(price, 0.0, cap))


def price_features(cap: float) -> dict[str, Column]:
    """Return the pair's last known log price, the item's log mean price across shops last month, and their difference.

    Pairs with no prior price fall back to the item's mean price.
    """
    item_log_price = log_price("item_price_mean", cap)
    pair_log_price = log_price(F.coalesce("last_price", "item_price_mean"), cap)
    return {
        "log_price_last": pair_log_price,
        "item_log_price_mean": item_log_price,
        "price_gap_item": pair_log_price - item_log_price,
        "price_missing_last": flag(F.col("last_price").isNull()),
    }
