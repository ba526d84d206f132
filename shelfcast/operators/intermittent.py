"""Classical intermittent demand classification and forecasting, used as baselines for the trained model.

Both use only the months with sales, so neither builds the dense panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, PAIR, UNITS
from shelfcast.operators.monthly import block_literal
from shelfcast.operators.panel import series_window

# Demand pattern classification thresholds, from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

SMOOTHING_METHODS = ("ses", "croston", "sba", "tsb")


def classify_demand_patterns(
    monthly: DataFrame, last_known_block: int | None
) -> DataFrame:
    """Classify each pair with at least one sale as smooth, erratic, intermittent or lumpy.

    ``mean_interval`` is the average demand interval (ADI): the months from the first sale onwards divided by the
    months with sales. ``size_cv2`` is the squared coefficient of variation of units in the months with sales.
    """
    units, n = F.col(UNITS), F.count("*")
    total_squared = F.sum(units) * F.sum(units)
    pair_stats = (
        monthly.filter(units > 0)
        .groupBy(PAIR)
        .agg(
            n.alias("months_sold"),
            ((block_literal(last_known_block) - F.min(BLOCK) + 1) / n).alias(
                "mean_interval"
            ),
            ((n * F.sum(units * units) - total_squared) / total_squared).alias(
                "size_cv2"
            ),
        )
    )
    high_adi = F.col("mean_interval") >= ADI_THRESHOLD
    high_cv2 = F.col("size_cv2") >= CV2_THRESHOLD
    pattern = (
        F.when(high_adi & high_cv2, "lumpy")
        .when(high_adi, "intermittent")
        .when(high_cv2, "erratic")
        .otherwise("smooth")
    )
    return pair_stats.withColumn("pattern", pattern)


def smoothing_forecasts(
    pairs: DataFrame, monthly: DataFrame, block: int | None, alpha: float = 0.3
) -> DataFrame:
    """Forecast ``block`` for distinct pairs by exponential smoothing of earlier months. Pairs with no sales get 0.

    ``ses`` is simple exponential smoothing of units, initialized at 0. ``croston`` divides the smoothed demand size by
    the smoothed demand interval, both initialized at the first sale with an interval of 1, and ``sba`` corrects its
    bias. ``tsb`` multiplies the smoothed size by the smoothed sale probability. Each recurrence is unrolled into a
    weighted sum.
    """
    sale_months = monthly.filter(
        (F.col(UNITS) > 0) & F.col(BLOCK).between(0, block_literal(block) - 1)
    )
    window = series_window(sale_months)
    sale_number = F.row_number().over(window)
    n_sales = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weighted = sale_months.withColumns(
        {
            "interval": F.coalesce(F.col(BLOCK) - F.lag(BLOCK).over(window), F.lit(1)),
            "per_sale": F.when(sale_number == 1, 1.0).otherwise(alpha)
            * F.pow(1 - alpha, n_sales - sale_number),
            "per_month": alpha
            * F.pow(1 - alpha, block_literal(block) - 1 - F.col(BLOCK)),
        }
    )

    def weighted_sum(value_col: str, weight_col: str) -> Column:
        return F.sum(F.col(value_col) * F.col(weight_col))

    demand_size = weighted_sum(UNITS, "per_sale")
    croston = demand_size / weighted_sum("interval", "per_sale")
    forecasts = weighted.groupBy(PAIR).agg(
        weighted_sum(UNITS, "per_month").alias("ses"),
        croston.alias("croston"),
        (croston * (1 - alpha / 2)).alias("sba"),
        (demand_size * F.sum("per_month")).alias("tsb"),
    )
    return pairs.join(forecasts, PAIR, "left").fillna(0.0, list(SMOOTHING_METHODS))
