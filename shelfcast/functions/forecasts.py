"""Column expressions for forecasts and their evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST, LABEL
from shelfcast.functions.demand import lag_name
from shelfcast.functions.numeric import as_column, clip, clip_units

MIN_PROBABILITY = 1e-15
"""Lower bound on the true-class probability. Keeps the log loss finite for confident but wrong predictions."""


def has_sale() -> Column:
    """Return whether any units sold. Used as the label for the sale stage and the row filter for the units stage."""
    return F.col(LABEL) > 0


def hurdle_forecast() -> Column:
    """Return the expected units: the sale probability ``p`` times ``mu``, the expected units given a sale."""
    return clip_units(F.col("p") * F.col("mu"))


def naive_forecast() -> Column:
    """Return last month's units as the forecast."""
    return clip_units(lag_name(1))


def residual(forecast: Column | str = FORECAST) -> Column:
    """Return actual minus forecast. Positive values indicate an under-forecast."""
    return F.col(LABEL) - as_column(forecast)


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def log_loss(probability: Column | str) -> Column:
    """Aggregate function: return the mean log loss (natural log) of the sale probabilities, ignoring nulls."""
    probability = as_column(probability)
    true_class_probability = F.when(has_sale(), probability).otherwise(1 - probability)
    return F.avg(-F.log(clip(true_class_probability, low=MIN_PROBABILITY)))
