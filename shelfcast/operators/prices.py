"""Compute the price cap, which prevents outliers from data entry errors from distorting the price features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BLOCK, PRICE
from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.monthly import filter_to_pairs
from shelfcast.operators.quantiles import quantiles, approx_quantiles
from shelfcast.rows import collect_aggregates
from shelfcast.settings import FeatureSettings
from shelfcast.sources.storage import materialize

RANK_ERROR = 0.0002


@dataclass(frozen=True)
class PriceCap:
    """The count and upper quantile of the requested pairs' monthly prices. The cap is 0 if there are no prices."""

    n_prices: int
    price_cap: float


def price_cap(
    monthly: DataFrame, pairs: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> PriceCap:
    """Compute the ``settings.price_quantile`` quantile of the monthly prices of ``pairs``.

    The quantile is exact unless ``settings.estimate_price_cap`` is set.
    """
    prices = filter_to_pairs(monthly.filter(F.col(BLOCK) >= 0), pairs).select(PRICE)
    probabilities = [settings.price_quantile]
    if settings.estimate_price_cap:
        estimate = F.get(approx_quantiles(PRICE, probabilities, RANK_ERROR), 0)
        return PriceCap(
            *collect_aggregates(prices, F.count(PRICE), null_to_zero(estimate))
        )
    exact_quantiles = quantiles(materialize(prices, "prices"), PRICE, probabilities)
    return (
        PriceCap(exact_quantiles.count, exact_quantiles.values[0])
        if exact_quantiles
        else PriceCap(0, 0.0)
    )


def resolve_price_cap(
    monthly: DataFrame, pairs: DataFrame, settings: FeatureSettings
) -> float:
    """Return the configured price cap, or compute it from the data if none is set."""
    return (
        settings.price_cap
        if settings.price_cap is not None
        else price_cap(monthly, pairs, settings).price_cap
    )
