"""Business rules and model settings, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace

UNITS_CAP = 20.0
"""Monthly demand, forecasts and stock targets are all clipped to ``[0, UNITS_CAP]``."""

# Standard normal quantile of each supported service level.
SAFETY_FACTORS = {0.90: 1.2816, 0.95: 1.6449, 0.97: 1.8808, 0.99: 2.3263}


@dataclass(frozen=True)
class SalesLimits:
    """Validation bounds for daily sales records: ``0 <= price < max_price`` and ``|units| < max_units``."""

    max_price: float = 100_000.0
    max_units: float = 1_000.0


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings.

    Prices are capped at ``price_cap`` or, if it is unset, at their ``price_quantile``.
    ``estimate_price_cap`` approximates that quantile with a one-pass sketch. ``nz_6`` and its derived rates indicate
    whether a pair had any sales in a six-month window; with ``count_selling_months`` they count the months with sales.
    """

    limits: SalesLimits = SalesLimits()
    price_quantile: float = 0.999
    price_cap: float | None = None
    estimate_price_cap: bool = False
    count_selling_months: bool = False


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one gradient-boosted tree model.

    Training stops after ``max_rounds`` trees, or early once ``patience`` consecutive trees fail to improve the
    validation loss. Trees are grown level-wise, so ``leaves`` must be a power of two. Leaf values are not
    regularised, so a large ``min_leaf_rows`` is needed to prevent overfitting. Each batch of ``trees_per_step`` trees
    shares gradients and passes over the data; 1 gives standard gradient boosting.
    """

    rate: float = 0.03
    leaves: int = 256
    max_rounds: int = 6000
    patience: int = 200
    seed: int = 42
    feature_share: float = 0.8
    min_leaf_rows: int = 200
    bins: int = 64
    trees_per_step: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.rate <= 1:
            raise ValueError(f"rate must lie in (0, 1], not {self.rate}")
        if self.leaves < 2 or self.leaves != 2**self.depth:
            raise ValueError(
                f"leaves must be 2, 4, 8 or another power of two, not {self.leaves}"
            )
        if min(self.max_rounds, self.patience, self.trees_per_step) < 1:
            raise ValueError(
                "max_rounds, patience and trees_per_step must be at least 1"
            )

    @property
    def depth(self) -> int:
        """Maximum tree depth, derived from ``leaves``."""
        return self.leaves.bit_length() - 1


@dataclass(frozen=True)
class ModelSettings:
    """Boosting settings for the two hurdle model stages and the single-stage baseline."""

    sale: BoostingSettings = BoostingSettings()
    units: BoostingSettings = BoostingSettings(max_rounds=8000)
    baseline: BoostingSettings = BoostingSettings(rate=0.05, leaves=64, max_rounds=4000)

    def override(self, **changes: float) -> ModelSettings:
        """Return a copy with ``changes`` applied to all three models."""
        return ModelSettings(
            *(
                replace(model, **changes)
                for model in (self.sale, self.units, self.baseline)
            )
        )


QUICK_MODELS = ModelSettings().override(
    rate=0.2, leaves=16, max_rounds=20, patience=5, trees_per_step=5
)
"""Preset that trains in seconds, using a few shallow trees and a high learning rate."""


@dataclass(frozen=True)
class StockSettings:
    """Target service level and per-unit holding and stockout costs. ``z`` overrides the service level."""

    service_level: float = 0.95
    holding_cost: float = 1.0
    stockout_cost: float = 4.0
    z: float | None = None

    @property
    def safety_factor(self) -> float:
        """Safety stock in standard deviations of forecast error; unsupported service levels fall back to 0.95."""
        if self.z is not None:
            return self.z
        return SAFETY_FACTORS.get(self.service_level, SAFETY_FACTORS[0.95])
