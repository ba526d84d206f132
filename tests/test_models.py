"""Tests for encoding, early stopping and model persistence on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from shelfcast.operators.evaluation import stage_metrics
from shelfcast.operators.panel import DemandInputs
from shelfcast.settings import BoostingSettings, ModelSettings
from tests.support.frames import column

SCHEMA = "date_block_num int, month int, shop_id bigint, item_id bigint, y double"


def test_hyperparameter_defaults_and_validation():
    defaults = ModelSettings()
    hyperparams = [
        (s.rate, s.leaves, s.max_rounds, s.patience, s.seed)
        for s in vars(defaults).values()
    ]
    assert hyperparams == [
        (0.03, 256, 6000, 200, 42),
        (0.03, 256, 8000, 200, 42),
        (0.05, 64, 4000, 200, 42),
    ]
    with pytest.raises(ValueError):
        BoostingSettings(patience=0)
    with pytest.raises(ValueError, match="power of two"):
        BoostingSettings(leaves=255)
