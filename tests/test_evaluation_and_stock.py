"""Check evaluation and stock planning against hand-computed values, and the safety factor search against bisection."""

import numpy as np
import pytest

from shelfcast.operators import evaluation
from shelfcast.operators.safety_stock import safety_factor_search
from shelfcast.queries import stock as stock_queries
from shelfcast.queries.sql import VALIDATION_CTES
from shelfcast.rows import create_local_df
from shelfcast.settings import StockSettings
from tests.support.compare import run_sql
from tests.support.frames import column, collect_sorted_tuples

ROWS = [(0.0, 1.0, 5.0), (2.0, 2.0, 0.0), (10.0, 4.0, 5.0), (20.0, 19.0, 20.0)]
MODEL = {"model": "yhat"}


def make_scored_df(spark, rows):
    keyed_rows = [(1, item, *row) for item, row in enumerate(rows)]
    return create_local_df(
        spark,
        keyed_rows,
        "shop_id bigint, item_id bigint, y double, yhat double, cnt_lag_1 double",
    )


def test_accuracy(spark):
    (row,) = collect_sorted_tuples(
        evaluation.forecast_accuracy(make_scored_df(spark, ROWS), MODEL)
    )
    assert row == pytest.approx(("model", 4, 3.082207, 1.5, 2.692582))


def test_tail_report_includes_overlapping_and_empty_groups(spark):
    def collect_tail_report(rows):
        return collect_sorted_tuples(
            evaluation.tail_report(make_scored_df(spark, rows), MODEL).select(
                "thr", "n", "mean_y", "mean_yhat"
            )
        )

    assert collect_tail_report(ROWS) == [
        (0, 4, 8, 6.5),
        (5, 2, 15, 11.5),
        (10, 2, 15, 11.5),
        (15, 1, 20, 19),
    ]
    assert collect_tail_report([*ROWS[:3], (20.0, None, 0.0)])[-1] == (
        15,
        0,
        None,
        None,
    )


@pytest.mark.parametrize(
    "forecasts, sizes",
    [
        ([0] * 6 + [1, 2, 3, 4, 5], [7, 1, 1, 1, 1]),
        ([3] * 5, [5]),
        (range(91), [10] + [9] * 9),
    ],
)
def test_deciles_never_split_ties(spark, forecasts, sizes):
    rows = [(1.0, float(forecast), 0.0) for forecast in forecasts]
    assert (
        column(
            evaluation.decile_calibration(make_scored_df(spark, rows), MODEL),
            "n",
            "decile",
        )
        == sizes
    )


def test_safety_factors():
    assert StockSettings(service_level=0.99).safety_factor == 2.3263
    assert StockSettings(service_level=0.8).safety_factor == 1.6449
    assert StockSettings(z=0.0).safety_factor == 0


def assert_agrees_with_bisection(result, rows):
    y, yhat, on_hand = np.array(rows).T

    def available_stock(z):
        return np.maximum(on_hand, np.clip(yhat + z * np.std(y - yhat), 0, 20))

    def fill_rate(z):
        return np.minimum(available_stock(z), y).sum() / y.sum()

    assert column(result, "goal_pct") == [90, 95, 97, 99]
    for actual in result.collect():
        low, high = 0.0, 1e4
        for _ in range(80):
            mid = (low + high) / 2
            low, high = (
                (low, mid) if fill_rate(mid) >= actual.goal_pct / 100 else (mid, high)
            )
        expected = (
            high,
            fill_rate(high),
            np.maximum(available_stock(high) - y, 0).sum(),
        )
        assert (actual.z, actual.fill_rate, actual.ending_inventory) == pytest.approx(
            expected, rel=1e-8, abs=1e-8
        )


@pytest.mark.parametrize(
    "rows",
    [ROWS, [(9, 1, 0), (11, 0, 9)], [(5, 5.5, 0), (0, 3, 1)], [(20, 0, 0), (0, 0, 0)]],
    ids=[
        "mixed",
        "goal met where sales level off",
        "no safety stock needed",
        "worst forecast",
    ],
)
def test_safety_factor_search(spark, rows):
    assert_agrees_with_bisection(
        safety_factor_search(make_scored_df(spark, rows)), rows
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_safety_factor_query(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(
        f"WITH {VALIDATION_CTES} SELECT y, yhat, on_hand FROM scored WHERE yhat IS NOT NULL",
        data_dir,
    )
    assert_agrees_with_bisection(
        stock_queries.safety_factor_search(spark, data_dir), rows.to_pandas()
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0.0, 1.0, 0.0)], [(5.0, 1.0, 0.0)]],
    ids=["empty", "no demand", "no spread"],
)
def test_safety_factor_is_null_when_targets_are_unreachable(spark, rows):
    assert collect_sorted_tuples(safety_factor_search(make_scored_df(spark, rows))) == [
        (goal, None, None, None) for goal in (90, 95, 97, 99)
    ]


def test_zero_error_variance_yields_factor_only_for_targets_already_met(spark):
    assert column(
        safety_factor_search(make_scored_df(spark, [(20.0, 19.0, 0.0)])), "z"
    ) == [0, 0, None, None]
