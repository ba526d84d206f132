"""Check demand patterns against hand-computed values, and closed-form smoothing forecasts against their recurrences."""

import random

import pytest

from shelfcast.operators.intermittent import (
    SMOOTHING_METHODS,
    classify_demand_patterns,
    smoothing_forecasts,
)
from shelfcast.queries import evaluation
from shelfcast.queries.sql import panel_ctes_sql
from shelfcast.rows import create_local_df
from tests.support.compare import run_sql
from tests.support.frames import collect_sorted_tuples


def monthly(spark, all_series):
    rows = [
        (block, 1, item, float(y))
        for item, series in enumerate(all_series)
        for block, y in enumerate(series)
    ]
    return create_local_df(
        spark,
        rows,
        "date_block_num int, shop_id bigint, item_id bigint, item_cnt_month double",
    )


def reference_smoothing_forecasts(series, alpha=0.3):
    level = demand_prob = demand_size = 0.0
    interval, last_sale_block = 1.0, None
    for block, units in enumerate(series):
        level += alpha * (units - level)
        demand_prob += alpha * ((units > 0) - demand_prob)
        if units > 0:
            if last_sale_block is None:
                demand_size = units
            else:
                demand_size += alpha * (units - demand_size)
                interval += alpha * (block - last_sale_block - interval)
            last_sale_block = block
    return (
        level,
        demand_size / interval,
        demand_size / interval * (1 - alpha / 2),
        demand_size * demand_prob,
    )


def test_demand_patterns(spark):
    all_series = [[0, 2, 2, 2], [1, 9, 1, 9], [3, 0, 3, 0], [3, 0, 0, 17], [0, 0, 0, 0]]
    assert collect_sorted_tuples(
        classify_demand_patterns(monthly(spark, all_series), 3).drop("shop_id")
    ) == [
        (0, 3, 1.0, 0.0, "smooth"),
        (1, 4, 1.0, 0.64, "erratic"),
        (2, 2, 2.0, 0.0, "intermittent"),
        (3, 2, 2.0, 0.49, "lumpy"),
    ]


@pytest.mark.parametrize("alpha", [0.1, 0.3, 1.0])
def test_smoothing_matches_recurrence_and_excludes_forecast_month(spark, alpha):
    rng = random.Random(2)
    all_series = [
        [0] * 13,
        [0] * 12 + [5],
        *(rng.choices([0, 0, 0.25, 1, 20], k=13) for _ in range(9)),
    ]
    monthly_df = monthly(spark, all_series)
    actual = collect_sorted_tuples(
        smoothing_forecasts(
            monthly_df.select("shop_id", "item_id").distinct(), monthly_df, 12, alpha
        )
    )
    assert [row[2:] for row in actual] == [
        pytest.approx(reference_smoothing_forecasts(series[:12], alpha))
        for series in all_series
    ]


def test_smoothing_accuracy_query(spark, data_dir):
    sql = f"""
    WITH {panel_ctes_sql()}
    SELECT list(y ORDER BY date_block_num) FROM panel WHERE split <> 'test' GROUP BY shop_id, item_id"""
    all_series = run_sql(sql, data_dir)[0].to_pylist()
    rows = evaluation.smoothing_forecast_accuracy(spark, data_dir).collect()
    assert [(row.model, row.n) for row in rows] == [
        (method, len(all_series)) for method in SMOOTHING_METHODS
    ]
    for i, row in enumerate(rows):
        squared_errors = [
            (series[-1] - reference_smoothing_forecasts(series[:-1])[i]) ** 2
            for series in all_series
        ]
        assert row.rmse == (
            pytest.approx((sum(squared_errors) / len(squared_errors)) ** 0.5)
            if squared_errors
            else None
        )
