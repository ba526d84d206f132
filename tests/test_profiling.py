"""Check every profiling table against hand-computed results for six sales records."""

import pytest

from shelfcast.operators import profiling
from shelfcast.operators.evaluation import score_summary
from shelfcast.rows import create_local_df
from shelfcast.sources.tables import SALES_SCHEMA
from tests.support.frames import make_requests_df, make_scores_df, collect_sorted_tuples

SALES_ROWS = [
    ("05.01.2021", 0, 1, 10, 4.0, 3.0),
    ("6.1.2021", 0, 1, 10, 8.0, 22.0),
    ("31.02.2021", 2, 1, 10, None, 2.0),
    ("01.03.2021", 2, 1, 11, -1.0, -1.0),
    ("09.01.2022", 12, 1, 11, 5.0, None),
    (None, 12, None, 11, 5.0, 1.0),
]


@pytest.fixture
def sales(spark):
    return create_local_df(spark, SALES_ROWS, SALES_SCHEMA)


def test_daily_sales_profiles(spark, sales):
    assert collect_sorted_tuples(
        profiling.null_profile(sales.select("item_id", "shop_id"))
    ) == [
        ("item_id", "bigint", 6, 2, 6, 0.0),
        ("shop_id", "bigint", 6, 2, 5, pytest.approx(100 / 6)),
    ]
    assert collect_sorted_tuples(profiling.numeric_ranges(sales, ["item_price"])) == [
        ("item_price", -1.0, 8.0, 1)
    ]
    assert list(map(str, profiling.date_coverage(sales).first())) == [
        "2021-01-05",
        "2022-01-09",
        "2",
        "0",
        "12",
        "3",
    ]
    assert collect_sorted_tuples(profiling.return_and_zero_shares(sales)) == [
        (5, 0.2, 4, 0.5)
    ]
    assert collect_sorted_tuples(profiling.monthly_activity(sales)) == [
        (0, 2, 1, 20.0),
        (2, 2, 2, 2.0),
        (12, 2, 1, 0.0),
    ]
    requests_df = make_requests_df(
        spark, [(0, 1, 10), (1, 1, 10), (2, 2, 10), (3, None, 11)]
    )
    assert collect_sorted_tuples(profiling.pair_coverage(sales, requests_df)) == [
        (2, 3, 1)
    ]
    assert collect_sorted_tuples(
        profiling.preview(sales.select("item_price"), ["item_price"], n=2)
    ) == [(1, -1.0), (2, 4.0)]


def test_monthly_sales_profiles(sales):
    monthly_df = profiling.monthly_sales_raw(sales)
    assert collect_sorted_tuples(monthly_df) == [
        (0, 1, 10, 25, 20, 6),
        (2, 1, 10, 2, 2, None),
        (2, 1, 11, -1, 0, -1),
        (12, 1, 11, 0, 0, 5),
    ]
    first_months = [
        row[:5]
        for row in collect_sorted_tuples(profiling.seasonality_matrix(monthly_df))
    ]
    assert first_months == [
        ("mean", 0, 20, 0, 1),
        ("mean", 1, 0, 0, 0),
        ("total", 0, 20, 0, 2),
        ("total", 1, 0, 0, 0),
    ]
    assert collect_sorted_tuples(profiling.months_with_sales(monthly_df)) == [
        (1, 10, 2),
        (1, 11, 0),
    ]
    assert tuple(
        profiling.intermittency_percentiles(monthly_df).first()
    ) == pytest.approx((2, 1, 1.5, 1.8, 1.9, 1.98))
    assert collect_sorted_tuples(profiling.recency_snapshot(monthly_df, 12)) == [
        (1, 10, 2, 10),
        (1, 11, None, 13),
    ]
    assert collect_sorted_tuples(profiling.monthly_percentiles(monthly_df))[
        1
    ] == pytest.approx((2, 2, 0.5, 1.7, 1.97))
    assert collect_sorted_tuples(profiling.observed_lag_pairs(monthly_df)) == [
        (2, 1, 10, 2.0, 5.0),
        (12, 1, 11, 0.0, 0.0),
    ]


def test_score_summary(spark):
    scores_df = make_scores_df(
        spark,
        [
            (3, 1, 10, 0.25, 4.0, None),
            (3, 1, 11, 0.75, None, None),
            (3, 1, 12, None, -2.0, None),
        ],
    )
    assert collect_sorted_tuples(score_summary(scores_df)) == [
        (3, 3, 0.25, 0.5, 0.75, -2.0, 1.0, 4.0)
    ]
