"""Check the error bounds of sketch-based queries against exact values from DuckDB."""

import math

import numpy as np
import pytest

from shelfcast.queries import evaluation, features, profiling
from shelfcast.queries.sql import (
    OBSERVED_CTES,
    VALIDATION_CTES,
    histogram_sql,
    panel_ctes_sql,
)
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "single_month_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_in_rank(estimate, values, quantile, rank_error):
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_price_cap(spark, filled_dir):
    prices = run_sql(
        f"WITH {panel_ctes_sql()} SELECT price_mean FROM panel WHERE price_mean >= 0",
        filled_dir,
    )[0]
    (row,) = features.approx_price_cap(spark, filled_dir).collect()
    assert row.n_prices == len(prices)
    assert_close_in_rank(row.price_cap, prices.to_numpy(), 0.999, 0.0002)


def test_winsorized_histogram_is_exact_given_its_cap(spark, filled_dir):
    price_ctes = f"WITH {OBSERVED_CTES}, prices AS (SELECT item_price FROM sales WHERE item_price IS NOT NULL)"
    result = profiling.approx_winsorized_price_histogram(spark, filled_dir)
    ((cap,),) = result.select("cap").distinct().collect()
    assert_close_in_rank(
        cap, run_sql(f"{price_ctes} FROM prices", filled_dir)[0].to_numpy(), 0.99, 0.001
    )
    capped_sql = (
        f"SELECT least(item_price, '{cap!r}'::DOUBLE) AS v, 100 AS bins FROM prices"
    )
    assert_same_rows(
        result.drop("cap"),
        run_sql(f"{price_ctes} {histogram_sql(capped_sql)}", filled_dir),
    )


def test_monthly_percentiles(spark, filled_dir):
    months = run_sql(
        f"WITH {OBSERVED_CTES} SELECT date_block_num, list(net) FROM observed GROUP BY 1",
        filled_dir,
    )
    units_by_month = dict(zip(months[0].to_pylist(), months[1].to_pylist()))
    rows = profiling.approx_monthly_percentiles(spark, filled_dir).collect()
    assert {row.date_block_num: row.n_pairs for row in rows} == {
        month: len(units) for month, units in units_by_month.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_close_in_rank(
                estimate, units_by_month[row.date_block_num], quantile, 0.001
            )


def test_pair_coverage(spark, filled_dir):
    exact = run_sql(
        f"""
        WITH {OBSERVED_CTES},
        flagged AS (
            SELECT *, date_block_num = min(date_block_num) OVER (PARTITION BY shop_id, item_id) AS is_new FROM observed)
        SELECT date_block_num, count(*) AS active_pairs, count(DISTINCT item_id) AS active_items,
            (sum(count(*) FILTER (is_new)) OVER (ORDER BY date_block_num))::BIGINT AS pairs_to_date
        FROM flagged GROUP BY 1 ORDER BY 1""",
        filled_dir,
    ).to_pandas()
    estimated = (
        profiling.approx_pair_coverage(spark, filled_dir)
        .orderBy("date_block_num")
        .toPandas()
    )
    assert estimated["date_block_num"].equals(exact["date_block_num"])
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_decile_calibration_is_exact_given_its_bins(spark, filled_dir):
    scored = run_sql(
        f"WITH {VALIDATION_CTES} SELECT y, yhat FROM scored WHERE yhat >= 0", filled_dir
    ).to_pandas()
    bins = (
        evaluation.approx_decile_calibration(spark, filled_dir)
        .orderBy("decile")
        .collect()
    )
    assert [row.decile for row in bins] == list(range(len(bins)))
    assert sum(row.n for row in bins) == len(scored)
    for row in bins:
        bin_df = scored[scored.yhat.between(row.yhat_min, row.yhat_max)]
        assert (row.n, row.y_mean, row.yhat_mean) == pytest.approx(
            (len(bin_df), bin_df.y.mean(), bin_df.yhat.mean())
        )
    for quantile in np.arange(1, 10) / 10:
        lower_bound = np.sort(scored.yhat)[
            max(math.floor((quantile - 0.002) * len(scored)), 1) - 1
        ]
        assert_close_in_rank(
            min(row.yhat_max for row in bins if row.yhat_max >= lower_bound),
            scored.yhat,
            quantile,
            0.002,
        )


def test_empty_tables(spark, empty_dir):
    assert [
        tuple(row) for row in features.approx_price_cap(spark, empty_dir).collect()
    ] == [(0, 0.0)]
    for query in (
        profiling.approx_winsorized_price_histogram,
        profiling.approx_monthly_percentiles,
        profiling.approx_pair_coverage,
        evaluation.approx_decile_calibration,
    ):
        assert query(spark, empty_dir).collect() == []
