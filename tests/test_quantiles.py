"""Check exact quantiles and histograms against NumPy."""

import math
import sys
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import quantiles as module
from shelfcast.operators.quantiles import quantiles, quantiles_by
from shelfcast.rows import create_local_df
from tests.support.frames import column, make_values_df

QUANTILE_LEVELS = [0, 0.001, 0.25, 0.5, 0.9, 0.999, 1]
RNG = np.random.default_rng(3)
SAMPLES_BY_DISTRIBUTION = {
    "spread": RNG.normal(0, 100, 20_000),
    "heavy tail": RNG.lognormal(0, 40, 20_000),
    "a third tied": np.r_[np.full(10_000, 49.9), RNG.uniform(49, 51, 20_000)],
    "one bucket": 1000 + RNG.uniform(0, 1e-6, 20_000),
    "adjacent doubles": np.r_[
        1 + RNG.integers(0, 50, 5_000) * sys.float_info.epsilon, 1.005
    ],
    "subnormal": RNG.integers(-5_000, 5_000, 5_000) * 5e-324,
    "single": np.array([-2.5]),
}


@pytest.mark.parametrize("name", SAMPLES_BY_DISTRIBUTION)
def test_quantiles_match_numpy_within_five_scans(spark, name, monkeypatch):
    scans, original_measure = [], module._measure
    monkeypatch.setattr(
        module, "_measure", lambda *args: scans.append(1) or original_measure(*args)
    )

    result = quantiles(
        make_values_df(spark, SAMPLES_BY_DISTRIBUTION[name]).repartition(5),
        "v",
        QUANTILE_LEVELS,
    )

    assert result.count == len(SAMPLES_BY_DISTRIBUTION[name])
    np.testing.assert_allclose(
        result.values,
        np.quantile(SAMPLES_BY_DISTRIBUTION[name], QUANTILE_LEVELS),
        rtol=1e-9,
        atol=1e-323,
    )
    assert len(scans) <= 5


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=2, max_size=30
    )
)
def test_quantiles_at_every_rank_equal_sorted_values(spark, values):
    levels = [Fraction(rank, len(values) - 1) for rank in range(len(values))]
    assert list(quantiles(make_values_df(spark, values), "v", levels).values) == sorted(
        values
    )


def test_integer_ranks_are_unaffected_by_floating_point_error(spark):
    assert 0.7 * 90 != 63
    assert quantiles(
        make_values_df(spark, map(float, range(91))), "v", [0.7]
    ).values == (63.0,)


def test_quantiles_are_computed_per_group_ignoring_null_and_non_finite_values(spark):
    groups = {"a": RNG.uniform(1, 2, 3_000), "b": RNG.uniform(1, 2, 700)}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    result = quantiles_by(
        create_local_df(spark, [*rows, ("c", None)], "g string, v double"),
        "v",
        QUANTILE_LEVELS,
        by="g",
    )
    assert result.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            result[name].values, np.quantile(values, QUANTILE_LEVELS), rtol=1e-12
        )


def test_quantiles_returns_none_for_all_null_column(spark):
    assert quantiles(make_values_df(spark, [None]), "v", [0.5]) is None


@pytest.mark.parametrize(
    "value, n_passes", [("id % 3", 1), ("1000 + id / 1e9 + if(id = 0, 1e-2, 0)", 2)]
)
def test_costly_input_is_evaluated_once_with_ties_and_twice_otherwise(
    spark, value, n_passes
):
    n_evaluations = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda x: n_evaluations.add(1) or x, "bigint"
    ).asNondeterministic()
    df = spark.range(1000).select(counting_udf("id").alias("id"))

    result = quantiles_by(df, F.expr(value), [0.5], by=F.lit(0), costly=True)

    assert n_evaluations.value == 1000 * n_passes
    assert result == quantiles_by(spark.range(1000), F.expr(value), [0.5], by=F.lit(0))
