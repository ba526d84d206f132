"""Evaluate forecasts against actual demand.

A *scored* table has one row per shop-item pair with the actual ``y`` and one or more forecast columns. All metrics
are model-agnostic. Arguments of type ``Forecasts`` map a model name to its forecast column or expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    BLOCK,
    DAILY_UNITS,
    FORECAST,
    LABEL,
    PAIR,
    PAIR_MONTH,
    SHOP,
    UNITS,
)
from shelfcast.functions.demand import lag_name, recency, trailing_stats
from shelfcast.functions.forecasts import log_loss, residual, rmse, has_sale
from shelfcast.functions.numeric import as_column, clip_units, flag, null_to_zero
from shelfcast.operators.histograms import histogram
from shelfcast.operators.history import with_history_at_block, with_history
from shelfcast.operators.monthly import (
    block_literal,
    collect_distinct_blocks,
    last_block,
    monthly_sales,
)
from shelfcast.operators.panel import DemandInputs, build_dense_panel
from shelfcast.operators.quantiles import quantiles_by, approx_quantiles
from shelfcast.rows import explode_rows, aggregate_to_rows, collect_aggregates

Forecasts = Mapping[str, Column | str]

TAIL_THRESHOLDS = (0, 5, 10, 15)
RMSE_GOAL = 5.0


def with_actuals(pairs: DataFrame, sales: DataFrame, block: int | None) -> DataFrame:
    """Add the units in ``block`` (``y``) and the previous month to distinct pairs. Reads only two months of sales."""
    target_month = block_literal(block)
    months = {LABEL: target_month, lag_name(1): target_month - 1}
    units = (
        sales.filter(F.col(BLOCK).between(target_month - 1, target_month))
        .groupBy(PAIR)
        .agg(
            *(
                F.sum(F.when(F.col(BLOCK) == month, F.col(DAILY_UNITS))).alias(name)
                for name, month in months.items()
            )
        )
    )
    return pairs.join(units, PAIR, "left").withColumns(
        {name: clip_units(null_to_zero(name)) for name in months}
    )


def validation_scores(scores: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the scores for the latest month of the cleaned sales, joined with that month's actuals."""
    block = last_block(sales)
    return with_actuals(
        scores.filter(F.col(BLOCK) == block_literal(block)), sales, block
    )


def forecast_accuracy(scored: DataFrame, forecasts: Forecasts) -> DataFrame:
    """Compute each model's RMSE, bias (positive for under-forecasts) and population standard deviation of errors."""
    errors = {model: residual(forecast) for model, forecast in forecasts.items()}
    return aggregate_to_rows(
        scored,
        (
            {
                "model": model,
                "n": F.count(error),
                "rmse": rmse(error),
                "bias": F.avg(error),
                "sigma": F.stddev_pop(error),
            }
            for model, error in errors.items()
        ),
    )


def stage_metrics(scored: DataFrame) -> DataFrame:
    """Compute log loss of sale probability ``p`` on all rows and RMSE of units estimate ``mu`` on rows with a sale."""
    units_error = F.when(has_sale(), residual("mu"))
    return scored.agg(
        F.count("p").alias("n_sale"),
        log_loss("p").alias("log_loss"),
        F.count(units_error).alias("n_units"),
        rmse(units_error).alias("units_rmse"),
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Compute the row count and the min, mean and max of both stage scores for each month."""
    agg_funcs = {"min": F.min, "mean": F.avg, "max": F.max}
    return scores.groupBy(BLOCK).agg(
        F.count("*").alias("n"),
        *(
            agg_func(score).alias(f"{score}_{name}")
            for score in ("p", "mu")
            for name, agg_func in agg_funcs.items()
        ),
    )


def _forecast_bin_index(edges: Sequence[float]) -> Column:
    return sum((flag(F.col(FORECAST) > edge) for edge in sorted(set(edges))), F.lit(0))


def _bin_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.avg(LABEL).alias("y_mean"),
        F.avg(FORECAST).alias("yhat_mean"),
    ]


def decile_calibration(
    scored: DataFrame, forecasts: Forecasts, bins: int = 10
) -> DataFrame:
    """Compute the mean actual and mean forecast per model and forecast decile. Scans ``scored`` several times.

    Bins are right-closed and the lowest includes the minimum. Duplicate edges are merged, so ties are never split and
    there may be fewer than ``bins`` bins.
    """
    stacked = scored.select(
        LABEL,
        explode_rows(
            {"model": model, FORECAST: as_column(forecast)}
            for model, forecast in forecasts.items()
        ),
    ).dropna()
    model_edges = quantiles_by(
        stacked, FORECAST, [Fraction(k, bins) for k in range(bins + 1)], by="model"
    )
    bin_indices = (
        F.when(F.col("model") == model, _forecast_bin_index(edges.values))
        for model, edges in model_edges.items()
    )
    decile = F.greatest(F.coalesce(*bin_indices, F.lit(0)) - 1, F.lit(0))
    return stacked.groupBy("model", decile.alias("decile")).agg(*_bin_aggregates())


def estimated_decile_calibration(
    scored: DataFrame, bins: int = 10, rank_error: float = 0.002
) -> DataFrame:
    """Compute the calibration of ``yhat`` using bin edges from a single-pass quantile sketch.

    Each bin reports its exact forecast range. Every edge is an observed forecast and the inclusive upper bound of its
    bin, so bin indices are contiguous.
    """
    non_null_df = scored.select(LABEL, FORECAST).dropna()
    (edges,) = collect_aggregates(
        non_null_df,
        approx_quantiles(FORECAST, [k / bins for k in range(1, bins)], rank_error),
    )
    return non_null_df.groupBy(_forecast_bin_index(edges or []).alias("decile")).agg(
        F.min(FORECAST).alias("yhat_min"),
        F.max(FORECAST).alias("yhat_max"),
        *_bin_aggregates(),
    )


def tail_report(
    scored: DataFrame, forecasts: Forecasts, thresholds: Sequence[int] = TAIL_THRESHOLDS
) -> DataFrame:
    """Compute count, means, bias and RMSE per model and threshold, over rows with actuals at or above the threshold.

    Groups overlap, and an empty group still produces a row.
    """

    def build_tail_metrics(model: str, forecast: Column, threshold: int) -> dict:
        in_tail = (F.col(LABEL) >= threshold) & forecast.isNotNull()
        mean_y = F.avg(F.when(in_tail, F.col(LABEL)))
        mean_yhat = F.avg(F.when(in_tail, forecast))
        return {
            "model": model,
            "thr": threshold,
            "n": F.count_if(in_tail),
            "mean_y": mean_y,
            "mean_yhat": mean_yhat,
            "bias": mean_y - mean_yhat,
            "rmse": rmse(F.when(in_tail, residual(forecast))),
        }

    return aggregate_to_rows(
        scored,
        (
            build_tail_metrics(model, as_column(forecast), thr)
            for model, forecast in forecasts.items()
            for thr in thresholds
        ),
    )


def residuals(scored: DataFrame) -> DataFrame:
    """Return the actual, forecast and residual for each pair."""
    return scored.select(*PAIR, LABEL, FORECAST, residual().alias("residual"))


def residual_histogram(scored: DataFrame) -> DataFrame:
    """Compute a histogram of the ``yhat`` residuals. Scans ``scored`` twice."""
    return histogram(scored, residual(), bins=80)


def shop_month_errors(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Aggregate forecast pairs by month and shop into actual and forecast totals, under-forecast count and RMSE."""
    scored = forecasts.join(
        monthly.select(*PAIR_MONTH, UNITS), PAIR_MONTH, "left"
    ).withColumn(LABEL, null_to_zero(UNITS))
    return scored.groupBy(BLOCK, SHOP).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("actual_units"),
        F.sum(FORECAST).alias("forecast_units"),
        F.count_if(F.col(LABEL) > F.col(FORECAST)).alias("n_exceeded"),
        rmse(residual()).alias("rmse"),
    )


def shop_month_accuracy(
    forecasts: DataFrame, sales: DataFrame, rmse_goal: float = RMSE_GOAL
) -> DataFrame:
    """Compute each shop's error for every forecast month with actuals, and flag whether it meets the RMSE goal."""
    latest = last_block(sales)
    has_actuals = F.col(BLOCK).isin(
        [
            block
            for block in collect_distinct_blocks(forecasts)
            if latest is not None and block <= latest
        ]
    )
    errors = shop_month_errors(
        forecasts.filter(has_actuals), monthly_sales(sales.filter(has_actuals))
    )
    return errors.drop("n_exceeded").withColumn("meets_goal", F.col("rmse") < rmse_goal)


def accuracy_by_recency(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the latest month's forecast error, grouped by months since the pair's previous sale."""
    block = last_block(sales)
    latest_forecasts = forecasts.filter(F.col(BLOCK) == block_literal(block))
    scored = with_history_at_block(
        latest_forecasts, monthly_sales(sales), block
    ).withColumnRenamed(UNITS, LABEL)
    return scored.groupBy(recency().alias("recency")).agg(
        F.count("*").alias("n"),
        F.avg(LABEL).alias("mean_y"),
        F.avg(FORECAST).alias("mean_yhat"),
        rmse(residual()).alias("rmse"),
    )


def simple_forecast_backtest(demand: DemandInputs) -> DataFrame:
    """Compute monthly errors for the naive, seasonal naive, and 3- and 6-month moving average baselines."""
    baselines = {
        "lag_1": F.col(lag_name(1)),
        "lag_12": F.col(lag_name(12)),
        "mean_3": trailing_stats(3)["mean_3"],
        "mean_6": trailing_stats(6)["mean_6"],
    }
    in_backtest = F.col(BLOCK).between(1, block_literal(demand.last_block))
    panel = (
        with_history(build_dense_panel(demand))
        .filter(in_backtest)
        .withColumnRenamed(UNITS, LABEL)
    )
    return aggregate_to_rows(
        panel,
        (
            {
                "method": name,
                "n": F.count("*"),
                "rmse": rmse(residual(forecast)),
                "bias": F.avg(residual(forecast)),
            }
            for name, forecast in baselines.items()
        ),
        by=[BLOCK],
    )
