"""Reporting jobs. Each writes a directory of small Parquet tables, one per chart or summary."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAILY_PRICE,
    FORECAST,
    LABEL,
    PAIR_MONTH,
    REQUEST_COLUMNS,
    SALE_DATE,
    SALES_NUMBERS,
)
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.demand import lag_name
from shelfcast.functions.forecasts import naive_forecast
from shelfcast.models.baseline import BASELINE, baseline_predict
from shelfcast.models.bundle import Bundle
from shelfcast.models.hurdle import hurdle_predict
from shelfcast.operators import evaluation, profiling, stock
from shelfcast.operators.histograms import winsorized_histogram
from shelfcast.operators.monthly import last_block
from shelfcast.plans.forecasting import train_baseline
from shelfcast.settings import ModelSettings, StockSettings
from shelfcast.sources.csv_files import REQUESTS_LAYOUT, SALES_LAYOUT, read_records
from shelfcast.sources.feature_tables import FeatureTables
from shelfcast.sources.storage import freeing_scratch, materialize, replace_table

Report = dict[str, DataFrame]
"""A report's saved tables, keyed by name."""


def _write_report(
    spark: SparkSession, report_dir: str, builders: dict[str, Callable[[], DataFrame]]
) -> Report:
    def write_table(name: str) -> DataFrame:
        return replace_table(builders[name](), f"{report_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, (partial(write_table, name) for name in builders)),
        )
    )


@freeing_scratch()
def profile_sales(
    spark: SparkSession, sales_csv: str, requests_csv: str, report_dir: str
) -> Report:
    """Profile the raw sales and request files without filtering. The ``headline`` table summarizes the report."""
    sales_records, request_records = run_concurrently(
        spark,
        [
            partial(read_records, spark, sales_csv, SALES_LAYOUT, as_written=True),
            partial(read_records, spark, requests_csv, REQUESTS_LAYOUT),
        ],
    )
    sales = sales_records.select(SALE_DATE, *SALES_NUMBERS)
    requests = request_records.select(REQUEST_COLUMNS)
    counts = materialize(profiling.value_counts(sales), "value-counts")
    n_records = F.col("n_records")
    totals = materialize(profiling.pair_month_totals(sales), "pair-months")
    monthly = profiling.monthly_sales_raw(totals)
    pair_stats = materialize(profiling.summarize_selling_months(monthly), "pairs")
    builders = {
        "sales_preview": lambda: profiling.preview(sales, [*SALES_NUMBERS, SALE_DATE]),
        "requests_preview": lambda: profiling.preview(requests, REQUEST_COLUMNS),
        "monthly_preview": lambda: profiling.preview(monthly, PAIR_MONTH),
        "null_profile": lambda: profiling.null_profiles(
            {"sales": sales, "requests": requests}
        ),
        "numeric_ranges": lambda: profiling.numeric_ranges(
            sales_records.select("as_written.*"), SALES_NUMBERS
        ),
        "date_coverage": lambda: profiling.date_coverage(
            counts.filter("is_date"), n_records
        ),
        "shares": lambda: profiling.return_and_zero_shares(totals),
        "pair_coverage": lambda: profiling.pair_coverage(pair_stats, requests),
        "price_histogram": lambda: profiling.price_histogram(counts, n_records),
        "winsorized_price_histogram": lambda: winsorized_histogram(
            sales, DAILY_PRICE, level=0.99
        ),
        "daily_units_histogram": lambda: profiling.daily_units_histogram(
            counts, n_records
        ),
        "demand_histograms": lambda: profiling.demand_histograms(monthly, pair_stats),
        "monthly_activity": lambda: profiling.monthly_activity(totals),
        "monthly_percentiles": lambda: profiling.monthly_percentiles(monthly),
        "seasonality": lambda: profiling.seasonality_matrix(monthly),
        "intermittency_percentiles": lambda: profiling.intermittency_percentiles(
            pair_stats
        ),
        "recency_snapshot": lambda: profiling.recency_snapshot(
            pair_stats, last_block(pair_stats)
        ),
        "observed_lag_pairs": lambda: profiling.observed_lag_pairs(monthly),
    }
    report = _write_report(spark, report_dir, builders)
    return report | _write_report(
        spark, report_dir, {"headline": partial(_extract_headline_metrics, report)}
    )


def _extract_headline_metrics(report: Report) -> DataFrame:
    """Extract summary metrics from the report's saved tables as ``(metric, value)`` rows."""

    def unpivot_metrics(df: DataFrame, **columns: str) -> DataFrame:
        wide_df = df.select(
            *(
                F.col(column).cast("double").alias(metric)
                for metric, column in columns.items()
            )
        )
        return wide_df.unpivot([], list(columns), "metric", "value")

    def get_row_count(table_name: str) -> DataFrame:
        return (
            report["null_profile"]
            .filter(F.col("table_name") == table_name)
            .agg(F.max("n_rows").alias("n_rows"))
        )

    metric_dfs = [
        unpivot_metrics(get_row_count("sales"), sales_rows="n_rows"),
        unpivot_metrics(get_row_count("requests"), request_rows="n_rows"),
        unpivot_metrics(
            report["date_coverage"],
            first_month="first_month",
            last_month="last_month",
            month_count="n_months",
        ),
        unpivot_metrics(
            report["winsorized_price_histogram"].agg(F.max("cap").alias("cap")),
            price_p99="cap",
        ),
        unpivot_metrics(
            report["shares"],
            return_share="return_share",
            pair_months="n_pair_months",
            zero_share="zero_share",
        ),
        unpivot_metrics(
            report["pair_coverage"],
            history_pairs="history_pairs",
            request_pairs="request_pairs",
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def score_validation(
    spark: SparkSession, feature_dir: str, model_dir: str
) -> DataFrame:
    """Score the stored validation table with the saved hurdle model, adding ``p``, ``mu`` and ``yhat``."""
    model = Bundle.load(spark, model_dir)
    return hurdle_predict(
        model,
        FeatureTables(spark, feature_dir).built_like(model.manifest).labelled("valid"),
    )


def _materialize_scores(scored_df: DataFrame, *score_columns: str) -> DataFrame:
    return materialize(
        scored_df.select(*PAIR_MONTH, LABEL, lag_name(1), *score_columns), "scores"
    )


def evaluate_model(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    report_dir: str,
    settings: ModelSettings = ModelSettings(),
) -> Report:
    """Train and save a baseline, then evaluate the saved hurdle model against it on the validation month."""
    fit_baseline = partial(
        train_baseline, spark, feature_dir, f"{report_dir}/baseline_model", settings
    )
    predictions_df = baseline_predict(
        *run_concurrently(
            spark,
            (fit_baseline, partial(score_validation, spark, feature_dir, model_dir)),
        )
    )
    scored_df = _materialize_scores(predictions_df, "p", "mu", FORECAST, BASELINE)
    model_columns = {"hurdle": FORECAST, "baseline": BASELINE}
    builders = {
        "accuracy": lambda: evaluation.forecast_accuracy(
            scored_df, model_columns | {"lag_1": naive_forecast()}
        ),
        "stage_metrics": lambda: evaluation.stage_metrics(scored_df),
        "score_summary": lambda: evaluation.score_summary(scored_df),
        "decile_calibration": lambda: evaluation.decile_calibration(
            scored_df, model_columns
        ),
        "tail": lambda: evaluation.tail_report(scored_df, model_columns),
        "residuals": lambda: evaluation.residuals(scored_df),
        "residual_histogram": lambda: evaluation.residual_histogram(scored_df),
    }
    return _write_report(spark, report_dir, builders)


def compare_stock_policies(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    report_dir: str,
    settings: StockSettings = StockSettings(),
) -> Report:
    """Simulate the validation month under two stock policies: the saved model's forecast and last month's units."""
    scored_df = _materialize_scores(
        score_validation(spark, feature_dir, model_dir), FORECAST
    )
    outcomes = stock.policy_outcomes(scored_df, settings)
    builders = {
        "policies": lambda: stock.policy_kpis(outcomes),
        "stock_distributions": lambda: stock.stock_distributions(outcomes),
        "stockout_cost_sensitivity": lambda: stock.stockout_cost_sensitivity(outcomes),
    }
    return _write_report(spark, report_dir, builders)
