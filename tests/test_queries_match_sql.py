"""Queries return what their SQL states, on ordinary, awkward, minimal, lopsided and empty tables."""

import re
from functools import partial

import pytest

from shelfcast.concurrency import run_concurrently
from shelfcast.queries import evaluation, features, forecasts, profiling, sales, stock
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import physical_plan

SQL_BY_QUERY = {
    sales.sales_csv_load_audit: sales.SALES_CSV_LOAD_AUDIT_SQL,
    sales.clean_daily_sales: sales.CLEAN_DAILY_SALES_SQL,
    sales.monthly_sales: sales.MONTHLY_SALES_SQL,
    sales.global_month_stats: sales.GLOBAL_MONTH_STATS_SQL,
    sales.item_month_stats: sales.ITEM_MONTH_STATS_SQL,
    sales.shop_month_stats: sales.SHOP_MONTH_STATS_SQL,
    sales.demand_patterns: sales.DEMAND_PATTERNS_SQL,
    sales.monthly_sales_upsert: sales.MONTHLY_TOTALS_SQL,
    sales.late_sales_feature_refresh: sales.CHANGED_HISTORY_ROWS_SQL,
    features.dense_panel: features.DENSE_PANEL_SQL,
    features.hurdle_label_balance: features.LABEL_BALANCE_SQL,
    features.price_cap: features.PRICE_CAP_SQL,
    features.prior_month_features: features.PRIOR_MONTH_FEATURES_SQL,
    features.price_features: features.PRICE_FEATURES_SQL,
    features.lag_trend_features: features.LAG_TREND_FEATURES_SQL,
    features.trailing_window_features: features.TRAILING_WINDOW_FEATURES_SQL,
    features.intermittency_features: features.INTERMITTENCY_FEATURES_SQL,
    features.sales_history_features: features.SALES_HISTORY_FEATURES_SQL,
    features.feature_matrix: features.FEATURE_MATRIX_SQL,
    features.forecast_month_features: features.FORECAST_MONTH_FEATURES_SQL,
    features.feature_manifest: features.FEATURE_MANIFEST_SQL,
    profiling.column_null_profile: profiling.NULL_PROFILE_SQL,
    profiling.numeric_ranges: profiling.NUMERIC_RANGES_SQL,
    profiling.sales_preview: profiling.SALES_PREVIEW_SQL,
    profiling.date_coverage: profiling.DATE_COVERAGE_SQL,
    profiling.price_histogram: profiling.PRICE_HISTOGRAM_SQL,
    profiling.winsorized_price_histogram: profiling.WINSORIZED_PRICE_HISTOGRAM_SQL,
    profiling.daily_units_histogram: profiling.DAILY_UNITS_HISTOGRAM_SQL,
    profiling.return_and_zero_shares: profiling.RETURN_AND_ZERO_SHARES_SQL,
    profiling.pair_coverage: profiling.PAIR_COVERAGE_SQL,
    profiling.monthly_sales_raw: profiling.MONTHLY_SALES_RAW_SQL,
    profiling.monthly_activity: profiling.MONTHLY_ACTIVITY_SQL,
    profiling.seasonality_matrix: profiling.SEASONALITY_MATRIX_SQL,
    profiling.months_with_sales: profiling.MONTHS_WITH_SALES_SQL,
    profiling.intermittency_percentiles: profiling.INTERMITTENCY_PERCENTILES_SQL,
    profiling.recency_snapshot: profiling.RECENCY_SNAPSHOT_SQL,
    profiling.monthly_percentiles: profiling.MONTHLY_PERCENTILES_SQL,
    profiling.observed_lag_pairs: profiling.OBSERVED_LAG_PAIRS_SQL,
    profiling.demand_histograms: profiling.DEMAND_HISTOGRAMS_SQL,
    forecasts.naive_forecast_submission: forecasts.LAST_MONTH_SUBMISSION_SQL,
    forecasts.scored_forecast_submission: forecasts.SCORED_SUBMISSION_SQL,
    forecasts.current_forecast_upsert: forecasts.CURRENT_FORECASTS_SQL,
    evaluation.forecast_accuracy: evaluation.FORECAST_ACCURACY_SQL,
    evaluation.stage_metrics: evaluation.STAGE_METRICS_SQL,
    evaluation.score_summary: evaluation.SCORE_SUMMARY_SQL,
    evaluation.decile_calibration: evaluation.DECILE_CALIBRATION_SQL,
    evaluation.tail_report: evaluation.TAIL_REPORT_SQL,
    evaluation.forecast_residuals: evaluation.FORECAST_RESIDUALS_SQL,
    evaluation.residual_histogram: evaluation.RESIDUAL_HISTOGRAM_SQL,
    evaluation.shop_month_accuracy: evaluation.SHOP_MONTH_ACCURACY_SQL,
    evaluation.accuracy_by_recency: evaluation.ACCURACY_BY_RECENCY_SQL,
    evaluation.simple_forecast_backtest: evaluation.SIMPLE_FORECAST_BACKTEST_SQL,
    stock.next_month_orders: stock.NEXT_MONTH_ORDERS_SQL,
    stock.stock_outcomes: stock.STOCK_OUTCOMES_SQL,
    stock.policy_comparison: stock.POLICY_COMPARISON_SQL,
    stock.stock_distributions: stock.STOCK_DISTRIBUTIONS_SQL,
    stock.stockout_cost_sensitivity: stock.STOCKOUT_COST_SENSITIVITY_SQL,
    stock.service_level_sweep: stock.SERVICE_LEVEL_SWEEP_SQL,
    stock.banded_safety_stock: stock.BANDED_SAFETY_STOCK_SQL,
    stock.item_priority_classes: stock.ITEM_PRIORITY_CLASSES_SQL,
    stock.stock_transfer_plan: stock.STOCK_TRANSFERS_SQL,
    stock.carried_stock_backtest: stock.CARRIED_STOCK_SQL,
    features.feature_drift_report: features.FEATURE_DRIFT_SQL,
    profiling.requests_preview: profiling.REQUESTS_PREVIEW_SQL,
    profiling.monthly_preview: profiling.MONTHLY_PREVIEW_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(
    spark, small_dir, odd_dir, single_month_dir, empty_dir, lopsided_dirs, query
):
    def check(data_dir):
        result = query(spark, data_dir)
        assert_same_rows(result, run_sql(SQL_BY_QUERY[query], data_dir))
        assert not re.search(
            "NestedLoopJoin|CartesianProduct|Python", physical_plan(result)
        )

    folders = [small_dir, odd_dir, single_month_dir, empty_dir, *lopsided_dirs]
    run_concurrently(spark, (partial(check, folder) for folder in folders))
