"""Each preparation, profiling, series and evaluation job equals its DuckDB statement."""

from __future__ import annotations

import pytest
from conftest import assert_same, duckdb_rows

from ratingcast.plans import duckdb_sql as D
from ratingcast.plans import evaluate_jobs as EV
from ratingcast.plans import prepare_jobs as PJ
from ratingcast.plans import profile_jobs as PR
from ratingcast.plans import series_jobs as SJ

JOBS = {
    "typed_responses": PJ.typed_responses,
    "current_responses": PJ.current_responses,
    "clean_ratings": PJ.clean_ratings,
    "cleaning_audit_by_store": PJ.cleaning_audit_by_store,
    "excluded_rows_quarantine": PJ.excluded_rows_quarantine,
    "invalid_value_report": PJ.invalid_value_report,
    "clean_preview": PJ.clean_preview,
    "weekly_series": SJ.weekly_series,
    "daily_series": SJ.daily_series,
    "monthly_series": SJ.monthly_series,
    "weekly_series_by_store": SJ.weekly_series_by_store,
    "daily_series_by_store": SJ.daily_series_by_store,
    "monthly_series_by_store": SJ.monthly_series_by_store,
    "daily_series_by_customer": SJ.daily_series_by_customer,
    "zone_weekly_series": SJ.zone_weekly_series,
    "monthly_series_by_product_line": SJ.monthly_series_by_product_line,
    "quality_summary": PR.quality_summary,
    "quality_summary_by_store": PR.quality_summary_by_store,
    "duplicate_count": PR.duplicate_count,
    "column_profile": PR.column_profile,
    "score_stats": PR.score_stats,
    "score_stats_by_store": PR.score_stats_by_store,
    "channel_counts": PR.channel_counts,
    "channel_stats": PR.channel_stats,
    "time_coverage_by_store": PR.time_coverage_by_store,
    "monthly_mean": PR.monthly_mean,
    "monthly_mean_by_store": PR.monthly_mean_by_store,
    "score_histogram": PR.score_histogram,
    "clean_score_histogram_by_store": PR.clean_score_histogram_by_store,
    "iqr_fences_by_store": PR.iqr_fences_by_store,
    "box_stats_by_store": PR.box_stats_by_store,
    "iqr_outliers_by_store": PR.iqr_outliers_by_store,
    "outlier_counts_weekly_by_store": PR.outlier_counts_weekly_by_store,
    "series_coverage_by_store": PR.series_coverage_by_store,
    "profile_report_by_store": PR.profile_report_by_store,
    "chronological_split_by_store": EV.chronological_split_by_store,
    "candidate_grid_by_store": EV.candidate_grid_by_store,
    "regressor_set_grid_by_store": EV.regressor_set_grid_by_store,
    "future_frame_by_store": EV.future_frame_by_store,
    "mean_forecast_by_store": EV.mean_forecast_by_store,
    "trend_label_by_store": EV.trend_label_by_store,
    "baseline_holdout_predictions_by_store": EV.baseline_holdout_predictions_by_store,
    "forecast_metrics_by_store": EV.forecast_metrics_by_store,
    "model_leaderboard_by_store": EV.model_leaderboard_by_store,
    "best_model_by_store": EV.best_model_by_store,
    "holdout_comparison_by_store": EV.holdout_comparison_by_store,
    "baseline_forecast_by_store": EV.baseline_forecast_by_store,
    "forecast_eligibility_by_store": EV.forecast_eligibility_by_store,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql_on_small_tables(spark, sf001, name):
    sql = getattr(D, f"{name.upper()}_SQL")
    assert_same(JOBS[name](spark, sf001), duckdb_rows(sf001, sql))


ODD_SUBSET = ["current_responses", "weekly_series_by_store", "quality_summary_by_store",
              "box_stats_by_store", "profile_report_by_store", "excluded_rows_quarantine",
              "invalid_value_report", "baseline_forecast_by_store", "zone_weekly_series"]


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_equals_sql_on_odd_tables(spark, odd, name):
    sql = getattr(D, f"{name.upper()}_SQL")
    assert_same(JOBS[name](spark, odd), duckdb_rows(odd, sql))
