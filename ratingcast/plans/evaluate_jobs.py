"""Evaluation jobs on each store's weekly series: split, grids, baselines, scoring, selection.

The per-store weekly series is small (one row per store and week) but feeds
several branches of these plans, so it is materialised once with a reliable
checkpoint instead of being recomputed from the rating rows per branch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.config import DEFAULT_HORIZON, MAX_HORIZON, MIN_HORIZON, REGRESSOR_SETS, check_frequency
from ratingcast.operators import evaluate as E
from ratingcast.operators import series as S
from ratingcast.plans.inputs import clean_rows
from ratingcast.plans.series_jobs import runs_for, series_for, weekly_series_by_store
from ratingcast.session import cut_lineage, work_folder

_STORE = ["store_id"]
_HORIZON = DEFAULT_HORIZON["weekly"]


def store_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's weekly series, materialised for reuse across plan branches."""
    return cut_lineage(weekly_series_by_store(spark, folder))


def chronological_split_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test flags of each long-enough store series (first 80% of weeks train)."""
    split = E.chronological_split(weekly_series_by_store(spark, folder), _STORE)
    return split.select("store_id", "period", "t", "n_periods", "split", "score_filled")


def candidate_grid_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal ARIMA candidates per store, in enumeration order."""
    lengths = E.series_lengths(runs_for(spark, folder, _STORE), _STORE)
    return E.candidate_grid(lengths, _STORE, "weekly").select(
        "store_id", "candidate_id", "model", "family", "p", "d", "q", "sp", "sd", "sq", "s",
        "regressors", "n_train")


def regressor_set_grid_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualifying order crossed with four named regressor sets (equal sets once)."""
    lengths = E.series_lengths(runs_for(spark, folder, _STORE), _STORE)
    grid = E.candidate_grid(lengths, _STORE, "weekly", [n for n, _ in REGRESSOR_SETS],
                            available=S.SERIES_COLUMNS)
    return grid.select("store_id", "candidate_id", "set_name", "model", "family", "p", "d", "q",
                       "sp", "sd", "sq", "s", "regressors")


def future_frame_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """The next 12 weeks per store with regressors frozen at their last values."""
    return E.future_frame(runs_for(spark, folder, _STORE), _STORE, _HORIZON, "weekly")


def mean_forecast_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Historical-mean forecast over the next 12 weeks per store."""
    runs = cut_lineage(runs_for(spark, folder, _STORE))
    return E.mean_forecast(runs, E.future_frame(runs, _STORE, _HORIZON, "weekly"), _STORE)


def trend_label_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Up / down / stable outlook of each store from its mean forecast."""
    runs = cut_lineage(runs_for(spark, folder, _STORE))
    fc = E.mean_forecast(runs, E.future_frame(runs, _STORE, _HORIZON, "weekly"), _STORE)
    return E.trend_label(runs, fc, _STORE)


def _baseline_predictions(series: DataFrame) -> DataFrame:
    return E.baseline_holdout_predictions(E.chronological_split(series, _STORE), _STORE)


def baseline_holdout_predictions_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped test-block predictions of three simple candidates per store."""
    return _baseline_predictions(weekly_series_by_store(spark, folder))


def forecast_metrics_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout MAE, MSE, RMSE and R-squared of each simple candidate per store."""
    return E.forecast_metrics(_baseline_predictions(weekly_series_by_store(spark, folder)), _STORE)


def model_leaderboard_by_store(spark: SparkSession, folder: str, series: DataFrame | None = None) -> DataFrame:
    """Candidates per store ranked by holdout RMSE.

    ``series`` may hold the weekly series as ``store_series`` returns them.
    """
    series = weekly_series_by_store(spark, folder) if series is None else series
    metrics = E.forecast_metrics(_baseline_predictions(series), _STORE)
    return E.leaderboard(metrics, _STORE).drop("n_test")


def best_model_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's lowest-RMSE simple candidate."""
    metrics = E.forecast_metrics(_baseline_predictions(weekly_series_by_store(spark, folder)),
                                 _STORE)
    return E.best_model(E.leaderboard(metrics, _STORE), _STORE).drop("n_test")


def holdout_comparison_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against the winning simple candidate's prediction per test week."""
    preds = _baseline_predictions(store_series(spark, folder))
    best = E.best_model(E.leaderboard(E.forecast_metrics(preds, _STORE), _STORE), _STORE)
    return E.holdout_comparison(preds, best, _STORE)


def baseline_forecast_by_store(spark: SparkSession, folder: str, series: DataFrame | None = None) -> DataFrame:
    """Select, refit and forecast the best simple candidate per store, with its trend.

    ``series`` may hold the weekly series as ``store_series`` returns them.
    """
    series = store_series(spark, folder) if series is None else series
    preds = _baseline_predictions(series)
    best = E.best_model(E.leaderboard(E.forecast_metrics(preds, _STORE), _STORE), _STORE)
    future = E.future_frame(series, _STORE, _HORIZON, "weekly")
    return E.baseline_forecast(series, best, future, _STORE)


def _simple_forecast(series: DataFrame, frequency: str, horizon: int) -> DataFrame:
    best = E.earliest_best(E.forecast_metrics(_baseline_predictions(series), _STORE), _STORE)
    return E.baseline_forecast(series, best, E.future_frame(series, _STORE, horizon, frequency), _STORE)


def baseline_forecast_by_frequency(spark: SparkSession, folder: str,
                                   horizons: Mapping[str, int] = DEFAULT_HORIZON) -> DataFrame:
    """Each store's best simple forecast by day, week and month.

    ``horizons`` maps the frequencies to forecast to their numbers of periods, 4 to 60.
    """
    for frequency, horizon in horizons.items():
        check_frequency(frequency)
        if not MIN_HORIZON <= horizon <= MAX_HORIZON:
            raise ValueError(f"the horizon must be {MIN_HORIZON} to {MAX_HORIZON} periods, not {horizon}")
    forecasts = [
        _simple_forecast(cut_lineage(series_for(spark, folder, _STORE, frequency)), frequency, horizon)
        .select("store_id", F.lit(frequency).alias("frequency"), "step", "period", "model", "predicted", "trend")
        for frequency, horizon in horizons.items()]
    return reduce(DataFrame.unionByName, forecasts)


def forecast_tracking_by_store(spark: SparkSession, folder: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Forecasts made from what had arrived before ``cutoff``, beside the ratings known by now.

    The forecast is written before any later row is read.  Weeks without ratings have no actual score.
    """
    past = cut_lineage(series_for(spark, folder, _STORE, "weekly", received_before=cutoff))
    path = work_folder(spark, "issued-forecast")
    _simple_forecast(past, "weekly", _HORIZON).write.parquet(path)
    issued = spark.read.parquet(path)
    totals = S.period_totals(clean_rows(spark, folder, ["store_id", "ts", "score", "channel"]), _STORE, "weekly")
    return issued.join(totals, ["store_id", "period"], "left").select(
        "store_id", "step", "period", "model", "predicted", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
        (F.col("score_sum") / F.col("n_obs")).alias("actual"))


def forecast_eligibility_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: series length, status and the train/test/candidate sizes."""
    lengths = E.series_lengths(runs_for(spark, folder, _STORE), _STORE)
    return E.eligibility(lengths, _STORE, "weekly").select(
        "store_id", "n_periods", "status", "n_train", "n_test", "n_candidates")

