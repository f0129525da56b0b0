"""Export jobs: the results that other tools read, as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingcast.plans.evaluate_jobs import baseline_forecast_by_store, model_leaderboard_by_store, store_series
from ratingcast.plans.prepare_jobs import clean_ratings
from ratingcast.session import work_folder
from ratingcast.sources.exports import export_tables, read_exported


def export_results_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the clean ratings, the model leaderboard and the forecast under ``output``; return the clean ratings as read back.

    All three take effect together.  Without ``output`` they go to a new folder in the shared work folder.
    """
    series = store_series(spark, folder)
    tables = {"clean_ratings": clean_ratings(spark, folder),
              "model_leaderboard_by_store": model_leaderboard_by_store(spark, folder, series),
              "baseline_forecast_by_store": baseline_forecast_by_store(spark, folder, series)}
    output = output or work_folder(spark, "results")
    export_tables(spark, tables, output)
    return read_exported(spark, output, "clean_ratings", tables["clean_ratings"].schema)
