"""Profiling jobs over a folder of landing tables: quality, distributions, outliers, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.operators import prepare
from ratingcast.operators import profile as P
from ratingcast.operators import series as S
from ratingcast.plans.inputs import clean_rows, current_rows, typed_rows
from ratingcast.plans.series_jobs import runs_for
from ratingcast.session import stored
from ratingcast.sources.landing import RESPONSES, read_table

_TRIPLE = ["ts", "score", "channel"]
_STORE = ["store_id"]


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters of every delivered row (ts, score and channel profiled)."""
    return P.quality_summary(typed_rows(spark, folder, _TRIPLE))


def quality_summary_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters per store (null store id is one group)."""
    return P.quality_summary(typed_rows(spark, folder, _STORE + _TRIPLE), _STORE, n_columns=False)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier (ts, score, channel) triple."""
    return P.duplicate_count(typed_rows(spark, folder, _TRIPLE))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Data dictionary of the landing table as stored."""
    return P.column_profile(read_table(spark, folder, RESPONSES))


def score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median, minimum and maximum of typed scores."""
    return P.score_stats(typed_rows(spark, folder, ["score"]))


def score_stats_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics of typed rows per store."""
    return P.score_stats(typed_rows(spark, folder, _STORE + ["score"]), _STORE)


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per normalised channel value, ranked."""
    return P.channel_counts(typed_rows(spark, folder, ["channel"]))


def channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics per normalised channel value."""
    return P.channel_stats(typed_rows(spark, folder, ["score", "channel"]))


def time_coverage_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """First and last survey day, distinct timestamps and days per store."""
    return P.time_coverage(typed_rows(spark, folder, _STORE + ["ts"]), _STORE)


def monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean typed score per calendar month."""
    return P.monthly_mean(typed_rows(spark, folder, ["ts", "score"]))


def monthly_mean_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Mean typed score and rows per store and calendar month (null store id is one group)."""
    return P.monthly_mean(typed_rows(spark, folder, _STORE + ["ts", "score"]), _STORE)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins over the typed score range."""
    return P.histogram(typed_rows(spark, folder, ["score"]))


def clean_score_histogram_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins over each store's clean score range."""
    return P.histogram(clean_rows(spark, folder, _STORE + ["score"]), _STORE)


def iqr_fences_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences of clean scores per store."""
    return P.iqr_fences(clean_rows(spark, folder, _STORE + ["score"]), _STORE)


def approx_iqr_fences_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based interquartile fences of clean scores per store."""
    return P.approx_iqr_fences(clean_rows(spark, folder, _STORE + ["score"]), _STORE)


def approx_median_score_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median clean score per store."""
    return P.approx_median(clean_rows(spark, folder, _STORE + ["score"]), _STORE)


def approx_distinct_timestamps_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ count of distinct survey timestamps per store."""
    return P.approx_distinct_timestamps(typed_rows(spark, folder, _STORE + ["ts"]), _STORE)


def box_stats_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of clean scores per store."""
    return P.box_stats(clean_rows(spark, folder, _STORE + ["score"]), _STORE)


def iqr_outliers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings outside their store's fences."""
    # Written once, since removing earlier versions shuffles all rows and both branches need the result.
    rows = stored(clean_rows(spark, folder, ["response_id", "store_id", "ts", "score", "channel"]), "clean-rows")
    fences = P.iqr_fences(rows, _STORE)
    return P.iqr_outliers(rows, fences, _STORE).select(
        "response_id", "store_id", "ts", "score", "channel", "lower", "upper")


def outlier_counts_weekly_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and week: clean rows and outliers under the store's whole-history fences."""
    rows = stored(clean_rows(spark, folder, ["store_id", "ts", "score"]).filter(F.col("store_id").isNotNull()), "clean-rows")
    fences = P.iqr_fences(rows, _STORE)
    return P.outlier_counts(rows, fences, _STORE, "weekly")


def series_coverage_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Total, observed and interpolated periods of each store's weekly series."""
    return S.series_coverage(runs_for(spark, folder, _STORE), _STORE)


def profile_report_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report-header profile per store: delivered rows, raw mean, coverage, clean and excluded rows."""
    typed = typed_rows(spark, folder, _STORE + ["ts", "score"])
    raw = typed.groupBy(*_STORE).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.avg("score").alias("mean_score"))
    cover = P.time_coverage(typed, _STORE).select(*_STORE, "distinct_timestamps", "first_day",
                                                  "last_day")
    audit = prepare.cleaning_audit(current_rows(spark, folder, _STORE + _TRIPLE), _STORE) \
        .select(*_STORE, F.col("kept").alias("clean_rows"), F.col("excluded").alias("excluded_rows"))
    out = P.null_safe_join(raw, cover, _STORE, "left")
    out = P.null_safe_join(out, audit, _STORE, "left")
    return out.select(*_STORE, "rows_loaded", "mean_score",
                      F.coalesce("distinct_timestamps", F.lit(0)).cast("bigint")
                      .alias("distinct_timestamps"),
                      "first_day", "last_day",
                      F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
                      F.coalesce("excluded_rows", F.lit(0)).cast("bigint").alias("excluded_rows"))
