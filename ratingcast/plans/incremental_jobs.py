"""Incremental and export jobs: merge late responses into a written series table; CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.plans.inputs import typed_rows
from ratingcast.plans.series_jobs import weekly_series_by_store
from ratingcast.session import work_folder
from ratingcast.sources.csv_files import read_csv, write_csv
from ratingcast.streaming.incremental import STATE_COLUMNS, SeriesTables, apply_batch, read_series
from ratingcast.streaming.sketches import profile_from_sketches

DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def merge_late_responses(spark: SparkSession, folder: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the per-store weekly series from rows received before ``cutoff``, then merge the rest.

    The merge rewrites only the stores whose weeks the later rows change; other
    stores keep their written rows.  The returned table is the merged series.
    """
    tables = SeriesTables(work_folder(spark, "merged-series"))
    typed = typed_rows(spark, folder, STATE_COLUMNS)
    at = F.lit(cutoff).cast("timestamp_ntz")
    apply_batch(spark, typed.filter(F.col("received_at") < at), tables, 0)
    apply_batch(spark, typed.filter(F.col("received_at") >= at), tables, 1)
    return read_series(spark, tables)


def yearly_fences_by_store(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Score quartiles, fences and distinct survey times per store and year, from monthly sketches alone.

    The sketches are written for the rows received before ``cutoff`` and kept current by merging the rest.
    """
    tables = SeriesTables(work_folder(spark, "sketched-series"), with_sketches=True)
    typed = typed_rows(spark, folder, STATE_COLUMNS)
    at = F.lit(cutoff).cast("timestamp_ntz")
    apply_batch(spark, typed.filter(F.col("received_at") < at), tables, 0)
    apply_batch(spark, typed.filter(F.col("received_at") >= at), tables, 1)
    sketches = spark.read.parquet(tables.sketches).withColumn("year", F.year("month"))
    return profile_from_sketches(sketches, ["store_id", "year"])


def export_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-store weekly series as UTF-8 CSV with a header and read it back, typed."""
    series = weekly_series_by_store(spark, folder)
    path = f"{work_folder(spark, 'series-csv')}/weekly_series_by_store"
    write_csv(series, path)
    return read_csv(spark, path, series.schema)
