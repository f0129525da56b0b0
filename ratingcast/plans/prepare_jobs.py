"""Preparation jobs over a folder of landing tables: typed, current, clean and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.operators import prepare
from ratingcast.plans.inputs import ALL_TYPED, clean_rows, current_rows, typed_rows
from ratingcast.session import cut_lineage, work_folder
from ratingcast.sources.landing import read_responses


def typed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered landing row with survey time, score and channel parsed."""
    return typed_rows(spark, folder)


def current_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response: its latest delivered version."""
    return current_rows(spark, folder)


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current responses usable for modelling."""
    return clean_rows(spark, folder)


def cleaning_audit_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: current rows loaded, kept, excluded, and rows failing each cleaning rule."""
    current = current_rows(spark, folder, ["store_id", "ts", "score", "channel"])
    return prepare.cleaning_audit(current, ["store_id"])


def excluded_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Current responses that cleaning excludes, with their raw texts and failed rules."""
    current = current_rows(spark, folder, ["response_id", "store_id", "received_at", "ts",
                                           "score", "channel"], keep_raw=True)
    return prepare.quarantine(current)


def cleaning_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write usable and quarantined responses and count the rows delivered, loaded, kept and excluded.

    The tables ``clean_ratings`` and ``quarantine`` under ``output`` are replaced; without ``output``
    they go to a new work folder.
    """
    output = output or work_folder(spark, "cleaned")
    current = cut_lineage(current_rows(spark, folder, keep_raw=True))
    tables = {"kept": ("clean_ratings", prepare.clean(current).select(*ALL_TYPED)),
              "excluded": ("quarantine", prepare.quarantine(current))}
    counts = read_responses(spark, folder).select(F.lit("delivered").alias("part"))
    for part, (name, rows) in tables.items():
        rows.write.mode("overwrite").parquet(f"{output}/{name}")
        counts = counts.unionAll(spark.read.schema(rows.schema).parquet(f"{output}/{name}").select(F.lit(part)))
    delivered, kept, excluded = (F.count_if(F.col("part") == part) for part in ("delivered", *tables))
    return counts.agg(delivered.alias("delivered"), (kept + excluded).alias("loaded"), kept.alias("kept"),
                      excluded.alias("excluded"))


def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values failing typing or validation, per column, with counts."""
    return prepare.invalid_values(typed_rows(spark, folder, ["ts", "score", "channel"],
                                             keep_raw=True))


def clean_preview(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The ``n`` earliest clean ratings (ties by response id), ranked from 1.

    A top-k: Spark keeps at most ``n`` rows per task (``TakeOrderedAndProject``),
    so no task sorts the whole table.
    """
    rows = clean_rows(spark, folder, ["response_id", "store_id", "ts", "score", "channel"])
    top = rows.orderBy("ts", "response_id").limit(n)
    return top.select(F.row_number().over(_rank_window()).cast("int").alias("rank"),
                      "response_id", "store_id", "ts", "score", "channel")


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy("ts", "response_id")
