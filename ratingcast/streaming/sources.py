"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Rows of Parquet files as they land in ``folder``: all new files at once, or a few per batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
