"""Several tables exported together as CSV folders, so that readers never see some of one run and some of another."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingcast.sources.csv_files import read_csv, write_csv

_RUNS = "run string, finished_at timestamp"


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> str:
    """Write each table as the CSV folder ``<path>/<run>/<name>`` and return the run's folder.

    The run is listed in ``<path>/runs`` once all folders are complete; from then on it replaces the run before.  If it stops
    earlier, the run before stays the current one.  Folders of former runs are left for their owner to remove.
    """
    run = uuid.uuid4().hex
    for name, table in tables.items():
        write_csv(table, f"{path}/{run}/{name}")
    finished = spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc))], _RUNS)
    finished.coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return f"{path}/{run}"


def read_exported(spark: SparkSession, path: str, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` of the latest complete run under ``path``."""
    run = spark.read.schema(_RUNS).parquet(f"{path}/runs").agg(F.max_by("run", "finished_at")).first()[0]
    return read_csv(spark, f"{path}/{run}/{name}", schema)
