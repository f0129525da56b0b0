"""Command line: run named jobs over a folder of landing tables and write each result.

    spark-submit -m ratingcast.cli --input s3a://lake/feedback --output s3a://lake/out \\
        --jobs clean_ratings,weekly_series_by_store,auto_forecast_by_store

Each result is written as Parquet under ``<output>/<job>``; per-store tables
are partitioned by store, text reports are written one folder per store, and
``--csv`` writes UTF-8 CSV with a header instead of Parquet.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingcast.operators.reports import write_reports
from ratingcast.plans import (evaluate_jobs, export_jobs, incremental_jobs, model_jobs, prepare_jobs,
                              profile_jobs, series_jobs, upload_jobs)
from ratingcast.sources.csv_files import write_csv

_MODULES = (prepare_jobs, profile_jobs, series_jobs, evaluate_jobs, upload_jobs, model_jobs,
            incremental_jobs, export_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the job modules, by name."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == mod.__name__ and fn.__code__.co_varnames[:2] == ("spark", "folder")):
                out[name] = fn
    return out


def write_result(name: str, df: DataFrame, output: str, csv: bool = False) -> None:
    """Write one job result under ``output``."""
    path = f"{output.rstrip('/')}/{name}"
    if "report" in df.columns and "store_id" in df.columns:
        write_reports(df, ["store_id"], path)
    elif csv:
        write_csv(df, path, mode="overwrite")
    elif name.endswith("_by_store") and "store_id" in df.columns:
        df.write.mode("overwrite").partitionBy("store_id").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--output", required=True, help="folder to write results under")
    parser.add_argument("--jobs", required=True, help="comma-separated job names, or 'list'")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    args = parser.parse_args(argv)
    if args.jobs == "list":
        print("\n".join(sorted(jobs)))
        return
    names = [n.strip() for n in args.jobs.split(",") if n.strip()]
    unknown = [n for n in names if n not in jobs]
    if unknown:
        parser.error(f"unknown jobs: {', '.join(unknown)}")
    spark = SparkSession.builder.appName("ratingcast").getOrCreate()
    for name in names:
        write_result(name, jobs[name](spark, args.input), args.output, args.csv)


if __name__ == "__main__":
    main()
