"""Upload jobs: ingest staff-uploaded rating CSV files, audit them, profile and resample them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.operators import prepare
from ratingcast.operators import profile as P
from ratingcast.operators import series as S
from ratingcast.session import stored, work_folder, written
from ratingcast.sources import uploads as U
from ratingcast.sources.csv_files import read_rating_files
from ratingcast.sources.landing import read_uploads

_COUNTERS = ("n_rows", "null_cells", "duplicates", "invalid_dates", "invalid_scores",
             "invalid_channels")


def ingest_csv_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed rating rows (ts, score, channel) of every accepted uploaded file.

    Writes them as ``upload_rows`` and the report on every file as ``upload_audit`` under ``output``, or else in a new
    work folder.  Files are parsed once for both.
    """
    output = output or work_folder(spark, "ingested-uploads")
    files = read_uploads(spark, folder)
    parsed = stored(U.parse_files(files), "parsed-uploads")
    written(U.file_audit(files, parsed=parsed), f"{output}/upload_audit")
    return written(U.rating_rows(parsed), f"{output}/upload_rows")


def upload_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: encoding, data lines, missing columns, malformed, accepted, duplicate_of."""
    return U.file_audit(read_uploads(spark, folder))


def upload_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counters per accepted upload (zeros for an accepted file without data lines)."""
    # Spark would move the filters on accepted files down to the scan and parse the files again there.
    parsed = stored(U.parse_files(read_uploads(spark, folder)), "parsed-uploads")
    counters = P.quality_summary(U.rating_rows(parsed), ["upload_id"], n_columns=False)
    accepted = parsed.filter("accepted").select("upload_id")
    j = accepted.join(counters, "upload_id", "left")
    return j.select("upload_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.lit(3).alias("n_columns"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _COUNTERS[1:]])


def upload_weekly_series(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The single weekly series of all clean uploaded rows (repeats included).

    Writes the clean rows as ``clean_rows`` and the series as ``weekly_series`` under ``output``, or else in a new work
    folder.
    """
    output = output or work_folder(spark, "upload-series")
    parsed = stored(U.parse_files(read_uploads(spark, folder)), "parsed-uploads")
    # Cleaning tests each typed value several times; without this table every test would type the text again.
    rows = stored(U.rating_rows(parsed), "typed-uploads")
    clean = written(prepare.clean(rows), f"{output}/clean_rows")
    return written(S.build_series(clean, (), "weekly"), f"{output}/weekly_series")


def ingest_csv_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Ingest a folder of rating CSV files: write the typed rows and a report on every file under ``output``.

    Files may have any size.  A rejected file gives no rows and doesn't stop the others; the report says why it was
    rejected.  Returns the rows as written.
    """
    rows, report = read_rating_files(spark, path)
    written(report, f"{output}/files")
    return written(rows, f"{output}/rows")
