"""CSV folders: rating files on storage in, result tables out and back.

Files are read in parts by ``csv_records``, so one file may be larger than a task's memory.  Tables are written as
UTF-8 CSV with a header: nulls as empty fields, texts in quotes with their white space, line breaks and quotes (doubled),
timestamps with microseconds and doubles in their shortest exact form.  So a table reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ratingcast.config import REQUIRED_CSV_COLUMNS
from ratingcast.session import stored
from ratingcast.sources.csv_grammar import unquoted
from ratingcast.sources.csv_records import read_records
from ratingcast.sources.uploads import typed_fields


def read_rating_files(spark: SparkSession, path: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Typed rating rows of the accepted CSV files under ``path``, and a report on every file.

    * rows: ``file_name``, ``ts``, ``score`` and ``channel``, one per data line
    * files: ``file_name``, ``encoding``, ``data_lines``, ``missing_columns``, ``error`` (null, or why the file can't be
      read) and ``accepted``

    A file is rejected if it is empty, ends inside quotes, lacks a required column or has a line with more fields than the
    header.  The header is the first line that isn't blank.
    """
    records, files = read_records(spark, path, glob)
    records = stored(records.select("file", "place", F.transform("fields", unquoted).alias("fields")), "csv-records")
    heads = records.groupBy("file").agg(F.min_by("fields", "place").alias("header"), F.min("place").alias("first"),
                                        F.max(F.size("fields")).alias("most"), (F.count("*") - 1).alias("data_lines"))
    required = F.array(*[F.lit(c) for c in REQUIRED_CSV_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains("header", c))
    error = F.when(F.col("header").isNull(), "the file is empty").when(F.col("unclosed"), "a quoted field is never closed") \
        .when(F.col("most") > F.size("header"), "a line has more fields than the header")
    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
    report = stored(files.join(heads, "file", "left").select(
        "file", name.alias("file_name"), "encoding", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.when(F.col("header").isNull(), required).otherwise(missing).alias("missing_columns"), error.alias("error"), "header", "first"), "csv-report") \
        .withColumn("accepted", F.col("error").isNull() & (F.size("missing_columns") == 0))
    accepted = report.where("accepted").select("file", "file_name", "header", "first")
    rows = records.join(accepted, "file").where("place > first").select(
        "file_name", *typed_fields(F.col("fields"), F.col("header")))
    return rows, report.drop("file", "header", "first")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV files, each with a header row."""
    (df.write.mode(mode).option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that ``write_csv`` wrote, with the given columns; a value that isn't of its column's type fails."""
    records, _ = read_records(spark, path)
    data = records.where("place.part > 0 or place.line > 0 or place.nth > 0")
    fields = [(F.col("fields")[k], f) for k, f in enumerate(schema.fields)]
    return data.select(*[
        F.when(raw != "", unquoted(raw) if isinstance(f.dataType, StringType) else raw.cast(f.dataType)).alias(f.name)
        for raw, f in fields])
