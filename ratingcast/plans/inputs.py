"""Shared inputs of the jobs: typed, current and clean response rows read from a folder.

Each builder carries only the columns its caller needs, so the Parquet scan
prunes the rest and the de-versioning shuffle moves narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.operators import prepare
from ratingcast.sources.landing import read_responses

ALL_TYPED = prepare.TYPED_COLUMNS


def typed_rows(spark: SparkSession, folder: str, columns: Sequence[str] = ALL_TYPED,
               keep_raw: bool = False, received_before: str | None = None) -> DataFrame:
    """Every delivered row, typed; only ``columns`` (plus raw texts if asked) are kept.

    ``received_before`` leaves out rows that arrived at that time or later.
    """
    rows = read_responses(spark, folder)
    if received_before is not None:
        rows = rows.where(F.col("received_at") < F.lit(received_before).cast("timestamp_ntz"))
    out = prepare.typed(rows, keep_raw=keep_raw)
    extra = ["raw_fecha", "raw_score", "raw_channel"] if keep_raw else []
    return out.select(*columns, *extra)


def current_rows(spark: SparkSession, folder: str, columns: Sequence[str] = ALL_TYPED,
                 keep_raw: bool = False, received_before: str | None = None) -> DataFrame:
    """The latest delivered version of each response (newer ``received_at`` wins)."""
    cols = list(dict.fromkeys(["response_id", "received_at", *columns]))
    latest = prepare.latest_versions(typed_rows(spark, folder, cols, keep_raw, received_before))
    extra = ["raw_fecha", "raw_score", "raw_channel"] if keep_raw else []
    return latest.select(*columns, *extra)


_NUMERIC = {"response_id", "received_at", "store_id", "customer_id", "ts", "score"}


def clean_rows(spark: SparkSession, folder: str,
               columns: Sequence[str] = ALL_TYPED, received_before: str | None = None) -> DataFrame:
    """Current rows that pass cleaning.

    When every other carried column is numeric, the channel travels through
    the de-versioning aggregate as a small integer code, so the aggregate
    keeps fixed-width buffers and runs as a hash aggregate.
    """
    cols = list(dict.fromkeys([*columns, "ts", "score", "channel"]))
    if not set(cols) - {"channel"} <= _NUMERIC:
        return prepare.clean(current_rows(spark, folder, cols, received_before=received_before)).select(*columns)
    keep = list(dict.fromkeys(["response_id", "received_at", *cols]))
    typed = typed_rows(spark, folder, keep, received_before=received_before).withColumn("channel", prepare.channel_code())
    latest = prepare.latest_versions(typed).withColumn("channel", prepare.channel_name("channel"))
    return prepare.clean(latest).select(*columns)
