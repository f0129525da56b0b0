"""Daily rating counts and means per channel, with an allowed lateness.

A clean row counts for its survey day when it arrives before the start of
the eighth day after that day (``lateness_days`` = 7); clean rows arriving
later are counted as dropped.  The classification is per row, so no state is kept:
each micro-batch writes its own totals per day and channel under its batch id, and
they are added up when the result is read.  A batch that runs again replaces its totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingcast.functions.coerce import clean_predicate
from ratingcast.operators import prepare
from ratingcast.session import batch_part
from ratingcast.sources.landing import RESPONSE_COLUMNS

def daily_totals(rows: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per (day, channel): counted rows, their score sum and the rows that came too late."""
    typed = prepare.typed(rows.select(*RESPONSE_COLUMNS)).filter(clean_predicate())
    day = F.to_date("ts")
    in_time = F.col("received_at") < F.date_add(day, lateness_days + 1).cast("timestamp_ntz")
    return typed.groupBy(day.alias("day"), "channel").agg(
        F.count_if(in_time).alias("n_obs"),
        F.sum(F.when(in_time, F.col("score"))).alias("score_sum"),
        F.count_if(~in_time).alias("late_dropped"))


def start(stream: DataFrame, table: str, checkpoint: str, lateness_days: int = 7,
          available_now: bool = True) -> StreamingQuery:
    """Stream the daily totals of every delivered row into ``table``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        daily_totals(batch, lateness_days).write.mode("overwrite").parquet(batch_part(table, batch_id))

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result(spark: SparkSession, table: str) -> DataFrame:
    """The maintained daily channel scores."""
    t = spark.read.parquet(table).groupBy("day", "channel").agg(
        *[F.sum(c).alias(c) for c in ("n_obs", "score_sum", "late_dropped")])
    return t.select("day", "channel", "n_obs",
                    F.try_divide("score_sum", "n_obs").alias("score_mean"), "late_dropped")
