"""Continuously maintained per-store weekly series (late rows and corrected versions included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingcast.operators import prepare
from ratingcast.sources.landing import RESPONSE_COLUMNS
from ratingcast.streaming.incremental import STATE_COLUMNS, SeriesTables, apply_batch


def start(stream: DataFrame, tables: SeriesTables, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of landing rows into the maintained series tables.

    Progress (source offsets) lives in ``checkpoint``; a batch re-run after a
    stop rewrites the same partitions with the same rows, so nothing is lost
    or counted twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        typed = prepare.typed(batch.select(*RESPONSE_COLUMNS)).select(*STATE_COLUMNS)
        apply_batch(batch.sparkSession, typed, tables, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(spark: SparkSession, stream: DataFrame, tables: SeriesTables,
               checkpoint: str) -> None:
    """Process everything that has landed, then stop."""
    q = start(stream, tables, checkpoint)
    q.awaitTermination()
