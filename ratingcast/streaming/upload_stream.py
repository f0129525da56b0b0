"""Ingest uploaded rating files as they arrive, in upload order, resuming after a stop.

Each micro-batch is written under its batch id (a dynamic partition
overwrite), so a batch replayed after a stop replaces its own output instead
of adding to it; the streaming checkpoint records which upload files were
consumed.  Byte-identical re-uploads are found against a digest table of the
uploads seen in earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingcast.session import earlier_batches, stored
from ratingcast.sources import uploads as U


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _ingest(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    digest = F.concat_ws(":", F.sha2(F.col("content"), 256),
                         F.octet_length("content").cast("string"))
    files = batch.select("upload_id", "uploaded_at", "content", digest.alias("digest"))
    # Parsing is slow while the bytes are few, so the files of a batch are dealt to all cores and parsed once.
    parts = spark.sparkContext.defaultParallelism * 4
    parsed = stored(U.parse_files(files.repartition(parts, "upload_id")), "parsed-uploads")
    _write(U.rating_rows(parsed), f"{root}/rows", batch_id)
    seen_now = files.select("digest", "upload_id", "uploaded_at")
    pool = earlier_batches(spark, f"{root}/digests", batch_id, seen_now.schema).unionByName(seen_now)
    first = pool.groupBy("digest").agg(
        F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("_first"))
    dup = files.select("upload_id", "digest").join(first, "digest").select(
        "upload_id", F.when(F.col("_first") != F.col("upload_id"), F.col("_first"))
        .alias("duplicate_of"))
    audit = parsed.select("upload_id", "encoding", "data_lines", "missing_columns", "malformed",
                          "accepted").join(dup, "upload_id", "left")
    _write(audit, f"{root}/audit", batch_id)
    _write(seen_now, f"{root}/digests", batch_id)


def start(stream: DataFrame, root: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Parse, audit and append each arriving batch of uploads under ``root``."""
    writer = (stream.writeStream.foreachBatch(lambda df, bid: _ingest(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rows(spark: SparkSession, root: str) -> DataFrame:
    """All typed rating rows ingested so far."""
    return spark.read.parquet(f"{root}/rows").drop("batch_id")


def audit(spark: SparkSession, root: str) -> DataFrame:
    """All per-file audit rows written so far."""
    return spark.read.parquet(f"{root}/audit").drop("batch_id")
