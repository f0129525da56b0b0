"""Data-quality counters kept current while landing rows stream in.

The counters need the number of rows per distinct (ts, score, channel) triple.
Each micro-batch writes its own triple counts under its batch id; they are added
up when the counters are read.  A batch that runs again replaces its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingcast.operators import prepare
from ratingcast.operators import profile as P
from ratingcast.session import batch_part
from ratingcast.sources.landing import RESPONSE_COLUMNS


def start(stream: DataFrame, table: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Stream the triple counts of every delivered row into ``table``."""
    def count(batch: DataFrame, batch_id: int) -> None:
        triples = P.triple_counts(prepare.typed(batch.select(*RESPONSE_COLUMNS)))
        triples.write.mode("overwrite").parquet(batch_part(table, batch_id))

    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def summary(spark: SparkSession, table: str) -> DataFrame:
    """The quality counters over every row streamed so far."""
    triples = spark.read.parquet(table).groupBy("ts", "score", "channel").agg(F.sum("c").alias("c"))
    return P.quality_from_triples(triples)
