"""Incremental maintenance of per-store weekly series as response rows arrive.

These tables live under one folder:

``current``   the newest version of every response, in parts of neighbouring response ids.  A row also has the number of
              the batch that brought it and the version that it replaced.  A batch reads and rewrites only the parts that
              its responses fall in.
``changes``   what each batch changes in the score sums and counts of a store and week: the new versions' share minus
              that of the versions they replace.
``series``    the gap-free weekly series per store, partitioned by store_id; only stores whose weeks changed are
              rebuilt, from the sums of their changes.
``sketches``  on request, each batch's sketches of scores and survey times per store and month (see ``sketches.py``).

A batch is computed from the versions before it, never from its own output, and replaces its own parts when it runs
again.  So it may stop between any two writes: the next run gives the same tables, and nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratingcast.operators import prepare
from ratingcast.operators import series as S
from ratingcast.session import batch_part, cut_lineage, earlier_batches, read_existing
from ratingcast.streaming.sketches import month_sketches

STATE_COLUMNS = ("response_id", "received_at", "store_id", "ts", "score", "channel")
_STORE = ["store_id"]
#: Response ids of one part of the current table; arrivals and corrections mostly fall in the latest parts.
PART_IDS = 1 << 20


@dataclass(frozen=True)
class SeriesTables:
    """Locations of the maintained tables under ``root``."""
    root: str
    with_sketches: bool = False

    @property
    def current(self) -> str:
        return f"{self.root}/current"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def series(self) -> str:
        return f"{self.root}/series"

    @property
    def sketches(self) -> str:
        return f"{self.root}/sketches"


def changed_ratings(new: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean ratings that are added and those that go when response versions ``old`` are replaced by ``new``.

    Both hold one version per response.  A new version only counts if it is later than the old one.
    """
    known = old.select("response_id", F.col("received_at").alias("_known"))
    later = new.join(known, "response_id", "left").where("_known is null or received_at > _known").drop("_known")
    replaced = old.join(later.select("response_id"), "response_id", "left_semi")
    return prepare.clean(later), prepare.clean(replaced)


def weekly_changes(added: DataFrame, replaced: DataFrame) -> DataFrame:
    """What adding and replacing ratings changes in the totals per store and week."""
    plus = S.period_totals(added, _STORE, "weekly")
    minus = S.period_totals(replaced, _STORE, "weekly")
    counts = [c for c in plus.columns if c not in ("store_id", "period")]
    minus = minus.select(*_STORE, "period", *[(-F.col(c)).alias(c) for c in counts])
    total = S.regroup_totals(plus.unionByName(minus).where("store_id is not null"), _STORE)
    return total.where(" or ".join(f"{c} <> 0" for c in counts))


def replace_versions(spark: SparkSession, new: DataFrame, tables: SeriesTables, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The versions that the responses in ``new`` had before this batch, and the parts of the current table with ``new``.

    Rows that this batch itself wrote, in a run that stopped later, count as the version that they replaced.
    """
    schema = StructType([*new.schema.fields, StructField("batch_id", LongType()), StructField("replaced", new.schema),
                         StructField("part", LongType())])
    part = F.expr(f"response_id div {PART_IDS}")
    hit = [row[0] for row in new.select(part).distinct().collect()]
    kept = read_existing(spark, tables.current, schema).where(F.col("part").isin(hit))
    own = F.col("batch_id") == batch_id
    before = kept.select(F.when(own, F.col("replaced")).otherwise(F.struct(*new.columns)).alias("old"),
                         F.when(~own, F.col("batch_id")).alias("batch_id"), F.when(~own, F.col("replaced")).alias("replaced")) \
        .where("old is not null")
    both = before.join(new.select(F.struct(*new.columns).alias("new")), F.col("old.response_id") == F.col("new.response_id"), "full")
    both = cut_lineage(both.withColumn("later", F.col("old").isNull() | F.coalesce(
        F.col("new.received_at") > F.col("old.received_at"), F.lit(False))))
    rows = both.select(F.when(F.col("later"), F.col("new")).otherwise(F.col("old")).alias("row"),
                       F.when(F.col("later"), batch_id).otherwise(F.col("batch_id")).cast("bigint").alias("batch_id"),
                       F.when(F.col("later"), F.col("old")).otherwise(F.col("replaced")).alias("replaced"))
    return (both.where("old is not null and new is not null").select("old.*"),
            rows.select("row.*", "batch_id", "replaced").withColumn("part", part))


def apply_batch(spark: SparkSession, typed_rows: DataFrame, tables: SeriesTables, batch_id: int) -> None:
    """Merge typed response rows into the maintained tables, as batch number ``batch_id``.

    Numbers must grow; only the latest batch may run again.
    """
    new = cut_lineage(prepare.latest_versions(typed_rows.select(*STATE_COLUMNS)))
    old, current = replace_versions(spark, new, tables, batch_id)
    added, replaced = changed_ratings(new, old)
    changes = cut_lineage(weekly_changes(added, replaced))
    changes.write.mode("overwrite").parquet(batch_part(tables.changes, batch_id))
    if tables.with_sketches:
        month_sketches(typed_rows, added, replaced).write.mode("overwrite").parquet(batch_part(tables.sketches, batch_id))
    current.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part") \
        .parquet(tables.current)

    stores = changes.select(*_STORE).distinct()
    totals = earlier_batches(spark, tables.changes, batch_id, changes.schema).unionByName(changes) \
        .join(stores, "store_id", "left_semi")
    series = S.series_from_totals(S.regroup_totals(totals, _STORE).where("n_obs > 0"), _STORE, "weekly")
    # A store that has lost all its ratings keeps one row without a period, which replaces its old rows.
    (stores.join(series, "store_id", "left").repartition(*_STORE).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*_STORE).parquet(tables.series))


def read_series(spark: SparkSession, tables: SeriesTables) -> DataFrame:
    """The maintained per-store weekly series."""
    return spark.read.parquet(tables.series).where("period is not null").select(
        F.col("store_id").cast("bigint").alias("store_id"), *S.SERIES_COLUMNS)


def read_current(spark: SparkSession, tables: SeriesTables) -> DataFrame:
    """The newest version of every response that has arrived."""
    return spark.read.parquet(tables.current).select(*STATE_COLUMNS)
