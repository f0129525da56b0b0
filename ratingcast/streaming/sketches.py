"""Score quartiles and distinct survey times of any span of months, from sketches that batches keep current.

Each batch writes per store and month a quantile sketch of the clean scores that it adds, one of those that it
replaces, and a sketch of distinct survey times.  A profile of any stores and months merges these few sketches
and reads no rating.  Quantile sketches can't forget, so replaced scores are subtracted when quartiles are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.config import IQR_MULTIPLIER

#: Size of quantile sketches (ranks are off by about 0.25 %) and of distinct counts, as a power of two (about 0.8 %).
QUANTILE_SIZE = 2000
DISTINCT_SIZE = 14
#: Scores that stand for a merged sketch, at equally spaced ranks.
POINTS = 500


def month_sketches(delivered: DataFrame, added: DataFrame, replaced: DataFrame) -> DataFrame:
    """Sketches per store and month (its last day) of one batch.

    ``delivered`` holds all typed rows, ``added`` and ``replaced`` clean versions of responses.  Rows without a
    survey time belong to no month; a missing store is a group of its own.
    """
    def part(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where("ts is not null").select(
            "store_id", F.last_day("ts").alias("month"), F.lit(kind).alias("kind"), "ts", "score")

    rows = part(delivered, "delivered").unionByName(part(added, "added")).unionByName(part(replaced, "replaced"))

    def of(kind: str, value: Column | str) -> Column:
        return F.when(F.col("kind") == kind, value if isinstance(value, Column) else F.col(value))

    return rows.groupBy("store_id", "month").agg(
        F.count(of("delivered", "ts")).alias("n_rows"),
        F.hll_sketch_agg(of("delivered", F.col("ts").cast("string")), DISTINCT_SIZE).alias("times"),
        *[column for kind in ("added", "replaced") for column in (
            F.count(of(kind, "score")).alias(f"n_{kind}"),
            F.kll_sketch_agg_double(of(kind, "score"), QUANTILE_SIZE).alias(kind))])


def _points(kind: str) -> Column:
    """Scores at equally spaced ranks of a sketch, each with the number of ratings that it stands for."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    weight = F.col(f"n_{kind}") / POINTS * (1 if kind == "added" else -1)
    scores = F.when(F.col(f"n_{kind}") > 0, F.kll_sketch_get_quantile_double(kind, ranks))
    return F.transform(F.coalesce(scores, F.array().cast("array<double>")),
                       lambda score: F.struct(score.alias("score"), weight.alias("weight")))


def _score_at(fraction: float) -> Column:
    """The first of the sorted ``points`` up to which the given fraction of ``n_clean`` ratings lies."""
    # Half a rating below the rank sought, so that rounding errors don't reach the next rating.
    sought = F.ceil(F.col("n_clean") * fraction) - 0.5
    start = F.struct(F.lit(0.0).alias("rank"), F.lit(None).cast("double").alias("score"))

    def add(state: Column, point: Column) -> Column:
        rank = state["rank"] + point["weight"]
        return F.struct(rank.alias("rank"), F.coalesce(state["score"], F.when(rank >= sought, point["score"])).alias("score"))

    return F.aggregate("points", start, add)["score"]


def profile_from_sketches(sketches: DataFrame, keys: Sequence[str] = ("store_id",), k: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles and fences of clean scores and the number of distinct survey times per ``keys``.

    The rank of a quartile is off by about 0.5 % of the ratings ever added, replaced ones included.  ``n_clean`` and
    ``n_rows`` are exact.  Groups without clean scores have null quartiles.
    """
    merged = sketches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("times")).alias("approx_distinct_timestamps"),
        *[column for kind in ("added", "replaced") for column in (
            F.sum(f"n_{kind}").alias(f"n_{kind}"), F.kll_merge_agg_double(kind, QUANTILE_SIZE).alias(kind))])
    # Equal scores sort by weight, so what was replaced is subtracted before a score can be chosen.
    points = merged.select(*keys, "n_rows", "approx_distinct_timestamps", (F.col("n_added") - F.col("n_replaced")).alias("n_clean"),
                           F.array_sort(F.concat(_points("added"), _points("replaced"))).alias("points"))
    out = points.select(*keys, "n_clean", _score_at(0.25).alias("q1"), _score_at(0.5).alias("median"),
                        _score_at(0.75).alias("q3"), "n_rows", "approx_distinct_timestamps")
    spread = F.col("q3") - F.col("q1")
    return out.select(*keys, "n_clean", "q1", "median", "q3", (F.col("q1") - k * spread).alias("lower"),
                      (F.col("q3") + k * spread).alias("upper"), "n_rows", "approx_distinct_timestamps")
