"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest id it is connected to.

    ``edges`` has the bigint columns ``a`` and ``b``.  Returns ``vertex`` and
    ``component``, one row per vertex that has an edge to another one.

    In each round every vertex joins the neighbour (or itself) that comes first
    in a pseudo-random order, and the edges between the joined vertices go on to
    the next round.  A constant share of the vertices vanishes each time, so
    long chains take few rounds too.  Each round is one grouped minimum and two
    joins on vertex ids; nothing but the number of edges left reaches the driver.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").distinct())
    rounds = []
    while not edges.isEmpty():
        order = F.xxhash64(F.lit(len(rounds)), "b")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = cut_lineage(
            both.groupBy(F.col("a").alias("vertex"))
            .agg(F.min(F.struct(order.alias("place"), "b")).alias("first"))
            .select("vertex", F.when(F.xxhash64(F.lit(len(rounds)), "vertex") < F.col("first.place"),
                                     F.col("vertex")).otherwise(F.col("first.b")).alias("target")))
        rounds.append(joined)
        left = joined.select(F.col("vertex").alias("a"), F.col("target").alias("to_a"))
        right = joined.select(F.col("vertex").alias("b"), F.col("target").alias("to_b"))
        edges = cut_lineage(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct())
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    labels = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("vertex").alias("target"), F.col("target").alias("next"))
        labels = labels.join(step, "target", "left").select(
            "vertex", F.coalesce("next", "target").alias("target"))
    labels = cut_lineage(labels)
    smallest = labels.groupBy("target").agg(F.min("vertex").alias("component"))
    return labels.join(smallest, "target").select("vertex", "component")
