"""Exact nearest vectors by inner product, selected with distributed score histograms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.session import cut_lineage, stored

BINS = 1024
#: Every candidate is sent once to each block of queries, so these are large; a task scores them in parts.
QUERY_BLOCK = 8192
SCORED_QUERIES = 1024
CANDIDATE_BLOCK = 8192
#: Products of smaller components than this are summed as floating-point numbers without rounding.
ORDINARY = 1 << 20
#: Scores beyond this count as this one.
HIGHEST = (1 << 63) - 1024

#: The same search over a table ``embeddings`` as SQL, for queries whose id is divisible by 50.
TOP_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS q FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), s AS (
  SELECT a.vec_id AS query_id, b.vec_id,
         CAST(list_sum([p[1] * p[2] FOR p IN list_zip(a.q, b.q)]) AS BIGINT) AS score
  FROM v a JOIN v b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id
)
SELECT query_id, CAST(row_number() OVER w AS INT) AS rank, vec_id, score FROM s
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY row_number() OVER w <= 5
"""


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components as whole numbers, ``floor(factor * x)``; null if the vector cannot take part in a search."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.greatest(F.floor(x.cast("double") * factor), F.lit(-HIGHEST))))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all pairs of rows, in the narrowest type of numbers that holds them."""
    bound = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if bound < 1 << 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if bound < 1 << 63:
        return left @ right.T
    return np.clip(left.astype(object) @ right.T.astype(object), -HIGHEST, HIGHEST).astype(np.int64)


def _scores(queries: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
    """Inner products of all pairs; a vector's product with itself gets the lowest value."""
    left, right = np.stack(queries["vector"].to_numpy()), np.stack(candidates["vector"].to_numpy())
    scores = np.empty((len(left), len(right)), dtype=np.int64)
    # Vectors with very large components are rare, and only their products need wider numbers.
    wide_left, wide_right = (np.abs(v).max(axis=1, initial=0) >= ORDINARY for v in (left, right))
    for rows in (~wide_left, wide_left):
        for columns in (~wide_right, wide_right):
            if rows.any() and columns.any():
                scores[np.ix_(rows, columns)] = _products(left[rows], right[columns])
    scores[queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy()[None, :]] = np.iinfo(np.int64).min
    return scores


def _in_parts(score_part, empty: dict):
    """Apply ``score_part`` to a few queries at a time, so that a block's scores never lie in memory together."""
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame(empty)
        return pd.concat([score_part(queries.iloc[at:at + SCORED_QUERIES], candidates)
                          for at in range(0, len(queries), SCORED_QUERIES)])
    return run


def _count(k: int):
    """Scores per histogram bin within each query's open range, from the highest down to the block's k-th score."""
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        scores = _scores(queries, candidates)
        top = -np.sort(-np.partition(scores, -k, axis=1)[:, -k:], axis=1) if scores.shape[1] > k else scores
        low, high, width = (queries[c].to_numpy()[:, None] for c in ("low", "high", "width"))
        row, at = np.nonzero((top >= low) & (top <= high))
        # Unsigned, since a range may be wider than the largest signed number.
        above = top[row, at].astype(np.uint64) - low[row, 0].astype(np.uint64)
        found = pd.DataFrame({"id": queries["id"].to_numpy()[row], "bin": (above // width[row, 0].astype(np.uint64)).astype(np.int64)})
        return found.value_counts(["id", "bin"]).rename("scores").reset_index()
    return _in_parts(run, {"id": [], "bin": [], "scores": []})


def _select(k: int):
    """The block's pairs from each query's k-th score upwards, k at most, ties to the smaller id."""
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        scores = _scores(queries, candidates)
        low = np.maximum(queries["low"].to_numpy(), np.iinfo(np.int64).min + 1)
        best = []
        for row, least in zip(scores, low, strict=True):
            high = np.flatnonzero(row >= least)
            best.append(high[np.argsort(~row[high], kind="stable")[:k]])
        row, at = np.repeat(np.arange(len(best)), [len(b) for b in best]), np.concatenate(best)
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[row], "vec_id": candidates["id"].to_numpy()[at],
                             "score": scores[row, at]})
    return _in_parts(run, {"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query`` holds.

    Components are scaled to whole numbers first (``scaled``), so scores are exact.  All rows but the query
    itself are candidates.  Queries and candidates are dealt into blocks, and each pair of blocks is scored by a
    matrix product in its own task.  Rounds of score histograms narrow the range that holds a query's k-th highest
    score down to that value; then only scores from there upwards leave the tasks.  Of one block, scores below its
    own k-th highest cannot matter and are not counted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; all candidates if there are fewer than ``k``.
    Equal scores are ordered by the smaller id.

    * Rows without an id, null vectors, and vectors with a null or non-finite component take no part.
    * Scores are exact up to ``HIGHEST`` on both sides of zero; those beyond count as equal to it.
    * Vectors are only compared with others of the same length.
    * Rows that repeat an id are repeated candidates, but never of that id's own query.
    """
    usable = vectors.select(F.col(id_column).cast("bigint").alias("id"), is_query.alias("asks"),
                            scaled(F.col(vector_column)).alias("vector")) \
        .where("id is not null and vector is not null and size(vector) > 0")
    usable = stored(usable, "vectors")
    sizes = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.expr(
        "aggregate(vector, 0D, (t, x) -> t + double(x) * x)"))).first()
    blocks, query_blocks = sizes[0] // CANDIDATE_BLOCK + 1, sizes[1] // QUERY_BLOCK + 1
    longest = float(sizes[2] or 0) ** 0.5
    candidates = usable.select(
        "id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = stored(usable.where("asks").dropDuplicates(["id"]).select("id", "vector"), "queries")
    cell = ["length", "block", "query_block"]  # of equal types on both sides, or equal cells would not meet

    def dealt(ranges: DataFrame) -> DataFrame:
        """The queries of these ranges, once for every block of candidates.

        They are copied after the join: stored copies take so little room that Spark would broadcast all of them.
        """
        return asked.join(ranges.hint("merge"), "id").select(
            "*", F.size("vector").alias("length"),
            F.pmod(F.xxhash64(F.lit("query"), "id"), F.lit(query_blocks)).cast("int").alias("query_block"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    length = F.sqrt(F.expr("aggregate(vector, 0D, (t, x) -> t + double(x) * x)"))
    reach = F.least(F.ceil(length * (longest * (1 + 1e-9)) + 1).cast("double"), F.lit(float(HIGHEST))).cast("bigint")
    width = F.expr(f"cast(ceil((cast(high as decimal(20, 0)) - low + 1) / {BINS}) as bigint)")
    ranges = cut_lineage(asked.select("id", (-reach).alias("low"), reach.alias("high"), F.lit(0).cast("bigint").alias("above"))
                         .withColumn("width", width))
    down = Window.partitionBy("id").orderBy(F.desc("bin"))
    while not ranges.where("high > low").isEmpty():
        counted = dealt(ranges.where("high > low")).groupBy(*cell).cogroup(candidates.groupBy(*cell)) \
            .applyInPandas(_count(k), "id bigint, bin bigint, scores bigint") \
            .groupBy("id", "bin").agg(F.sum("scores").alias("scores"))
        reached = counted.withColumn("total", F.sum("scores").over(down)).join(ranges, "id") \
            .where(F.col("above") + F.col("total") >= k) \
            .groupBy("id").agg(F.max(F.struct("bin", (F.col("total") - F.col("scores")).alias("passed"))).alias("hit"))
        low = F.col("low").cast("decimal(20, 0)") + F.col("hit.bin") * F.col("width").cast("decimal(20, 0)")
        high = F.when(F.col("hit").isNull(), F.col("low")).otherwise(F.least(low + F.col("width") - 1, F.col("high")).cast("bigint"))
        low = low.cast("bigint")
        ranges = cut_lineage(ranges.join(reached, "id", "left").select(
            "id", F.when((F.col("high") > F.col("low")) & F.col("hit").isNotNull(), low).otherwise(F.col("low")).alias("low"),
            F.when(F.col("high") > F.col("low"), high).otherwise(F.col("high")).alias("high"),
            (F.col("above") + F.coalesce("hit.passed", F.lit(0))).alias("above"))
            .withColumn("width", width))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return dealt(ranges).groupBy(*cell).cogroup(candidates.groupBy(*cell)) \
        .applyInPandas(_select(k), "query_id bigint, vec_id bigint, score bigint") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
