"""Positions of rows in a sorted order, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.session import stored


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], position: str = "position",
                   size: str = "size") -> DataFrame:
    """Number the rows of every group from 0 in the given order, and add the group's number of rows.

    Rows are dealt by ranges of the sort order and sorted within each range; the sizes of the ranges before are
    then added up.  A group may therefore spread over any number of tasks, whatever share of all rows it holds.
    Nulls in ``keys`` form one group.  Rows that are equal in ``keys`` and ``order`` are numbered in any order.

    Spark reads ``df`` twice, first to choose the ranges: store it before if it is costly.
    """
    by = [*[F.col(k) for k in keys], *order]
    row = F.monotonically_increasing_id()
    placed = stored(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", row), "sorted-rows") \
        .withColumn("_range", F.shiftright("_row", 33))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*keys, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")) \
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_range").alias("_of_range"),
                (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                F.sum("_rows").over(Window.partitionBy(*keys)).alias(size))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys],
                  F.col("_range") == F.col("_of_range"))
    return placed.join(starts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(position), size)
