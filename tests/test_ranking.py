"""Positions within sorted groups equal those of Python's sort."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ratingcast.operators.ranking import with_positions


def test_positions_of_a_large_group_small_ones_and_nulls(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *range(50)]), k) for k in range(3000)]
    df = spark.createDataFrame(rows, "key string, value int, id int").repartition(7)
    got = with_positions(df, ["key"], [F.desc_nulls_last("value"), F.col("id")]).collect()
    groups = defaultdict(list)
    for key, value, number in rows:
        groups[key].append((value is None, -(value or 0), number))
    want = {number: (at, len(found)) for found in groups.values() for at, (*_, number) in enumerate(sorted(found))}
    assert {r["id"]: (r["position"], r["size"]) for r in got} == want


def test_positions_over_a_whole_table_and_an_empty_one(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v"))
    assert all(r["v"] == r["position"] and r["size"] == 1000 for r in with_positions(df, (), [F.col("v")]).collect())
    assert with_positions(df.limit(0), (), [F.col("v")]).count() == 0
