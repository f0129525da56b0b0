"""Profiles from monthly sketches stay within their error bounds, also after ratings were replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingcast.plans.incremental_jobs import yearly_fences_by_store
from ratingcast.plans.inputs import clean_rows, typed_rows
from ratingcast.streaming.sketches import month_sketches, profile_from_sketches


def _assert_rank(scores: list[float], found: float, fraction: float, within: float) -> None:
    """``found`` is a score whose ranks come within ``within`` of the rank sought."""
    sought = -(-len(scores) * fraction // 1)
    low, high = sum(s < found for s in scores) + 1, sum(s <= found for s in scores)
    assert found in scores and low - within <= sought <= high + within


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_yearly_profiles_match_the_rows(spark, sf001, odd, which):
    folder = sf001 if which == "sf" else odd
    got = {(r.store_id, r.year): r for r in yearly_fences_by_store(spark, folder).collect()}
    year = F.year("ts").alias("year")
    times = typed_rows(spark, folder, ["store_id", "ts"]).where("ts is not null").groupBy("store_id", year).agg(
        F.count("*").alias("n"), F.count_distinct("ts").alias("times")).collect()
    assert {k: r.n_rows for k, r in got.items()} == {(r.store_id, r.year): r.n for r in times}
    assert all(abs(got[r.store_id, r.year].approx_distinct_timestamps - r.times) <= 0.05 * r.times for r in times)
    scores = {(r.store_id, r.year): r.scores for r in clean_rows(spark, folder, ["store_id", "ts", "score"])
              .groupBy("store_id", year).agg(F.collect_list("score").alias("scores")).collect()}
    for key, row in got.items():
        mine = scores.get(key, [])
        assert row.n_clean == len(mine)
        for fraction, found in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            if mine:
                _assert_rank(mine, found, fraction, 0.01 * len(mine))
            else:
                assert found is None


def test_replaced_scores_are_subtracted(spark):
    at = "timestamp_ntz'2024-05-01 10:00:00' + make_dt_interval(0, 0, cast(id % 40000 as int)) as ts"
    added = spark.range(60000).selectExpr("1 as store_id", at, "1 + (id % 9001) / 1000 as score")
    replaced = added.where("score < 4")
    sketches = month_sketches(added, added, replaced)
    row = profile_from_sketches(sketches.unionByName(month_sketches(added, added.limit(0), added.limit(0)))).first()
    left = [r.score for r in added.where("score >= 4").collect()]
    assert row.n_clean == len(left) and row.n_rows == 120000
    assert abs(row.approx_distinct_timestamps - 40000) <= 2000
    for fraction, found in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        rank = sum(s <= found for s in left)
        assert abs(rank - fraction * len(left)) <= 0.01 * 60000
