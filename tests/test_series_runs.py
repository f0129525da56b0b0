"""Series as runs: lengths, means and last rows without expanding gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingcast.config import FREQUENCIES
from ratingcast.operators import evaluate as E
from ratingcast.operators import series as S

# Made-up ratings: a store with a stray year, one with short gaps, and one with a single rating.
ROWS = [(1, "1900-03-01", 4.0, "WA"), (1, "2023-05-02", 9.0, "PRE"), (1, "2023-05-03", 2.0, "WA"),
        (2, "2023-01-31", 7.0, "TEL"), (2, "2023-02-28", 3.0, "WA"), (2, "2023-06-01", 10.0, "WA"),
        (3, "2024-02-29", 5.5, "MAIL")]


@pytest.mark.parametrize("frequency", FREQUENCIES)
def test_runs_give_what_the_expanded_series_gives(spark, frequency):
    rows = spark.createDataFrame([(k, dt.datetime.fromisoformat(d), s, c) for k, d, s, c in ROWS],
                                 "k int, ts timestamp_ntz, score double, channel string")
    runs = S.series_runs(S.period_totals(rows, ["k"], frequency), ["k"], frequency)
    series = S.series_from_runs(runs, ["k"], frequency).toPandas()
    coverage = {r.k: r for r in S.series_coverage(runs, ["k"]).collect()}
    means = {r.k: r.mean_score for r in S.series_means(runs, ["k"]).collect()}
    lengths = {r.k: r.n_periods for r in E.series_lengths(runs, ["k"]).collect()}
    last = {r.k: r for r in E.last_rows(runs, ["k"]).collect()}
    for k, one in series.groupby("k"):
        final = one.sort_values("period").iloc[-1]
        assert coverage[k][1:] == (len(one), one.observed.sum(), (~one.observed).sum(), one.period.min(), one.period.max())
        assert lengths[k] == len(one)
        assert means[k] == pytest.approx(one.score_filled.mean(), abs=1e-9)
        assert (last[k].period, last[k].score_filled, last[k].share_wa) == (final.period, final.score_filled, final.share_wa)
    assert set(coverage) == {1, 2, 3}


@pytest.mark.parametrize("frequency", FREQUENCIES)
def test_positions_and_moving_averages_need_no_sort_of_the_expanded_periods(spark, frequency):
    # Made-up ratings with gaps shorter and longer than the averages are wide.
    days = [0, 1, 2, 3, 10, 11, 40, 41, 43, 80, 200, 201, 202, 1500, 1501, 1502, *range(1510, 1560), 1600]
    rows = [(k, dt.datetime(2020, 1, 1) + dt.timedelta(days=d * (k + 1)), float((d * 7 + k) % 10 + 1), "WA")
            for k in range(3) for d in days[:None if k else 1]]
    totals = S.period_totals(spark.createDataFrame(rows, "k int, ts timestamp_ntz, score double, channel string"), ["k"], frequency)
    series = S.series_from_totals(totals, ["k"], frequency)
    plan = series._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[:plan.index("Generate")]
    for _, one in series.toPandas().groupby("k"):
        one = one.sort_values("period")
        assert one.t.tolist() == list(range(len(one)))
        for width in (3, 7, 30):
            want = one.score_filled.rolling(width, min_periods=1).mean()
            assert one[f"ma_{width}"].tolist() == pytest.approx(want.tolist(), abs=1e-9)


def test_lengths_and_means_have_no_generator_in_their_plan(spark, sf001):
    from ratingcast.plans import evaluate_jobs, profile_jobs
    for job in (profile_jobs.series_coverage_by_store, evaluate_jobs.forecast_eligibility_by_store):
        assert "Generate" not in job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_an_empty_series_has_no_periods(spark):
    rows = spark.createDataFrame([], "ts timestamp_ntz, score double, channel string")
    runs = S.series_runs(S.period_totals(rows))
    assert S.series_coverage(runs).collect() == [(0, 0, 0, None, None)]
    assert S.series_means(runs).select(F.col("mean_score").isNull()).collect() == [(True,)]
