"""Jobs that combine others: the cleaning report, forecasts by frequency, and forecast tracking."""

from __future__ import annotations

import pytest

from ratingcast.plans import evaluate_jobs as E
from ratingcast.plans import prepare_jobs as P
from ratingcast.plans import series_jobs as S
from tests.conftest import normalized


def test_cleaning_report_replaces_its_tables(spark, odd, tmp_path):
    first = P.cleaning_report(spark, odd, str(tmp_path)).collect()
    assert P.cleaning_report(spark, odd, str(tmp_path)).collect() == first
    clean, excluded = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean_ratings", "quarantine"))
    assert normalized(clean.collect()) == normalized(P.clean_ratings(spark, odd).collect())
    assert normalized(excluded.collect()) == normalized(P.excluded_rows_quarantine(spark, odd).collect())
    assert first[0].kept == clean.count() and first[0].excluded == excluded.count()
    assert first[0].loaded == P.current_responses(spark, odd).count()
    assert first[0].delivered == P.typed_responses(spark, odd).count()


def test_forecasts_by_frequency(spark, sf001):
    found = E.baseline_forecast_by_frequency(spark, sf001).cache()
    weekly = found.where("frequency = 'weekly'").drop("frequency").collect()
    assert normalized(weekly) == normalized(E.baseline_forecast_by_store(spark, sf001).collect())
    steps = {r.frequency: r.n for r in found.groupBy("frequency").agg({"step": "max"}).toDF("frequency", "n").collect()}
    assert steps == {"daily": 30, "weekly": 12, "monthly": 6}
    for wrong in ({"hourly": 12}, {"weekly": 3}, {"weekly": 61}):
        with pytest.raises(ValueError):
            E.baseline_forecast_by_frequency(spark, sf001, wrong)


def test_tracked_forecasts_meet_later_ratings(spark, sf001):
    tracked = {(r.store_id, r.period): r for r in E.forecast_tracking_by_store(spark, sf001).collect()}
    series = {(r.store_id, r.period): r for r in S.weekly_series_by_store(spark, sf001).collect()}
    assert any(r.n_obs for r in tracked.values())
    for key, row in tracked.items():
        week = series.get(key)
        assert row.n_obs == (week.n_obs if week else 0)
        assert row.actual == (pytest.approx(week.score_mean) if row.n_obs else None)


def test_channel_series_add_up(spark, sf001):
    by_channel = S.weekly_series_by_channel(spark, sf001).groupBy("period").agg({"n_obs": "sum"}).collect()
    total = {r.period: r.n_obs for r in S.weekly_series(spark, sf001).collect()}
    assert all(total.get(period, 0) == n for period, n in by_channel)
    assert sum(n for _, n in by_channel) == sum(total.values())


def test_sketches_stay_within_their_bounds(spark, sf001):
    from ratingcast.plans import profile_jobs as PR
    exact = {r.store_id: r for r in PR.box_stats_by_store(spark, sf001).collect()}
    medians = PR.approx_median_score_by_store(spark, sf001).collect()
    fences = {r.store_id: r for r in PR.approx_iqr_fences_by_store(spark, sf001).collect()}
    assert {r.store_id for r in medians} == set(fences) == set(exact)
    # Quantiles of a sketch are scores that occur, so they differ from interpolated ones by less than a step of the scale.
    assert all(abs(r.approx_median - exact[r.store_id].median) <= 1 for r in medians if r.n_clean > 20)
    assert all(abs(r.q1 - exact[k].q1) <= 1 and abs(r.q3 - exact[k].q3) <= 1 for k, r in fences.items() if r.n_clean > 20)
    stamps = {r.store_id: r.distinct_timestamps for r in PR.time_coverage_by_store(spark, sf001).collect()}
    for r in PR.approx_distinct_timestamps_by_store(spark, sf001).collect():
        assert abs(r.approx_distinct_timestamps - stamps[r.store_id]) <= max(2, 0.05 * stamps[r.store_id])
