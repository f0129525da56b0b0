"""Twelve dirty rows worked by hand through typing, profiling, cleaning and resampling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingcast.operators import prepare
from ratingcast.operators import profile as P
from ratingcast.operators import series as S

ROWS = [
    ("2024-01-01", "8", " wa "),
    ("2024-01-01", "8", "WA"),
    ("2024-01-01", "5", "pre"),
    ("2024-01-04", "10", "TEL"),
    ("2024-01-07", "1", "mail"),
    ("2024-01-08", "7", "WA"),
    ("not-a-date", "9", "WA"),
    ("2024-01-02", "bad", "PRE"),
    ("2024-01-02", "11", "TEL"),
    ("2024-01-03", "6", "fax"),
    ("2024-01-03", "6", None),
    (None, "0", "WA"),
]


@pytest.fixture(scope="module")
def typed(spark):
    raw = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(ROWS)],
        "response_id bigint, fecha_enc_vent string, score string, canal_venta string")
    return prepare.typed(raw)


@pytest.fixture(scope="module")
def clean(typed):
    return prepare.clean(typed)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_quality_counters(typed):
    q = one(P.quality_summary(typed))
    assert q == {"n_rows": 12, "n_columns": 3, "null_cells": 3, "duplicates": 1,
                 "invalid_dates": 2, "invalid_scores": 2, "invalid_channels": 2}


def test_score_stats(typed):
    s = one(P.score_stats(typed))
    assert s["mean"] == pytest.approx(71 / 11)
    assert (s["median"], s["min"], s["max"], s["n_scores"]) == (7.0, 0.0, 11.0, 11)


def test_channel_counts_and_stats(typed):
    counts = {r.channel: (r.n_rows, r.rank) for r in P.channel_counts(typed).collect()}
    assert counts == {"WA": (5, 1), "PRE": (2, 2), "TEL": (2, 3), "FAX": (1, 4),
                      "MAIL": (1, 5), "NAN": (1, 6)}
    stats = {r.channel: r.n_scores for r in P.channel_stats(typed).collect()}
    assert stats["PRE"] == 1


def test_time_coverage(typed):
    c = one(P.time_coverage(typed))
    assert c == {"first_day": dt.date(2024, 1, 1), "last_day": dt.date(2024, 1, 8),
                 "distinct_timestamps": 6, "distinct_days": 6}


def test_cleaning_keeps_first_six(clean, typed):
    assert sorted(r.response_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
    audit = one(prepare.cleaning_audit(typed))
    assert (audit["loaded"], audit["kept"], audit["excluded"]) == (12, 6, 6)


def test_clean_histogram(clean):
    h = sorted(P.histogram(clean).collect(), key=lambda r: r.bin)
    assert [r.n for r in h] == [1, 0, 0, 0, 1, 0, 1, 2, 0, 1]
    assert h[0].lower == 1.0 and h[-1].upper == 10.0


def test_fences_box_and_outliers(clean):
    f = one(P.iqr_fences(clean))
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (5.5, 8.0, 1.75, 11.75)
    b = one(P.box_stats(clean))
    assert (b["median"], b["whisker_low"], b["whisker_high"], b["n_beyond"]) == (7.5, 5.0, 10.0, 1)
    out = P.iqr_outliers(clean, P.iqr_fences(clean)).collect()
    assert [r.score for r in out] == [1.0]


def test_weekly_and_monthly_resampling(clean):
    w = {r.period: (r.score_mean, r.n_obs) for r in S.build_series(clean, (), "weekly").collect()}
    assert w == {dt.date(2024, 1, 7): (6.4, 5), dt.date(2024, 1, 14): (7.0, 1)}
    m = S.build_series(clean, (), "monthly").collect()
    assert [(r.period, r.score_mean, r.n_obs) for r in m] == [(dt.date(2024, 1, 31), 6.5, 6)]


def test_daily_series_table(clean):
    got = sorted(S.build_series(clean, (), "daily").collect(), key=lambda r: r.period)
    expected = [
        # period day, mean, n, shares (wa, pre, tel, mail), filled, ma_3, ma_7
        (1, 7, 3, (2 / 3, 1 / 3, 0, 0), 7, 7, 7),
        (2, None, 0, (2 / 3, 1 / 3, 0, 0), 8, 7.5, 7.5),
        (3, None, 0, (2 / 3, 1 / 3, 0, 0), 9, 8, 8),
        (4, 10, 1, (0, 0, 1, 0), 10, 9, 8.5),
        (5, None, 0, (0, 0, 1, 0), 7, 26 / 3, 8.2),
        (6, None, 0, (0, 0, 1, 0), 4, 7, 7.5),
        (7, 1, 1, (0, 0, 0, 1), 1, 4, 46 / 7),
        (8, 7, 1, (1, 0, 0, 0), 7, 4, 46 / 7),
    ]
    assert len(got) == len(expected)
    for r, (day, mean, n, shares, filled, ma3, ma7) in zip(got, expected):
        assert r.period == dt.date(2024, 1, day)
        assert r.score_mean == (None if mean is None else pytest.approx(mean))
        assert r.n_obs == n and r.observed == (n > 0)
        assert (r.share_wa, r.share_pre, r.share_tel, r.share_mail) == pytest.approx(shares)
        assert r.score_filled == pytest.approx(filled)
        assert (r.ma_3, r.ma_7) == (pytest.approx(ma3), pytest.approx(ma7))
        assert r.t == day - 1 and r.weekday == dt.date(2024, 1, day).weekday()


def test_empty_input_gives_no_series(clean):
    empty = clean.filter(F.lit(False))
    out = S.build_series(empty, (), "weekly")
    assert out.count() == 0
    assert out.columns == list(S.SERIES_COLUMNS)
