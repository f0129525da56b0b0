"""Calendar, parsing and evaluation edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingcast.functions.coerce import parse_score, parse_timestamp, normalize_channel
from ratingcast.operators import evaluate as E
from ratingcast.operators import prepare
from ratingcast.operators import series as S


def _clean(spark, rows):
    raw = spark.createDataFrame(rows, "fecha_enc_vent string, score string, canal_venta string")
    return prepare.clean(prepare.typed(raw))


def test_parsing_rules(spark):
    texts = ["2024-01-07", " 2024-01-07 10:11:12 ", "2024-01-07T10:11:12", "07/01/2024",
             "2021-02-30", "00/00/0000", "not-a-date", "", None, "2202-03-15", "2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 7, 10, 11, 12),
                   dt.datetime(2024, 1, 7, 10, 11, 12), dt.datetime(2024, 1, 7), None, None,
                   None, None, None, dt.datetime(2202, 3, 15), None]
    scores = ["7", " 9 ", "7.5", "1e1", "-1", "8,5", "7d", "NaN", "NA", "", None, "+3"]
    df = spark.createDataFrame([(t,) for t in scores], "s string")
    got = [r[0] for r in df.select(parse_score("s")).collect()]
    assert got == [7.0, 9.0, 7.5, 10.0, -1.0, None, None, None, None, None, None, 3.0]
    chans = [" wa ", "\tpre", "TEL ", None, "", "ｗａ", "W.A."]
    df = spark.createDataFrame([(t,) for t in chans], "s string")
    got = [r[0] for r in df.select(normalize_channel("s")).collect()]
    assert got == ["WA", "PRE", "TEL", "NAN", "", "ＷＡ", "W.A."]


def test_score_bounds_are_inclusive(spark):
    rows = [("2024-01-01", s, "WA") for s in ("1", "10", "0.99", "10.01")]
    assert sorted(r.score for r in _clean(spark, rows).collect()) == [1.0, 10.0]


def test_week_boundary(spark):
    rows = [("2024-01-07 23:59:59", "5", "WA"), ("2024-01-08 00:00:00", "6", "WA")]
    got = [r.period for r in S.build_series(_clean(spark, rows), (), "weekly")
           .orderBy("period").collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_month_gap_interpolates(spark):
    rows = [("2024-01-10", "4", "WA"), ("2024-03-05", "8", "PRE")]
    got = S.build_series(_clean(spark, rows), (), "monthly").orderBy("period").collect()
    assert [(r.period, r.score_filled, r.observed) for r in got] == [
        (dt.date(2024, 1, 31), 4.0, True), (dt.date(2024, 2, 29), 6.0, False),
        (dt.date(2024, 3, 31), 8.0, True)]
    # The empty month carries January's channel mix forward.
    assert (got[1].share_wa, got[1].share_pre) == (1.0, 0.0)


def test_single_channel_keeps_four_share_columns(spark):
    got = S.build_series(_clean(spark, [("2024-01-01", "5", "TEL")]), (), "daily").collect()
    assert [(r.share_wa, r.share_pre, r.share_tel, r.share_mail) for r in got] == [
        (0.0, 0.0, 1.0, 0.0)]


def test_future_frame_from_leap_day(spark):
    series = S.build_series(_clean(spark, [("2024-02-29", "5", "WA")]), (), "monthly")
    got = [r.period for r in E.future_frame(series, (), 4, "monthly").orderBy("step").collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31),
                   dt.date(2024, 6, 30)]


def _series_of_length(spark, n, key=1):
    start = dt.date(2024, 1, 7)
    rows = [(key, str(start + dt.timedelta(days=7 * i)), str(1 + i % 10), "WA") for i in range(n)]
    raw = spark.createDataFrame(rows, "k int, fecha_enc_vent string, score string, canal_venta string")
    return S.build_series(prepare.clean(prepare.typed(raw).withColumn("k", F.lit(key))), ["k"],
                          "weekly")


def test_split_lengths(spark):
    assert E.chronological_split(_series_of_length(spark, 11), ["k"]).count() == 0
    split = E.chronological_split(_series_of_length(spark, 12), ["k"]).groupBy("split").count()
    assert {r.split: r["count"] for r in split.collect()} == {"train": 9, "test": 3}


@pytest.mark.parametrize("n,expected", [(14, 4), (15, 6)])
def test_seasonal_candidate_needs_three_seasons(spark, n, expected):
    lengths = E.series_lengths(_series_of_length(spark, n), ["k"])
    assert E.candidate_grid(lengths, ["k"], "weekly").count() == expected


def test_metrics_and_clipping(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 3.0), (1, 3.0, 4.0), (2, 1.0, -3.0), (2, 5.0, 5.0),
            (2, 10.0, 14.0)]
    from ratingcast.functions.coerce import clip_score
    preds = spark.createDataFrame(rows, "candidate_id int, actual double, raw double") \
        .withColumn("model", F.lit("m")).withColumn("predicted", clip_score("raw"))
    m = {r.candidate_id: r for r in E.forecast_metrics(preds).collect()}
    assert (m[1].mae, m[1].mse, m[1].rmse, m[1].r2) == (1.0, 1.0, 1.0, pytest.approx(-0.5))
    assert (m[2].mae, m[2].r2) == (0.0, 1.0)


def test_trend_band_uses_double_subtraction(spark):
    series = spark.createDataFrame([(1, dt.date(2024, 1, 7), 8.0), (2, dt.date(2024, 1, 7), 1.0),
                                    (3, dt.date(2024, 1, 7), 8.0), (4, dt.date(2024, 1, 7), 8.0)],
                                   "k int, period date, score_filled double")
    fc = spark.createDataFrame([(1, dt.date(2024, 1, 14), 8.1), (2, dt.date(2024, 1, 14), 1.1),
                                (3, dt.date(2024, 1, 14), 7.75), (4, dt.date(2024, 1, 14), 8.25)],
                               "k int, period date, predicted double")
    got = {r.k: r.trend for r in E.trend_label(series, fc, ["k"]).collect()}
    assert got == {1: "stable", 2: "up", 3: "down", 4: "up"}


def test_versions_keep_latest(spark):
    rows = [(1, dt.datetime(2024, 1, 1), "5"), (1, dt.datetime(2024, 1, 3), "9"),
            (1, dt.datetime(2024, 1, 2), "7"), (2, dt.datetime(2024, 1, 1), "4"),
            (2, dt.datetime(2024, 1, 1), "4")]
    df = spark.createDataFrame(rows, "response_id bigint, received_at timestamp_ntz, score string")
    got = {r.response_id: r.score for r in prepare.latest_versions(df).collect()}
    assert got == {1: "9", 2: "4"}
