"""Indicators, comment terms and replayed forecasts against plain statements of the same figures."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same, duckdb_rows
from pyspark.sql import functions as F

from ratingcast.operators import comments as C
from ratingcast.plans import insight_jobs as J


@pytest.mark.parametrize("name", ["satisfaction_dashboard", "comment_term_scores"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_insights_equal_sql(spark, sf001, odd, name, which):
    folder = sf001 if which == "sf" else odd
    assert_same(getattr(J, name)(spark, folder), duckdb_rows(folder, getattr(J, f"{name.upper()}_SQL")))


def test_words_and_pairs_of_made_up_comments(spark):
    rows = [("¡MUY lento, muy LENTO!", 2.0), ("Niño  ñ ́ ok2", 8.0), ("...", 1.0), ("muy bien", 9.0), ("", 3.0)]
    said = spark.createDataFrame(rows, "text string, score double").select("score", C.words("text").alias("words"))
    got = {r.term: (r.n_comments, r.mean_score) for r in C.term_scores(said).collect()}
    assert got == {"muy": (2, 5.5), "lento": (1, 2.0), "muy lento": (1, 2.0), "lento muy": (1, 2.0), "bien": (1, 9.0),
                   "muy bien": (1, 9.0), "niño": (1, 8.0), "ñ": (1, 8.0), "ok2": (1, 8.0), "niño ñ": (1, 8.0),
                   "ñ ok2": (1, 8.0)}


def test_errors_by_lead_time_follow_from_the_issued_forecasts(spark, sf001, monkeypatch):
    issued = J.replayed_forecasts(spark, sf001, J.REPLAY_CUTOFFS[1:3])
    rows = issued.toPandas()
    assert (rows.groupby(["cutoff", "store_id"]).step.apply(sorted).map(lambda s: s == list(range(1, 13)))).all()
    assert rows.predicted.between(1, 10).all() and rows.cutoff.nunique() == 2
    monkeypatch.setattr(J, "replayed_forecasts", lambda *_: issued.where(F.col("step") != 12))
    for row in J.forecast_error_by_lead_time(spark, sf001).collect():
        mine = rows[(rows.step == row.step) & rows.actual.notna() & (rows.step != 12)]
        assert row.n_forecasts == len(mine)
        if len(mine):
            error, base = mine.predicted - mine.actual, mine.base - mine.actual
            assert row[2:] == pytest.approx((error.abs().mean(), np.sqrt((error ** 2).mean()),
                                             base.abs().mean(), np.sqrt((base ** 2).mean())))
        else:
            assert row[2:] == (None,) * 4


def test_a_store_listed_twice_counts_once_for_the_company(spark):
    import datetime as dt

    from ratingcast.operators.indicators import member_months
    clean = spark.createDataFrame([(1, dt.datetime(2024, 2, 3), 4.0, "WA"), (None, dt.datetime(2024, 2, 9), 8.0, "WA")],
                                  "store_id long, ts timestamp_ntz, score double, channel string")
    zones = spark.createDataFrame([(1, "Norte"), (1, "Norte"), (1, "Sur"), (2, None)], "store_id long, zone string")
    got = {(r.level, r.member): (r.n_obs, r.score_mean) for r in member_months(clean, zones).collect()}
    assert got == {("company", "all"): (2, 6.0), ("channel", "WA"): (2, 6.0), ("store", "1"): (1, 4.0),
                   ("zone", "Norte"): (1, 4.0), ("zone", "Sur"): (1, 4.0)}
