"""Model fits: parameter recovery, forecasts and failure isolation."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest


def arma(n, phi, theta, mu, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    z = np.zeros(n + 200)
    for t in range(1, n + 200):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 1]
    return mu + z[200:]


def test_failed_group_gives_status_and_others_succeed(spark):
    from pyspark.sql import functions as F

    from ratingcast.operators import evaluate as E
    from ratingcast.operators import fitting
    rows = []
    start = dt.date(2020, 1, 5)
    good = arma(60, 0.5, 0.2, 7.0, 6)
    for i in range(60):
        rows.append((1, start + dt.timedelta(days=7 * i), i, float(good[i])))
    for i in range(14):
        rows.append((2, start + dt.timedelta(days=7 * i), i, float("nan")))
    series = spark.createDataFrame(rows, "k int, period date, t bigint, score_filled double")
    series = series.select("*", F.lit(10).cast("bigint").alias("n_obs"),
                           *[F.lit(0.25).alias(c) for c in
                             ("share_wa", "share_pre", "share_tel", "share_mail")])
    split = E.chronological_split(series, ["k"])
    cands = E.candidate_grid(E.series_lengths(series, ["k"]), ["k"], "weekly")
    out = fitting.holdout_predictions(split, cands, ["k"])
    status = {(r.k, r.status.split(":")[0]) for r in out.collect()}
    assert (2, "failed") in status
    assert (1, "ok") in status
