"""Jobs for people who act on the ratings: indicators, causes of low scores, and how far forecasts can be trusted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.config import DEFAULT_HORIZON, MIN_PERIODS
from ratingcast.operators import comments as C
from ratingcast.operators import evaluate as E
from ratingcast.operators import forecast as FC
from ratingcast.operators import indicators as I
from ratingcast.operators import prepare
from ratingcast.operators import series as S
from ratingcast.plans.duckdb_sql import TYPED_CTE
from ratingcast.plans.inputs import clean_rows
from ratingcast.plans.series_jobs import runs_for
from ratingcast.session import cut_lineage, stored
from ratingcast.sources.landing import RESPONSE_COLUMNS, RESPONSES, read_stores, read_table

#: Past times at which forecasts are issued again.
REPLAY_CUTOFFS = ("2024-01-01 00:00:00", "2024-04-01 00:00:00", "2024-07-01 00:00:00", "2024-09-30 00:00:00")
_SERIES = ["cutoff", "store_id"]

SATISFACTION_DASHBOARD_SQL = f"""
WITH {TYPED_CTE}, rated AS (
  SELECT *, last_day(CAST(ts AS DATE)) AS period FROM clean),
zones AS (SELECT DISTINCT store_id, zone FROM stores WHERE zone IS NOT NULL),
member_rows AS (
  SELECT 'company' AS level, 'all' AS member, period, score FROM rated
  UNION ALL SELECT 'zone', zone, period, score FROM rated JOIN zones USING (store_id)
  UNION ALL SELECT 'store', CAST(store_id AS VARCHAR), period, score FROM rated WHERE store_id IS NOT NULL
  UNION ALL SELECT 'channel', channel, period, score FROM rated),
months AS (SELECT level, member, period, count(*) AS n_obs, avg(score) AS score_mean FROM member_rows GROUP BY ALL)
SELECT m.level, m.member, m.period, m.n_obs, m.score_mean,
  CASE WHEN abs(m.score_mean - a.score_mean) < 1e-9 THEN 0 ELSE m.score_mean - a.score_mean END AS change_month,
  CASE WHEN abs(m.score_mean - b.score_mean) < 1e-9 THEN 0 ELSE m.score_mean - b.score_mean END AS change_year,
  1 + (SELECT count(*) FROM months o WHERE o.level = m.level AND o.period = m.period
       AND o.score_mean < m.score_mean - 1e-9) AS rank_low
FROM months m
LEFT JOIN months a ON a.level = m.level AND a.member = m.member AND a.period = last_day(m.period - INTERVAL 1 MONTH)
LEFT JOIN months b ON b.level = m.level AND b.member = m.member AND b.period = last_day(m.period - INTERVAL 1 YEAR)"""

COMMENT_TERM_SCORES_SQL = rf"""
WITH {TYPED_CTE}, texts AS (SELECT DISTINCT response_id, received_at, comentario FROM survey_responses),
said AS (
  SELECT response_id, score, list_filter(regexp_extract_all(lower(comentario), '[\pL\p{{Nd}}\pM]+'),
                                         lambda w: regexp_matches(w, '[\pL\p{{Nd}}]')) AS words
  FROM clean JOIN texts USING (response_id, received_at)),
part AS (SELECT * FROM said WHERE len(words) > 0),
terms AS (
  SELECT response_id, score, unnest(words) AS term FROM part
  UNION SELECT response_id, score, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
  FROM part),
scored AS (SELECT term, count(*) AS n_comments, avg(score) AS mean_score FROM terms GROUP BY term),
overall AS (SELECT avg(score) AS mean, stddev_pop(score) AS spread FROM part),
compared AS (SELECT *, mean_score - mean AS d, CASE WHEN spread > 0 THEN d * sqrt(n_comments) / spread ELSE 0 END AS e
             FROM scored, overall)
SELECT term, n_comments, mean_score, CASE WHEN abs(d) < 1e-9 THEN 0 ELSE d END AS difference,
  CASE WHEN abs(e) < 1e-9 THEN 0 ELSE e END AS z
FROM compared"""


def satisfaction_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ratings, changes and ranks of the company, its zones, stores and channels, written as a table."""
    months = I.member_months(clean_rows(spark, folder, ["store_id", "ts", "score", "channel"]), read_stores(spark, folder))
    return stored(I.with_changes_and_ranks(months), "satisfaction-dashboard")


def comment_term_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pairs of the comments on current clean ratings, with the scores that go with them."""
    rows = read_table(spark, folder, RESPONSES)
    # Ratings with the comment's words travel through the removal of earlier versions as one row.
    typed = prepare.typed(rows.select(*RESPONSE_COLUMNS, "comentario"), passthrough=("comentario",))
    current = prepare.latest_versions(typed.select("response_id", "received_at", "ts", "score", "channel", "comentario"))
    said = prepare.clean(current).where("comentario is not null").select("score", C.words("comentario").alias("words"))
    return C.term_scores(stored(said, "comment-words"))


def replayed_forecasts(spark: SparkSession, folder: str, cutoffs: Sequence[str] = REPLAY_CUTOFFS) -> DataFrame:
    """Forecasts of every store's selected model at past cutoffs, written as a table beside what happened.

    Only rows that had arrived before a cutoff count for its forecasts.  Where no model can be fitted, the mean of the
    series stands in.  Weeks without ratings have no actual score.
    """
    horizon = DEFAULT_HORIZON["weekly"]
    runs = cut_lineage(reduce(DataFrame.unionByName, [
        runs_for(spark, folder, ["store_id"], "weekly", received_before=cutoff).withColumn("cutoff", F.lit(cutoff))
        for cutoff in cutoffs]))
    # All cutoffs are fitted in one stage, each store and cutoff being a series of its own.
    fitted = FC.auto_forecast(S.series_from_runs(runs, _SERIES, "weekly"), _SERIES, "weekly", horizon).forecast
    long_enough = E.series_lengths(runs, _SERIES).where(F.col("n_periods") >= MIN_PERIODS).select(*_SERIES)
    base = E.mean_forecast(runs, E.future_frame(runs, _SERIES, horizon, "weekly"), _SERIES).join(long_enough, _SERIES)
    totals = S.period_totals(clean_rows(spark, folder, ["store_id", "ts", "score", "channel"]), ["store_id"], "weekly")
    actual = totals.select("store_id", "period", (F.col("score_sum") / F.col("n_obs")).alias("actual"))
    return stored(base.withColumnRenamed("predicted", "base").join(
        fitted.select(*_SERIES, "step", "model", "predicted"), [*_SERIES, "step"], "left")
        .join(actual, ["store_id", "period"], "left").select(
            *_SERIES, "step", "period", F.coalesce("model", F.lit("mean")).alias("model"),
            F.coalesce("predicted", "base").alias("predicted"), "base", "actual"), "replayed-forecasts")


def forecast_error_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the models and of the mean forecast by weeks ahead, over all stores and past cutoffs."""
    scored = replayed_forecasts(spark, folder).where("actual is not null")
    errors = {"": F.col("predicted") - F.col("actual"), "base_": F.col("base") - F.col("actual")}
    by_step = scored.groupBy("step").agg(F.count("*").alias("n"), *[figure for name, e in errors.items() for figure in (
        F.avg(F.abs(e)).alias(f"{name}mae"), F.sqrt(F.avg(e * e)).alias(f"{name}rmse"))])
    steps = spark.range(1, DEFAULT_HORIZON["weekly"] + 1).select(F.col("id").cast("int").alias("step"))
    return steps.join(by_step, "step", "left").select(
        "step", F.coalesce("n", F.lit(0)).alias("n_forecasts"), "mae", "rmse", "base_mae", "base_rmse")
