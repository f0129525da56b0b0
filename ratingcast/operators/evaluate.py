"""Model-evaluation operators: split, candidate grids, future frames, scoring and selection.

All of these work on per-series tables (one row per key and period, or per
key and candidate), which are tiny next to the rating rows, so each is a
window or aggregate partitioned by the series keys.  Candidate specifications
are a fixed, small literal table, broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingcast.config import (DEFAULT_REGRESSOR_SETS, MIN_PERIODS, REGRESSOR_SETS,
                               REGRESSORS, SEASONAL_PERIOD, SHARE_COLUMNS, TRAIN_FRACTION,
                               TREND_BAND, TREND_DOWN, TREND_STABLE, TREND_UP, check_frequency)
from ratingcast.functions.coerce import clip_score
from ratingcast.functions.periods import add_periods
from ratingcast.operators.series import series_means


@dataclass(frozen=True)
class OrderSpec:
    """A seasonal ARIMA order (p, d, q) x (P, D, Q, s); ``seasonal`` orders need 3s train rows."""
    p: int
    d: int
    q: int
    sp: int = 0
    sd: int = 0
    sq: int = 0
    s: int = 0

    @property
    def seasonal(self) -> bool:
        return self.s > 0

    def label(self) -> str:
        return f"SARIMAX({self.p}, {self.d}, {self.q})x({self.sp}, {self.sd}, {self.sq}, {self.s})"


def default_orders(frequency: str) -> list[OrderSpec]:
    """The candidate orders: ARMA(1,1), ARIMA(1,1,1) and ARMA(1,1) with a seasonal AR term."""
    s = SEASONAL_PERIOD[check_frequency(frequency)]
    return [OrderSpec(1, 0, 1), OrderSpec(1, 1, 1), OrderSpec(1, 0, 1, 1, 0, 0, s)]


def chronological_split(series: DataFrame, keys: Sequence[str] = (),
                        min_periods: int = MIN_PERIODS,
                        train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Series rows of long-enough series, flagged 'train' for the first floor(0.8 n) periods."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = series.select("*", n.alias("n_periods")).filter(F.col("n_periods") >= min_periods)
    n_train = F.floor(F.col("n_periods") * train_fraction)
    return out.withColumn("split", F.when(F.col("t") < n_train, "train").otherwise("test"))


def series_lengths(series: DataFrame, keys: Sequence[str] = (),
                   train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Periods per series, given by its periods or its runs, and its training length."""
    n = F.sum("n_periods") if "n_periods" in series.columns else F.count(F.lit(1))
    return series.groupBy(*keys).agg(n.alias("n_periods")).withColumn(
        "n_train", F.floor(F.col("n_periods") * train_fraction).cast("bigint"))


def _spec_table(spark: SparkSession, frequency: str, set_names: Sequence[str],
                available: Sequence[str]) -> DataFrame:
    """Literal table of (ordinal, set name, order, regressors) in enumeration order.

    Each set is cut to the ``available`` columns, and a set equal to an earlier
    one is dropped.
    """
    sets = dict(REGRESSOR_SETS)
    rows, seen, ordinal = [], set(), 0
    for name in set_names:
        cols = tuple(c for c in sets[name] if c in available)
        if cols in seen:
            continue
        seen.add(cols)
        for o in default_orders(frequency):
            rows.append((ordinal, name, f"{o.label()} - {name}", o.p, o.d, o.q, o.sp, o.sd, o.sq,
                         o.s, list(cols)))
            ordinal += 1
    schema = ("ordinal int, set_name string, model string, p int, d int, q int, sp int, sd int, "
              "sq int, s int, regressors array<string>")
    return spark.createDataFrame(rows, schema)


def candidate_grid(lengths: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly",
                   set_names: Sequence[str] = DEFAULT_REGRESSOR_SETS,
                   available: Sequence[str] = REGRESSORS,
                   min_periods: int = MIN_PERIODS) -> DataFrame:
    """The seasonal ARIMA candidates each long-enough series qualifies for, numbered from 1.

    A seasonal order needs at least three seasons of training rows.
    """
    specs = _spec_table(lengths.sparkSession, frequency, set_names, available)
    eligible = lengths.filter(F.col("n_periods") >= min_periods)
    grid = eligible.crossJoin(F.broadcast(specs)).filter(
        (F.col("s") == 0) | (F.col("n_train") >= F.col("s") * 3))
    cid = F.row_number().over(Window.partitionBy(*keys).orderBy("ordinal"))
    return grid.select(*keys, cid.cast("int").alias("candidate_id"), "set_name", "model",
                       F.lit("sarimax").alias("family"), "p", "d", "q", "sp", "sd", "sq", "s",
                       "regressors", "n_train", "n_periods")


def last_rows(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The last period of each series with its score and regressors."""
    cols = ["period", "score_filled", *REGRESSORS]
    last = series.groupBy(*keys).agg(F.max_by(F.struct(*cols), "period").alias("_l"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def future_frame(series: DataFrame, keys: Sequence[str] = (), horizon: int = 12,
                 frequency: str = "weekly") -> DataFrame:
    """The next ``horizon`` period labels per series, regressors frozen at their last values."""
    last = last_rows(series, keys)
    steps = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        add_periods("period", "step", frequency).alias("period"),
                        F.col("n_obs").cast("double").alias("n_obs"), *SHARE_COLUMNS)


def mean_forecast(runs: DataFrame, future: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Historical-mean baseline: the mean filled score of a series' runs repeated over the future periods."""
    from ratingcast.operators.profile import null_safe_join
    j = null_safe_join(future.select(*keys, "step", "period"), series_means(runs, keys), keys)
    return j.select(*keys, "step", "period", clip_score("mean_score").alias("predicted"))


def trend_label(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = (),
                band: float = TREND_BAND) -> DataFrame:
    """Label the outlook from the last filled score and the final forecast value."""
    from ratingcast.operators.profile import null_safe_join
    last = series.groupBy(*keys).agg(F.max_by("score_filled", "period").alias("last_score"))
    final = forecast.groupBy(*keys).agg(F.max_by("predicted", "period").alias("final_forecast"))
    j = null_safe_join(last, final, keys)
    diff = F.col("final_forecast") - F.col("last_score")
    trend = (F.when(diff > band, TREND_UP).when(diff < -band, TREND_DOWN)
             .when(diff.isNotNull(), TREND_STABLE))
    return j.select(*keys, "last_score", "final_forecast", diff.alias("diff"),
                    trend.alias("trend"))


# The simple stand-in candidates: (id, name, what they predict).
BASELINE_CANDIDATES = ((1, "mean"), (2, "last"), (3, "last_plus_5"))


def _baseline_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: the three simple candidates' constant predictions from ``rows``."""
    stats = rows.groupBy(*keys).agg(F.avg("score_filled").alias("_mean"),
                                    F.max_by("score_filled", "t").alias("_last"))
    cands = F.array(*[F.struct(F.lit(i).alias("candidate_id"), F.lit(n).alias("model"))
                      for i, n in BASELINE_CANDIDATES])
    out = stats.select(*keys, "_mean", "_last", F.explode(cands).alias("_c"))
    raw = (F.when(F.col("_c.candidate_id") == 1, F.col("_mean"))
           .when(F.col("_c.candidate_id") == 2, F.col("_last"))
           .otherwise(F.col("_last") + 5))
    return out.select(*keys, F.col("_c.candidate_id").alias("candidate_id"),
                      F.col("_c.model").alias("model"), raw.alias("raw"))


def baseline_holdout_predictions(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clipped test-block predictions of the mean, last and last-plus-5 candidates."""
    from ratingcast.operators.profile import null_safe_join
    values = _baseline_values(split.filter(F.col("split") == "train"), keys)
    test = split.filter(F.col("split") == "test").select(*keys, "period",
                                                          F.col("score_filled").alias("actual"))
    j = null_safe_join(test, values, keys)
    return j.select(*keys, "candidate_id", "model", "period", "actual", "raw",
                    clip_score("raw").alias("predicted"))


def forecast_metrics(predictions: DataFrame, keys: Sequence[str] = (), zero: float = 0.0) -> DataFrame:
    """MAE, MSE, RMSE and R-squared per candidate over its test rows.

    R-squared is 1 - SSE/SST (negative when worse than the mean); with constant
    actuals it is 1 for a perfect fit and 0 otherwise.  Sums of squares up to ``zero`` count as 0.
    """
    e = F.col("actual") - F.col("predicted")
    m = predictions.groupBy(*keys, "candidate_id", "model").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"), F.sum(e * e).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") <= zero, F.when(F.col("_sse") <= zero, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return m.select(*keys, "candidate_id", "model", "n_test", "mae", "mse",
                    F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def leaderboard(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Candidates ranked by ascending RMSE per series; ties go to the earlier candidate."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("rmse", "candidate_id"))
    extra = [c for c in metrics.columns if c not in (*keys, "candidate_id", "model", "mae", "mse",
                                                     "rmse", "r2")]
    return metrics.select(*keys, rank.cast("int").alias("rank"), "candidate_id", "model",
                          "mae", "mse", "rmse", "r2", *extra)


def best_model(board: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each series' winning candidate (rank 1)."""
    return board.filter(F.col("rank") == 1).drop("rank")


def earliest_best(metrics: DataFrame, keys: Sequence[str] = (), within: float = 1e-9) -> DataFrame:
    """Each series' first candidate whose RMSE is the lowest, give or take rounding errors."""
    lowest = F.min("rmse").over(Window.partitionBy(*keys))
    near = metrics.select(*keys, "candidate_id", (F.col("rmse") - lowest).alias("_above"))
    return near.where(F.col("_above") < within).groupBy(*keys).agg(F.min("candidate_id").alias("candidate_id"))


def holdout_comparison(predictions: DataFrame, best: DataFrame,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Actual against the winner's clipped prediction for every test period."""
    from ratingcast.operators.profile import null_safe_join
    j = null_safe_join(predictions, best.select(*keys, "candidate_id"), [*keys, "candidate_id"])
    return j.select(*keys, "period", "model", "actual", "predicted")


def baseline_forecast(series: DataFrame, best: DataFrame, future: DataFrame,
                      keys: Sequence[str] = ()) -> DataFrame:
    """Refit each series' winning simple candidate on the full series and forecast."""
    from ratingcast.operators.profile import null_safe_join
    values = _baseline_values(series, keys)
    chosen = null_safe_join(values, best.select(*keys, "candidate_id"), [*keys, "candidate_id"])
    fc = null_safe_join(future.select(*keys, "step", "period"), chosen, keys)
    fc = fc.select(*keys, "step", "period", "model", clip_score("raw").alias("predicted"))
    trend = trend_label(series, fc, keys).select(*keys, "trend")
    return null_safe_join(fc, trend, keys).select(*keys, "step", "period", "model", "predicted",
                                                  "trend")


def eligibility(lengths: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly",
                min_periods: int = MIN_PERIODS, n_sets: int = len(DEFAULT_REGRESSOR_SETS)
                ) -> DataFrame:
    """Per series: length, a status, train and test sizes and the candidate count."""
    s = SEASONAL_PERIOD[check_frequency(frequency)]
    ok = F.col("n_periods") >= min_periods
    n_orders = F.when(F.col("n_train") >= 3 * s, 3).otherwise(2)
    return lengths.select(
        *keys, "n_periods", F.when(ok, "eligible").otherwise("too_short").alias("status"),
        F.when(ok, F.col("n_train")).alias("n_train"),
        F.when(ok, F.col("n_periods") - F.col("n_train")).alias("n_test"),
        F.when(ok, n_orders * n_sets).cast("int").alias("n_candidates"))
