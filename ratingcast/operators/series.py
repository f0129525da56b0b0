"""Gap-free rating series with channel-mix, calendar and moving-average features.

Plan shape (for any number of series keys):

1. ``period_totals``: one aggregate of clean rows to (keys, period) sums and
   counts.  Map-side partial aggregation means the shuffle carries at most
   one row per (task, key, period), so a key holding a third of all rows
   costs no more than any other.  Totals can be re-aggregated to coarser
   keys (store -> zone) after a join with a small dimension table.
2. ``series_runs``: one shuffle of the small totals by ``keys``.  Each observed
   period learns the next observed one (``lead``), and so stands for a run: itself
   and the empty periods up to the next.  Lengths, means and last rows of series
   come from the runs in closed form, so a gap of a thousand years costs nothing.
3. ``series_from_runs``: each run emits its periods, so gaps are filled by a
   generator rather than a calendar join.  Empty periods carry the channel shares
   forward and take a linear interpolation by row position between their neighbours.
4. Trailing moving averages and the 0-based position follow from sums that each run
   keeps of the scores just before it, so the expanded periods need no sort.

The output columns follow the series schema below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.config import (MOVING_AVERAGE_WIDTHS, SHARE_COLUMNS, VALID_CHANNELS,
                               check_frequency)
from ratingcast.functions.periods import add_periods, period_label, periods_between

SERIES_COLUMNS = ("period", "score_mean", "n_obs", *SHARE_COLUMNS, "observed", "score_filled",
                  "t", "month", "quarter", "weekday",
                  *[f"ma_{w}" for w in MOVING_AVERAGE_WIDTHS])

_COUNT_COLUMNS = tuple(f"n_{c.lower()}" for c in VALID_CHANNELS)


def period_totals(clean: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly",
                  ts: str = "ts") -> DataFrame:
    """Score sum, row count and per-channel counts of clean rows per (keys, period)."""
    check_frequency(frequency)
    return (clean.groupBy(*keys, period_label(ts, frequency).alias("period"))
            .agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n_obs"),
                 *[F.count_if(F.col("channel") == c).alias(n)
                   for c, n in zip(VALID_CHANNELS, _COUNT_COLUMNS)]))


def regroup_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate period totals to coarser ``keys`` (sums of sums stay exact)."""
    return totals.groupBy(*keys, "period").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("n_obs").alias("n_obs"),
        *[F.sum(n).alias(n) for n in _COUNT_COLUMNS])


def series_runs(totals: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly") -> DataFrame:
    """A gap-free series as runs: one row per observed period, which also stands for the empty ones after it.

    ``n_periods`` is the length of the run and ``next_score`` the score at which the next one starts.  The last
    period of a series is always observed, so operators that need only a series' last row take its runs as well.
    """
    check_frequency(frequency)
    w = Window.partitionBy(*keys).orderBy("period")
    observed = totals.select(
        *keys, "period", (F.col("score_sum") / F.col("n_obs")).alias("score_filled"),
        F.col("n_obs").cast("bigint").alias("n_obs"),
        *[(F.col(n) / F.col("n_obs")).alias(s) for n, s in zip(_COUNT_COLUMNS, SHARE_COLUMNS)])
    return observed.select(
        "*", F.lead("score_filled").over(w).alias("next_score"),
        F.coalesce(periods_between("period", F.lead("period").over(w), frequency), F.lit(1)).alias("n_periods"))


def series_from_runs(runs: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly") -> DataFrame:
    """Expand runs into one row per period with all derived columns.

    Windows only run over the runs, which tell every period's position and what its moving averages need, so the
    many periods are neither sorted nor kept.
    """
    placed = with_scores_before(runs, keys)
    expanded = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("n_periods") - 1)).alias("_k"))
    first = F.col("_k") == 0
    dense = expanded.select(
        *keys,
        add_periods("period", "_k", frequency).alias("period"),
        F.when(first, F.col("score_filled")).alias("score_mean"),
        F.when(first, F.col("n_obs")).otherwise(F.lit(0).cast("bigint")).alias("n_obs"),
        *SHARE_COLUMNS,
        first.alias("observed"),
        F.when(first, F.col("score_filled"))
        .otherwise(_slope() * F.col("_k") + F.col("score_filled")).alias("score_filled"),
        (F.col("_begin") + F.col("_k")).cast("bigint").alias("t"),
        *[_trailing_mean(width).alias(f"ma_{width}") for width in MOVING_AVERAGE_WIDTHS])
    return dense.select(*keys, "period", "score_mean", "n_obs", *SHARE_COLUMNS, "observed", "score_filled", "t",
                        F.month("period").alias("month"), F.quarter("period").alias("quarter"),
                        F.weekday("period").alias("weekday"), *[f"ma_{w}" for w in MOVING_AVERAGE_WIDTHS])


def _slope() -> Column:
    """Linear interpolation by position between a run's start and the next observed period."""
    return (F.col("next_score") - F.col("score_filled")) / F.col("n_periods")


def with_scores_before(runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add to each run the position where it begins, and sums of the filled scores just before it.

    ``_sums_before`` has at place j the sum of the last j scores, as far as the widest moving average reaches.
    """
    reach = max(MOVING_AVERAGE_WIDTHS) - 1
    w = Window.partitionBy(*keys).orderBy("period")
    begun = runs.withColumn("_begin", F.coalesce(F.sum("n_periods").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    run = F.struct(F.col("_begin").alias("begin"), F.col("n_periods").alias("n"), F.col("score_filled").alias("score"),
                   F.coalesce(_slope(), F.lit(0.0)).alias("slope"))
    near = begun.withColumn("_runs", F.collect_list(run).over(w.rowsBetween(-reach, -1)))
    oldest = F.col("_begin") - reach
    scores = F.flatten(F.transform(
        F.filter("_runs", lambda r: r["begin"] + r["n"] > oldest),
        lambda r: F.transform(F.sequence(F.greatest(oldest - r["begin"], F.lit(0)), r["n"] - 1),
                              lambda k: r["slope"] * k + r["score"])))
    sums = F.aggregate(F.reverse(scores), F.array(F.lit(0.0)),
                       lambda found, score: F.array_append(found, F.element_at(found, -1) + score))
    return near.withColumn("_sums_before", sums).drop("_runs")


def _trailing_mean(width: int) -> Column:
    """Mean of the last ``width`` filled scores at place ``_k`` of a run; of all, if the series has fewer so far."""
    k = F.col("_k")
    own = F.least(k + 1, F.lit(width))
    line = own * F.col("score_filled") + F.coalesce(_slope() * (own * (2 * k - own + 1) / 2), F.lit(0.0))
    before = F.least(width - own, F.size("_sums_before") - 1)
    return (F.get("_sums_before", before) + line) / (own + before)


def series_from_totals(totals: DataFrame, keys: Sequence[str] = (),
                       frequency: str = "weekly") -> DataFrame:
    """Expand period totals into gap-free series with all derived columns."""
    return series_from_runs(series_runs(totals, keys, frequency), keys, frequency)


def build_series(clean: DataFrame, keys: Sequence[str] = (), frequency: str = "weekly",
                 ts: str = "ts") -> DataFrame:
    """Resample clean rows to a gap-free series per key (one row per period)."""
    return series_from_totals(period_totals(clean, keys, frequency, ts), keys, frequency)


def series_coverage(runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total, observed and interpolated periods per series, with its first and last period."""
    return runs.groupBy(*keys).agg(
        F.coalesce(F.sum("n_periods"), F.lit(0)).alias("periods"),
        F.count(F.lit(1)).alias("observed_periods"),
        F.coalesce(F.sum(F.col("n_periods") - 1), F.lit(0)).alias("interpolated_periods"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"))


def series_means(runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The mean filled score per series.

    The interpolated scores of a run lie on a line, so their sum follows from its two ends.
    """
    n, score = F.col("n_periods"), F.col("score_filled")
    total = n * score + F.coalesce((F.col("next_score") - score) * (n - 1) / 2, F.lit(0.0))
    return runs.groupBy(*keys).agg((F.sum(total) / F.sum(n)).alias("mean_score"))
