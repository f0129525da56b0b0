"""Data-quality and distribution profiles of typed or clean rating rows.

Most profiles depend only on a few columns, so they are computed from small
pre-aggregates instead of the rows: quality counters from counts per distinct
(ts, score, channel) triple, and quantiles, fences, whiskers and histograms
from counts per distinct score.  The big scan then shuffles only partial
aggregates, and a key holding a third of the rows costs no more than others.
Every function takes optional grouping ``keys``; grouping treats null as one
group, and joins between per-key results are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingcast.config import HISTOGRAM_BINS, IQR_MULTIPLIER
from ratingcast.functions.coerce import score_out_of_range, valid_channel
from ratingcast.operators.ranking import with_positions


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null; the keys appear once in the result."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def triple_counts(typed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row count per distinct (keys, ts, score, channel); null equals null."""
    return typed.groupBy(*keys, "ts", "score", "channel").agg(F.count(F.lit(1)).alias("c"))


def quality_summary(typed: DataFrame, keys: Sequence[str] = (), n_columns: bool = True) -> DataFrame:
    """Quality counters: rows, null cells, duplicate triples, invalid dates, scores, channels."""
    return quality_from_triples(triple_counts(typed, keys), keys, n_columns)


def quality_from_triples(triples: DataFrame, keys: Sequence[str] = (),
                         n_columns: bool = True) -> DataFrame:
    """Quality counters from row counts ``c`` per distinct (keys, ts, score, channel)."""
    c = F.col("c")
    nulls = (F.col("ts").isNull().cast("bigint") + F.col("score").isNull().cast("bigint")
             + F.col("channel").isNull().cast("bigint"))
    out = triples.groupBy(*keys).agg(
        F.sum(c).alias("n_rows"),
        F.sum(c * nulls).alias("null_cells"),
        (F.sum(c) - F.count(F.lit(1))).alias("duplicates"),
        F.sum(F.when(F.col("ts").isNull(), c).otherwise(0)).alias("invalid_dates"),
        F.sum(F.when(score_out_of_range("score"), c).otherwise(0)).alias("invalid_scores"),
        F.sum(F.when(~valid_channel("channel"), c).otherwise(0)).alias("invalid_channels"))
    cols = [*keys, "n_rows"] + (["n_columns"] if n_columns else []) + [
        "null_cells", "duplicates", "invalid_dates", "invalid_scores", "invalid_channels"]
    return out.withColumn("n_columns", F.lit(3)).select(*cols).fillna(0, [c for c in cols if c not in keys])


def duplicate_count(typed: DataFrame) -> DataFrame:
    """Rows, distinct (ts, score, channel) triples and the rows repeating an earlier triple."""
    return triple_counts(typed).agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("distinct_triples")) \
        .select(F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                "distinct_triples",
                (F.coalesce("n_rows", F.lit(0)) - F.col("distinct_triples")).alias("duplicates"))


def column_profile(raw: DataFrame) -> DataFrame:
    """Data dictionary: each column's 1-based position, SQL type name and null count."""
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(f.name).isNull()).alias(f"_c{i}")
                       for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("null_count"))
                     for i, f in enumerate(fields)])
    return counts.select(F.explode(rows).alias("r"), "_n").select(
        "r.position", "r.column_name", "r.data_type", "r.null_count",
        F.col("_n").alias("n_rows"))


def score_stats(typed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of non-null scores.

    Rows are first counted per distinct score, which are few however many rows there are.
    """
    s = F.col("score")
    counts = typed.groupBy(*keys, "score").agg(F.count("*").alias("c")).withColumn("_n", F.when(s.isNotNull(), F.col("c")))
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_scores"), (F.sum(s * F.col("c")) / F.sum("_n")).alias("mean"),
        F.percentile(s, 0.5, F.col("c")).alias("median"), F.min(s).alias("min"), F.max(s).alias("max"))


def channel_counts(typed: DataFrame) -> DataFrame:
    """Rows per channel value, ranked from the most frequent (ties by channel)."""
    counts = typed.groupBy("channel").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = with_positions(counts, (), [F.desc("n_rows"), F.asc("channel")])
    return ranked.select("channel", "n_rows", (F.col("position") + 1).cast("int").alias("rank"))


def channel_stats(typed: DataFrame) -> DataFrame:
    """Per channel value: count, mean, minimum and maximum of non-null scores."""
    s = F.col("score")
    return typed.groupBy("channel").agg(F.count(s).alias("n_scores"), F.avg(s).alias("mean"),
                                        F.min(s).alias("min"), F.max(s).alias("max"))


def time_coverage(typed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last survey date, distinct timestamps and distinct days per group.

    Distinct timestamps are found by one aggregate on (keys, ts); the
    distinct days are then counted over that much smaller result.
    """
    stamps = typed.filter(F.col("ts").isNotNull()).groupBy(*keys, "ts").agg(
        F.count(F.lit(1)).alias("c"))
    return stamps.groupBy(*keys).agg(
        F.to_date(F.min("ts")).alias("first_day"), F.to_date(F.max("ts")).alias("last_day"),
        F.count(F.lit(1)).alias("distinct_timestamps"),
        F.count_distinct(F.to_date("ts")).alias("distinct_days"))


def monthly_mean(typed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean score and row count per calendar month ('yyyy-MM'); months without rows are absent."""
    return (typed.filter(F.col("ts").isNotNull())
            .groupBy(*keys, F.date_format("ts", "yyyy-MM").alias("month"))
            .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_rows")))


def score_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Row count per distinct non-null (keys, score): the input of quantiles and histograms."""
    return df.filter(F.col("score").isNotNull()).groupBy(*keys, "score").agg(
        F.count(F.lit(1)).alias("cnt"))


def histogram(df: DataFrame, keys: Sequence[str] = (), bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over each group's observed score range, empty bins included.

    Bin b holds lower <= score < upper; the last bin is closed at the maximum.
    A constant group is widened by 0.5 on each side.
    """
    counts = score_counts(df, keys)
    # One row per group (a single row without keys), so no task has to hold all distinct scores.
    extremes = counts.groupBy(*keys).agg(F.min("score").alias("_lo0"), F.max("score").alias("_hi0"))
    ranged = null_safe_join(counts, extremes, keys).select(
        "*",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0"))
        .alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))
        .alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.least(F.floor((F.col("score") - F.col("lo")) * bins / width) + 1, F.lit(bins))
    per_bin = ranged.groupBy(*keys, "lo", "hi", b.cast("int").alias("bin")).agg(
        F.sum("cnt").alias("n"))
    # At most ``bins`` entries per group are gathered into one map.
    per_key = per_bin.groupBy(*keys, "lo", "hi").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_m"))
    grid = per_key.select(*keys, "lo", "hi", "_m",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / bins
    return grid.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * step).alias("upper"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("n"))


def _fences(q1: Column, q3: Column, k: float) -> list[Column]:
    iqr = q3 - q1
    return [iqr.alias("iqr"), (q1 - k * iqr).alias("lower"), (q3 + k * iqr).alias("upper")]


def iqr_fences(clean: DataFrame, keys: Sequence[str] = (), k: float = IQR_MULTIPLIER) -> DataFrame:
    """Linearly interpolated quartiles of clean scores and the fences q1 - k*iqr, q3 + k*iqr."""
    q = score_counts(clean, keys).groupBy(*keys).agg(
        F.sum("cnt").alias("n_clean"),
        F.percentile("score", F.array(F.lit(0.25), F.lit(0.75)), F.col("cnt")).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(*keys, "n_clean", q1.alias("q1"), q3.alias("q3"), *_fences(q1, q3, k))


def approx_iqr_fences(clean: DataFrame, keys: Sequence[str] = (), k: float = IQR_MULTIPLIER,
                      accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch (rank error about n/accuracy) and fences."""
    q = clean.filter(F.col("score").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.percentile_approx("score", [0.25, 0.75], accuracy).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(*keys, "n_clean", q1.alias("q1"), q3.alias("q3"), *_fences(q1, q3, k))


def approx_median(clean: DataFrame, keys: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Median score from a quantile sketch (rank error about n/accuracy)."""
    return clean.filter(F.col("score").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.percentile_approx("score", 0.5, accuracy).alias("approx_median"))


def approx_distinct_timestamps(typed: DataFrame, keys: Sequence[str] = (),
                               rsd: float = 0.01) -> DataFrame:
    """Rows with a timestamp and a HyperLogLog++ estimate of distinct timestamps per group."""
    return typed.filter(F.col("ts").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ts", rsd).alias("approx_distinct_timestamps"))


def box_stats(clean: DataFrame, keys: Sequence[str] = (), k: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles, median, whiskers (extreme scores inside the fences) and count beyond them."""
    counts = score_counts(clean, keys)
    q = counts.groupBy(*keys).agg(F.percentile(
        "score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("_q"))
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.select("*", *_fences(F.col("q1"), F.col("q3"), k))
    j = null_safe_join(counts, q, keys)
    inside = (F.col("score") >= F.col("lower")) & (F.col("score") <= F.col("upper"))
    return j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("score") >= F.col("lower"), F.col("score"))).alias("whisker_low"),
        F.max(F.when(F.col("score") <= F.col("upper"), F.col("score"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_beyond"))


def iqr_outliers(clean: DataFrame, fences: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Clean rows strictly outside their group's fences, with the fences.

    The fence table has one row per group; Spark's size check broadcasts it
    when it is small, otherwise both sides are shuffled (with skew-join
    splitting of a hot group).
    """
    f = fences.select(*keys, "lower", "upper")
    j = null_safe_join(clean, f, keys)
    return j.filter((F.col("score") < F.col("lower")) | (F.col("score") > F.col("upper")))


def outlier_counts(clean: DataFrame, fences: DataFrame, keys: Sequence[str],
                   frequency: str = "weekly") -> DataFrame:
    """Per group and period: clean rows, rows outside the fences and rows below the lower fence."""
    from ratingcast.functions.periods import period_label
    per = clean.groupBy(*keys, period_label("ts", frequency).alias("period"), "score").agg(
        F.count(F.lit(1)).alias("cnt"))
    j = null_safe_join(per, fences.select(*keys, "lower", "upper"), keys)
    low = F.col("score") < F.col("lower")
    out = low | (F.col("score") > F.col("upper"))
    return j.groupBy(*keys, "period").agg(
        F.sum("cnt").cast("bigint").alias("n_clean"),
        F.sum(F.when(out, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_outliers"),
        F.sum(F.when(low, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_low"))
