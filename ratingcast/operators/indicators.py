"""Monthly satisfaction indicators of the company and its zones, stores and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Means that differ by no more than this are equal; the rest is rounding.
EQUAL_MEANS = 1e-9


def member_months(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Ratings and their mean per level, member and month.

    ``zones`` has the zone of each ``store_id``; a store listed under several counts in each of them.  Ratings without
    a store or zone only lack in the levels that need them.
    """
    # Ratings are added up per store, channel and month first, so the levels are built from few rows.
    totals = clean.groupBy("store_id", "channel", F.last_day("ts").alias("period")).agg(
        F.count("*").alias("n"), F.sum("score").alias("total"))
    of_store = zones.where("zone is not null").groupBy("store_id").agg(F.collect_set("zone").alias("zones"))

    def member(level: str, name: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), name.alias("member"))

    members = F.concat(
        F.array(member("company", F.lit("all")), member("store", F.col("store_id").cast("string")), member("channel", F.col("channel"))),
        F.transform(F.coalesce("zones", F.array().cast("array<string>")), lambda zone: member("zone", zone)))
    return totals.join(of_store, "store_id", "left").select(F.explode(members).alias("m"), "period", "n", "total") \
        .where("m.member is not null").groupBy("m.level", "m.member", "period").agg(
            F.sum("n").alias("n_obs"), (F.sum("total") / F.sum("n")).alias("score_mean"))


def with_changes_and_ranks(months: DataFrame) -> DataFrame:
    """Add each mean's change since the month and the year before, and its rank from the lowest in its level."""
    number = F.year("period") * 12 + F.month("period")
    by_member = Window.partitionBy("level", "member").orderBy(number)

    def change(back: int):
        difference = F.col("score_mean") - F.first("score_mean").over(by_member.rangeBetween(-back, -back))
        return F.when(F.abs(difference) < EQUAL_MEANS, 0.0).otherwise(difference)

    lower = F.expr(f"count(*) over (partition by level, period order by score_mean "
                   f"range between unbounded preceding and {EQUAL_MEANS:.9f}D preceding)")
    return months.select("level", "member", "period", "n_obs", "score_mean", change(1).alias("change_month"),
                         change(12).alias("change_year"), (lower + 1).alias("rank_low"))
