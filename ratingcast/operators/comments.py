"""Which words of customers' comments go with low or high ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Differences below this are rounding errors.
NO_DIFFERENCE = 1e-9


def words(text: Column | str) -> Column:
    """The lower-cased words of a text: runs of letters, decimal digits and combining marks, but not marks alone."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}\p{M}]+)"), 1)
    return F.filter(runs, lambda run: run.rlike(r"[\p{L}\p{Nd}]"))


def term_scores(comments: DataFrame) -> DataFrame:
    """Words and pairs of successive words, with the mean score of the comments that hold them.

    ``comments`` has the arrays ``words`` and the ``score`` of each comment; it is read twice.  A comment counts once
    per term.  Comments without words take no part.  ``difference`` is the distance from the mean of all comments, and
    ``z`` that distance in standard errors.
    """
    comments = comments.where(F.size("words") > 0)
    overall = comments.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat_ws(" ", a, b))
    terms = comments.select("score", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    scored = terms.groupBy("term").agg(F.count("*").alias("n_comments"), F.avg("score").alias("mean_score"))

    def settled(value: Column) -> Column:
        return F.when(F.abs(value) < NO_DIFFERENCE, 0.0).otherwise(value)

    difference = F.col("mean_score") - F.col("mean")
    z = F.when(F.col("spread") > 0, difference * F.sqrt("n_comments") / F.col("spread")).otherwise(0.0)
    # The overall figures are a single row.
    return scored.crossJoin(F.broadcast(overall)).select(
        "term", "n_comments", "mean_score", settled(difference).alias("difference"), settled(z).alias("z"))
