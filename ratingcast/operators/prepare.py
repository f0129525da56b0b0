"""Typing, de-versioning and cleaning of landing rows.

``typed`` keeps every delivered row (copies and later versions included) and
only parses text.  ``latest_versions`` keeps the newest delivery of each
response; ``clean`` keeps the rows usable for modelling.  Duplicates and
outliers are never removed by cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, NumericType, TimestampNTZType,
                               TimestampType)

from ratingcast.config import VALID_CHANNELS
from ratingcast.functions.coerce import (clean_predicate, normalize_channel, parse_score,
                                         parse_timestamp, score_out_of_range, valid_channel)

TYPED_COLUMNS = ("response_id", "received_at", "source", "store_id", "customer_id",
                 "product_code", "ts", "score", "channel")

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

# Names of the cleaning rules, in report order.
RULE_NAMES = ("no_ts", "no_score", "score_out_of_range", "bad_channel")


def rules() -> list[tuple[str, Column]]:
    """Cleaning rules in report order, each with the predicate a failing row meets."""
    preds = [F.col("ts").isNull(), F.col("score").isNull(), score_out_of_range("score"),
             ~valid_channel("channel")]
    return list(zip(RULE_NAMES, preds))


def typed(raw: DataFrame, keep_raw: bool = False, passthrough: Sequence[str] = ()) -> DataFrame:
    """Parse survey time, score and channel of raw landing rows; keep every row.

    Columns named in ``passthrough`` are kept as they are.

    With ``keep_raw`` the raw texts stay beside the typed values as
    ``raw_fecha``, ``raw_score`` and ``raw_channel``.
    """
    known = [c for c in ("response_id", "received_at", "source", "store_id",
                         "customer_id", "product_code") if c in raw.columns]
    cols = [F.col(c) for c in (*known, *passthrough)] + [
        parse_timestamp("fecha_enc_vent").alias("ts"),
        parse_score("score").alias("score"),
        normalize_channel("canal_venta").alias("channel"),
    ]
    if keep_raw:
        cols += [F.col("fecha_enc_vent").alias("raw_fecha"), F.col("score").alias("raw_score"),
                 F.col("canal_venta").alias("raw_channel")]
    return raw.select(*cols)


def latest_versions(df: DataFrame, key: str = "response_id",
                    order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (an upsert by arrival time).

    Rows equal in key and order are copies, so which one is kept does not
    matter; the result does not depend on row order or on repeats.  This is
    one aggregate on ``key`` with map-side partial aggregation, so repeated
    copies collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in others):
        # Fixed-width buffers let Spark hash-aggregate instead of sorting every row.
        latest = df.groupBy(key).agg(F.max(order).alias(order),
                                     *[F.max_by(c, order).alias(c) for c in others])
        return latest.select(*df.columns)
    latest = df.groupBy(key).agg(
        F.max(order).alias(order),
        F.max_by(F.struct(*others), order).alias("_row"))
    return latest.select(key, order, *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def channel_code(channel: Column | str = "channel") -> Column:
    """Valid channel as 1..4 in the fixed channel order, anything else 0 (a fixed-width value)."""
    c = F.col(channel) if isinstance(channel, str) else channel
    out = F.lit(0)
    for i, name in reversed(list(enumerate(VALID_CHANNELS, start=1))):
        out = F.when(c == name, F.lit(i)).otherwise(out)
    return out


def channel_name(code: Column | str = "channel_code") -> Column:
    """Inverse of ``channel_code``; 0 becomes the marker 'INVALID' (never a valid channel)."""
    c = F.col(code) if isinstance(code, str) else code
    out = F.lit("INVALID")
    for i, name in enumerate(VALID_CHANNELS, start=1):
        out = F.when(c == i, F.lit(name)).otherwise(out)
    return out


def clean(current: DataFrame) -> DataFrame:
    """Rows usable for modelling: ts and score present, 1 <= score <= 10, valid channel."""
    return current.filter(clean_predicate())


def failed_rules(df: DataFrame) -> Column:
    """Array of the names of the cleaning rules a row fails, in rule order."""
    return F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules()]),
                    lambda x: x.isNotNull())


def cleaning_audit(current: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows loaded, kept and excluded by cleaning, and rows failing each rule, per group."""
    keep = clean_predicate()
    aggs = [F.count(F.lit(1)).alias("loaded"), F.count_if(keep).alias("kept")]
    aggs += [F.count_if(pred).alias(name) for name, pred in rules()]
    out = current.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "loaded", "kept", (F.col("loaded") - F.col("kept")).alias("excluded"),
                      *RULE_NAMES)


def quarantine(current_with_raw: DataFrame) -> DataFrame:
    """Current rows that cleaning excludes, each with the rules it fails."""
    reasons = failed_rules(current_with_raw)
    return (current_with_raw.withColumn("reasons", reasons)
            .filter(F.size("reasons") > 0)
            .select("response_id", "store_id", "received_at", "raw_fecha", "raw_score",
                    "raw_channel", "reasons"))


def invalid_values(typed_with_raw: DataFrame) -> DataFrame:
    """Raw values that fail typing or validation, per source column, with row counts.

    One aggregate over (column, raw value) pairs; each row contributes at
    most three pairs, and map-side partial aggregation keeps the shuffle to
    distinct bad values.
    """
    s = F.col("score")
    bad = F.array(
        F.when(F.col("ts").isNull(), F.struct(F.lit("fecha_enc_vent").alias("column_name"),
                                               F.col("raw_fecha").alias("raw_value"))),
        F.when(s.isNull() | score_out_of_range(s),
               F.struct(F.lit("score").alias("column_name"), F.col("raw_score").alias("raw_value"))),
        F.when(~valid_channel("channel"),
               F.struct(F.lit("canal_venta").alias("column_name"),
                        F.col("raw_channel").alias("raw_value"))),
    )
    pairs = typed_with_raw.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("p"))
    return (pairs.groupBy(F.col("p.column_name").alias("column_name"),
                          F.col("p.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_rows")))
