"""Column expressions that type raw rating text.

All parsing is done with built-in Spark expressions (no Python UDF), gated by
regular expressions so results never depend on the session's ANSI setting,
its time zone, or lenient casts (``try_cast`` alone would read ``'7d'`` as 7
and accept ``'NaN'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingcast.config import SCORE_MAX, SCORE_MIN, VALID_CHANNELS

# Leading or trailing Unicode white space (tab and no-break space included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Accepted survey-time shapes.
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DAY_FIRST_SHAPE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"

# A plain decimal number: optional sign, digits, optional fraction and exponent.
_NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_timestamp(c: Column | str) -> Column:
    """Survey text to ``timestamp_ntz``; null unless it is a real calendar date and time.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` and
    day-first ``dd/MM/yyyy``, with any four-digit year.
    """
    s = strip_space(c)
    iso = F.regexp_replace(s, _DAY_FIRST_SHAPE, "$3-$2-$1")
    shaped = s.rlike(_ISO_SHAPE) | s.rlike(_DAY_FIRST_SHAPE)
    return F.when(shaped, iso.try_cast("timestamp_ntz"))


def parse_score(c: Column | str) -> Column:
    """Score text to double; null unless the trimmed text is a plain decimal number."""
    s = strip_space(c)
    return F.when(s.rlike(_NUMBER_SHAPE), s.try_cast("double"))


def normalize_channel(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case; a missing channel becomes ``'NAN'``."""
    return F.coalesce(F.upper(strip_space(c)), F.lit("NAN"))


def valid_channel(channel: Column | str) -> Column:
    """True when the channel is exactly one of the valid codes."""
    return _col(channel).isin(*VALID_CHANNELS)


def score_out_of_range(score: Column | str) -> Column:
    """True for a non-null score outside the valid scale (null stays false)."""
    s = _col(score)
    return s.isNotNull() & ((s < SCORE_MIN) | (s > SCORE_MAX))


def clean_predicate(ts: Column | str = "ts", score: Column | str = "score",
                    channel: Column | str = "channel") -> Column:
    """The cleaning rule: timestamp and score present, score in range, valid channel."""
    s = _col(score)
    return (_col(ts).isNotNull() & s.isNotNull() & (s >= SCORE_MIN) & (s <= SCORE_MAX)
            & valid_channel(channel))


def clip_score(c: Column | str) -> Column:
    """Clamp a prediction to the score scale; null and NaN stay null (a failed prediction)."""
    p = _col(c)
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(SCORE_MIN)), F.lit(SCORE_MAX)))


def typed_columns(fecha: str = "fecha_enc_vent", score: str = "score",
                  canal: str = "canal_venta") -> list[Column]:
    """The three typed rating columns ``ts``, ``score``, ``channel`` from raw text columns."""
    return [parse_timestamp(fecha).alias("ts"), parse_score(score).alias("score"),
            normalize_channel(canal).alias("channel")]
