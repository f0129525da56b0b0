"""Constants of the rating domain, used as parameter defaults across the library."""

from __future__ import annotations

# The four valid sales-channel codes, in the fixed order used for share columns.
VALID_CHANNELS: tuple[str, ...] = ("WA", "PRE", "TEL", "MAIL")

# Channel share columns of a series, one per valid channel, same order.
SHARE_COLUMNS: tuple[str, ...] = ("share_wa", "share_pre", "share_tel", "share_mail")

# The five regressors models may use: period volume and the channel mix.
REGRESSORS: tuple[str, ...] = ("n_obs",) + SHARE_COLUMNS

# Inclusive bounds of a valid score.
SCORE_MIN = 1.0
SCORE_MAX = 10.0

# Supported series frequencies.
FREQUENCIES: tuple[str, ...] = ("daily", "weekly", "monthly")

# Seasonal period per frequency: a week of days, a month of weeks, a year of months.
SEASONAL_PERIOD = {"daily": 7, "weekly": 4, "monthly": 12}

# Default forecast horizon per frequency.
DEFAULT_HORIZON = {"daily": 30, "weekly": 12, "monthly": 6}
MIN_HORIZON, MAX_HORIZON = 4, 60

# Trailing moving-average widths, in periods.
MOVING_AVERAGE_WIDTHS: tuple[int, ...] = (3, 7, 30)

# Share of periods used for training; minimum series length for modelling.
TRAIN_FRACTION = 0.8
MIN_PERIODS = 12

# A forecast moving the score by more than this is labelled up or down.
TREND_BAND = 0.10

# Interquartile-range fence multiplier and histogram bin count.
IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 10

# Column names a rating CSV file must have (exact case).
REQUIRED_CSV_COLUMNS: tuple[str, ...] = ("fecha_enc_vent", "score", "canal_venta")

# Text tokens a CSV field is read as missing for (besides the empty field).
CSV_NA_TOKENS: tuple[str, ...] = ("NA", "N/A", "NULL", "None", "nan", "NaN")

# Named regressor sets, in enumeration order; names are shown in model labels.
REGRESSOR_SETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("sin variables externas", ()),
    ("volumen de encuestas", ("n_obs",)),
    ("canales de venta", SHARE_COLUMNS),
    ("volumen y canales", REGRESSORS),
)

# The two regressor sets of the default candidate grid.
DEFAULT_REGRESSOR_SETS: tuple[str, ...] = ("sin variables externas", "volumen y canales")

# Trend labels.
TREND_UP, TREND_DOWN, TREND_STABLE = "up", "down", "stable"


def check_frequency(frequency: str) -> str:
    """Return ``frequency`` if supported, else raise (unknown values never default silently)."""
    if frequency not in FREQUENCIES:
        raise ValueError(f"unknown frequency {frequency!r}; use one of {FREQUENCIES}")
    return frequency
