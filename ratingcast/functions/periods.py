"""Calendar period expressions for daily, weekly and monthly series.

A day is labelled by its date, a Monday-to-Sunday week by its Sunday and a
month by its last day; a timestamp at any time of the label day belongs to
that period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingcast.config import check_frequency


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(ts: Column | str, frequency: str) -> Column:
    """The period label (a date) a timestamp belongs to."""
    check_frequency(frequency)
    d = F.to_date(_col(ts))
    if frequency == "daily":
        return d
    if frequency == "weekly":
        return F.date_add(d, F.lit(6) - F.weekday(d))
    return F.last_day(d)


def add_periods(period: Column | str, steps: Column | str | int, frequency: str) -> Column:
    """The label ``steps`` periods after ``period`` (``period`` must itself be a label)."""
    check_frequency(frequency)
    p = _col(period)
    k = F.lit(steps) if isinstance(steps, int) else _col(steps)
    if frequency == "daily":
        return F.date_add(p, k)
    if frequency == "weekly":
        return F.date_add(p, k * 7)
    # Step over month starts: adding months to a month end would drift (Feb 29 -> Mar 29).
    return F.last_day(F.add_months(F.trunc(p, "MM"), k))


def periods_between(start: Column | str, end: Column | str, frequency: str) -> Column:
    """Whole periods from label ``start`` to label ``end``."""
    check_frequency(frequency)
    s, e = _col(start), _col(end)
    if frequency == "daily":
        return F.datediff(e, s)
    if frequency == "weekly":
        return F.floor(F.datediff(e, s) / 7).cast("int")
    return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
