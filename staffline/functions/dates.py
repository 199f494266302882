"""Date rules: leave lengths, pay periods and working-day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Days from start to end counting both ends, at least 1 (reversed ranges give 1).

    NULL when either date is NULL, so a missing date never turns into a 1.
    """
    s, e = _col(start), _col(end)
    raw = F.datediff(e, s) + F.lit(1)
    return F.when(s.isNull() | e.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(1), raw)).cast("bigint")


def generated_leave_days(start: Column | str, end: Column | str) -> Column:
    """The stored generated day count: calendar_days as decimal(5,2), NULL on overflow."""
    days = calendar_days(start, end)
    return F.when(days <= F.lit(999), days.cast("decimal(5,2)"))


def leave_days_overflow(start: Column | str, end: Column | str) -> Column:
    days = calendar_days(start, end)
    return F.coalesce(days > F.lit(999), F.lit(False))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


# 1970-01-05 was a Monday: day numbers counted from it make weekday arithmetic modular.
_MONDAY = dt.date(1970, 1, 5)


def day_number(d: Column | str) -> Column:
    return F.datediff(_col(d), F.lit(_MONDAY))


def weekdays_before(n: Column) -> Column:
    """Monday-to-Friday days among day numbers [0, n) (negative n counts backwards)."""
    q = F.floor(n / F.lit(7))
    r = n - q * F.lit(7)
    return (q * F.lit(5) + F.least(r, F.lit(5))).cast("bigint")


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Monday-to-Friday days in [start, end], both ends included."""
    return weekdays_before(day_number(end) + F.lit(1)) - weekdays_before(day_number(start))
