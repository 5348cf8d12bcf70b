"""Calendar arithmetic for Friday-to-Thursday pay weeks, as Column expressions.

All helpers are closed forms over built-in Spark functions, so they stay
inside whole-stage codegen and need no join against a date table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's dayofweek numbering: Sunday = 1 ... Saturday = 7.

SUNDAY = 1
THURSDAY = 5
FRIDAY = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def friday_on_or_before(d) -> Column:
    """Start of the pay week (Friday) containing date ``d``."""
    return F.date_sub(F.next_day(_col(d), "FRI"), 7)


def first_friday_after(d) -> Column:
    """First Friday strictly after ``d`` (a Friday maps to the next one)."""
    return F.next_day(_col(d), "FRI")


def is_thursday(d) -> Column:
    return F.dayofweek(_col(d)) == THURSDAY


def is_sunday(d) -> Column:
    return F.dayofweek(_col(d)) == SUNDAY


def month_end_for(month_start) -> Column:
    """Last day of a commercial month: the day before the first Friday of
    the next calendar month."""
    return F.date_sub(F.next_day(F.last_day(_col(month_start)), "FRI"), 1)


def thursdays_between(start, end) -> Column:
    """Thursdays in [start, end] for a Friday start and a Thursday end."""
    return (F.floor(F.datediff(_col(end), _col(start)) / 7) + 1).cast("int")


def time_to_seconds(hhmmss) -> Column:
    """'HH:MM:SS' text to seconds after midnight."""
    parts = F.split(_col(hhmmss), ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + F.coalesce(parts.getItem(2).cast("int"), F.lit(0)))


def at_time_of_day(d, seconds) -> Column:
    """timestamp_ntz at ``seconds`` after midnight of date ``d``."""
    return F.timestamp_add("SECOND", _col(seconds), _col(d).cast("timestamp_ntz"))


def boundary_minutes(start, end) -> Column:
    """Minutes from ``start`` to ``end`` counted as minute boundaries crossed
    (both sides truncated to the minute), so 06:00:59 -> 07:00:00 is 60."""
    return F.timestamp_diff("MINUTE", F.date_trunc("MINUTE", _col(start)),
                            F.date_trunc("MINUTE", _col(end)))


def whole_hours_between(start, end) -> Column:
    """Whole hours h >= 0 such that start + h hours <= end (0 if end < start)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.greatest(F.lit(0), F.floor(micros / F.lit(3_600_000_000))).cast("int")


def plus_hours(ts, hours) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), _col(hours).cast("int"))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp_ntz,
    independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), _col(ts))


def iso_date(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")
