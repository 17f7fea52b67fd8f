"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date_literal(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_timestamp_literal(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def month_start(day: Column) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(day, "month")


def iso_day_of_week(day: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(day) + 1).cast("int")


def day_range(start: Column, end: Column) -> Column:
    """Array of the days from ``start`` to ``end`` inclusive; NULL when start > end.

    ``sequence`` would count down for an inverted pair, so it is guarded.
    """
    return F.when(start <= end, F.sequence(start, end))


def month_range(start_month: Column, end_month: Column) -> Column:
    """Array of month starts from ``start_month`` to ``end_month`` inclusive."""
    return F.when(start_month <= end_month,
                  F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")))


def wall_clock_minute_digits(ts: Column) -> Column:
    """``yyyyMMddHHmm`` of a timestamp without zone, straight from its stored value."""
    return F.substring(F.regexp_replace(ts.cast("string"), r"[^0-9]", ""), 1, 12)


def seconds_between(start: Column, end: Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (fractions kept) as a double."""
    return (end - start).cast("interval second").cast("decimal(24,6)").cast("double")


def at_time(day: Column, hour: int, minute: int = 0) -> Column:
    """Timestamp without zone at the given time on ``day``."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(hour), F.lit(minute), F.lit(0))
