"""Helpers for dates and timezone-naive timestamps (``timestamp_ntz``).

Spark's ``timestamp_diff``, ``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` using the
session time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that.
"""

from __future__ import annotations

from calendar import monthrange, timegm
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date becomes midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds of wall-clock time from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def clock_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def epoch_to_utc_date(epoch: Column, units_per_day: int) -> Column:
    """Convert Unix epoch seconds or milliseconds to a UTC date, returning null if out of range."""
    return F.date_from_unix_date(F.floor(epoch / units_per_day).try_cast("int"))


def quarter_label(day: Column) -> Column:
    """Format a date as a quarter label, such as ``2012Q1``."""
    return F.format_string("%dQ%d", F.year(day), F.quarter(day))


def epoch_seconds(value: date | datetime) -> int:
    """Convert a wall-clock time, interpreted as UTC, to Unix epoch seconds."""
    return timegm(value.timetuple())


def subtract_months(value: date, months: int) -> date:
    """Subtract calendar months, preserving the time and clamping the day to the end of the target month."""
    year, month = divmod(value.year * 12 + value.month - 1 - months, 12)
    return value.replace(
        year=year, month=month + 1, day=min(value.day, monthrange(year, month + 1)[1])
    )
