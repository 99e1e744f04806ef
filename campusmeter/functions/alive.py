"""Predicates for whether a machine counts as "alive" during a period.

Reports differ in how they treat events exactly on a boundary, machines created and deleted on the
same day, and records whose ``active`` flag contradicts their ``deleted`` time. Published figures
depend on those details, so each definition has its own predicate.

The predicates read the columns ``created``, ``deleted`` and ``active``. ``start`` is midnight at the start
of the period and ``end`` is midnight at the start of the next. Null is treated as false, as in any filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _started(start: Column, end: Column) -> Column:
    return F.col("created").between(start, end)


def _deleted_between(start: Column, end: Column) -> Column:
    return F.col("deleted").between(start, end)


def _in_period(time_col: str, start: Column, end: Column) -> Column:
    return (F.col(time_col) >= start) & (F.col(time_col) < end)


def _spans_period(start: Column, end: Column, is_running: Column) -> Column:
    return (F.col("created") < start) & (is_running | (F.col("deleted") > end))


def _active_in_period(start: Column, end: Column, is_running: Column) -> Column:
    spans_period = (F.col("created") < start) & (is_running | (F.col("deleted") >= end))
    return (
        _in_period("created", start, end)
        | _in_period("deleted", start, end)
        | spans_period
    )


def ran_whole_day(start: Column, end: Column) -> Column:
    """Match machines created before the day that are still active or were deleted after it."""
    return _spans_period(start, end, F.col("active"))


def touches_day(start: Column, end: Column) -> Column:
    """Match machines created, deleted or running during the day. An event at midnight counts on both days."""
    return (
        _started(start, end) | _deleted_between(start, end) | ran_whole_day(start, end)
    )


def touches_day_by_end_time(start: Column, end: Column) -> Column:
    """Like ``touches_day``, but use a null ``deleted`` time in place of the ``active`` flag."""
    return (
        _started(start, end)
        | _deleted_between(start, end)
        | _spans_period(start, end, F.isnull("deleted"))
    )


def touches_day_lasting(start: Column, end: Column) -> Column:
    """Like ``touches_day``, but exclude machines created and deleted on the same day.

    A machine with a null ``deleted`` time is not counted on its first day.
    """
    return touches_day(start, end) & ~(
        _started(start, end) & _deleted_between(start, end)
    )


def touches_day_lasting_or_open(start: Column, end: Column) -> Column:
    """Like ``touches_day_lasting``, but also count a machine with a null ``deleted`` time on its first day."""
    return touches_day(start, end) & ~(
        _started(start, end) & _deleted_between(start, end) & F.isnotnull("deleted")
    )


def held_on_day(start: Column, end: Column) -> Column:
    """Match machines that exist at the end of the day, or were created before it and deleted during it."""
    created = F.col("created")
    deleted = F.col("deleted")
    exists_at_end = (created < end) & (F.col("active") | (deleted > end))
    return exists_at_end | ((created < start) & (deleted > start) & (deleted < end))


def active_in_period(start: Column, end: Column) -> Column:
    """Match machines created, deleted or running during the period. Boundary events belong to the later period."""
    return _active_in_period(start, end, F.col("active"))


def active_by_end_time(start: Column, end: Column) -> Column:
    """Like ``active_in_period``, but use a null ``deleted`` time in place of the ``active`` flag."""
    return _active_in_period(start, end, F.isnull("deleted"))


def changed_or_running(start: Column, end: Column) -> Column:
    """Match machines created or deleted during the period, or created by its end and currently active."""
    return (
        _started(start, end)
        | _in_period("deleted", start, end)
        | (F.col("active") & (F.col("created") <= end))
    )


def overlaps_period(start: Column, end: Column) -> Column:
    """Match machines whose lifetime overlaps the period, excluding its boundaries. The ``active`` flag is ignored."""
    return (F.col("created") < end) & (F.isnull("deleted") | (F.col("deleted") > start))
