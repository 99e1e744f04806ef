"""Map instance lifetimes to the periods in which they count as active.

Testing every instance against every day is O(instances * days). Each predicate in
``functions.alive`` holds on at most three spans of consecutive periods, so an ``Rule`` defines
those spans directly, making the cost independent of the report's date range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.functions import alive
from campusmeter.functions.numbers import zero_if_null
from campusmeter.functions.times import timestamp_literal, seconds_between
from campusmeter.operators.calendars import Calendar, clip, explode_periods


class Rule(NamedTuple):
    """An activity predicate and the disjoint spans of periods on which it holds.

    A span is a pair of SQL expressions over these period numbers:

    - ``born`` and ``died``: the periods containing ``created`` and ``deleted``;
    - ``born_edge`` and ``died_edge``: the same, minus one if the timestamp is exactly on a period boundary;
    - ``horizon``: the calendar's last period.

    A span is empty if a bound is null or the bounds are reversed.
    """

    holds: Callable[[Column, Column], Column]
    spans: Sequence[tuple[str, str]]

    @property
    def name(self) -> str:
        return self.holds.__name__


def _last_active_period_sql(is_running_sql: str) -> str:
    return f"if({is_running_sql}, horizon, greatest(born, died))"


# A record that ends before it starts still counts at its end time; these spans cover those periods.
_INVERTED_TOUCH_SPAN = ("died_edge", "least(died, born_edge - 1)")
_INVERTED_END_SPAN = ("died", "least(died, born - 1)")

# The parts of a lifetime before and after the days that contain both its start and its end. There can
# only be an earlier day if the instance starts exactly at midnight.
_SHARES_A_DAY = "died_edge <= born AND died >= born_edge"
_BEFORE_SHARED_DAYS = ("born_edge", f"if({_SHARES_A_DAY}, died_edge - 1, NULL)")
_AFTER_SHARED_DAYS = f"if({_SHARES_A_DAY}, least(born, died) + 1, born_edge)"

RAN_WHOLE_DAY = Rule(
    alive.ran_whole_day, [("born + 1", "if(active, horizon, died_edge - 1)")]
)
HELD_ON_DAY = Rule(
    alive.held_on_day,
    [
        (
            "born",
            "CASE WHEN active THEN horizon WHEN died = died_edge AND died > born THEN died ELSE died_edge - 1 END",
        )
    ],
)
TOUCHES_DAY = Rule(
    alive.touches_day,
    [("born_edge", _last_active_period_sql("active")), _INVERTED_TOUCH_SPAN],
)
TOUCHES_DAY_BY_END_TIME = Rule(
    alive.touches_day_by_end_time,
    [("born_edge", _last_active_period_sql("died IS NULL")), _INVERTED_TOUCH_SPAN],
)
TOUCHES_DAY_LASTING = Rule(
    alive.touches_day_lasting,
    [
        (
            f"if(died IS NULL, born + 1, {_AFTER_SHARED_DAYS})",
            _last_active_period_sql("active"),
        ),
        _BEFORE_SHARED_DAYS,
        _INVERTED_TOUCH_SPAN,
    ],
)
TOUCHES_DAY_LASTING_OR_OPEN = Rule(
    alive.touches_day_lasting_or_open,
    [
        (_AFTER_SHARED_DAYS, _last_active_period_sql("active")),
        _BEFORE_SHARED_DAYS,
        _INVERTED_TOUCH_SPAN,
    ],
)
ACTIVE_IN_PERIOD = Rule(
    alive.active_in_period,
    [("born", _last_active_period_sql("active")), _INVERTED_END_SPAN],
)
ACTIVE_BY_END_TIME = Rule(
    alive.active_by_end_time,
    [("born", _last_active_period_sql("died IS NULL")), _INVERTED_END_SPAN],
)
CHANGED_OR_RUNNING = Rule(
    alive.changed_or_running,
    [
        ("born_edge", "if(active, horizon, born)"),
        (
            "died",
            "if(died < born_edge OR (died > born AND active IS NOT TRUE), died, NULL)",
        ),
    ],
)
OVERLAPS_PERIOD = Rule(
    alive.overlaps_period, [("born", "coalesce(died_edge, horizon)")]
)


def get_active_spans(
    instances: DataFrame, calendar: Calendar, *rules: Rule
) -> DataFrame:
    """Return one row per instance, ``rule`` and span of calendar periods in which the instance is active."""
    created = F.col("created")
    deleted = F.col("deleted")
    grain = calendar.grain
    period_cols = {
        "born": grain.period(created),
        "born_edge": grain.earliest_period(created),
        "died": grain.period(deleted),
        "died_edge": grain.earliest_period(deleted),
        "horizon": F.lit(calendar.last),
    }
    spans_sql = ", ".join(
        f"named_struct('rule', '{rule.name}', 'first_period', {first}, 'last_period', {last})"
        for rule in rules
        for first, last in rule.spans
    )
    lifetimes_df = instances.filter(build_pushdown_filter(calendar)).withColumns(
        period_cols
    )
    return clip(
        lifetimes_df.select(*instances.columns, F.expr(f"inline(array({spans_sql}))")),
        calendar,
    )


def get_bounding_spans(instances: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one span per instance that covers every calendar period in which it is active under any rule."""
    timestamps = (F.col("created"), F.col("deleted"))
    grain = calendar.grain
    last = F.when(F.col("active") | F.isnull("deleted"), calendar.last).otherwise(
        grain.period(F.greatest(*timestamps))
    )
    bounds = {
        "first_period": grain.earliest_period(F.least(*timestamps)),
        "last_period": last,
    }
    return clip(instances.withColumns(bounds), calendar)


def build_pushdown_filter(calendar: Calendar) -> Column:
    """Build a predicate implied by every rule. It is pushed down to the scan, so short reports skip old files."""
    created = F.col("created")
    deleted = F.col("deleted")
    start = timestamp_literal(calendar.start)
    end = timestamp_literal(calendar.end)
    not_after_end = (created <= end) | (deleted <= end)
    return not_after_end & (
        (created >= start) | (deleted >= start) | deleted.isNull() | F.col("active")
    )


def overlap_seconds(start: Column, end: Column, now: datetime) -> Column:
    """Return an instance's runtime between two times in whole seconds. A null ``deleted`` defaults to ``now``."""
    return seconds_between(
        F.greatest("created", start),
        F.least(F.coalesce("deleted", timestamp_literal(now)), end),
    )


def vcpu_seconds(
    instances: DataFrame, keys: Sequence[str], calendar: Calendar, now: datetime
) -> DataFrame:
    """Compute exact ``vcpu_seconds`` per key and period. An inverted lifetime contributes a negative amount.

    All periods (quarters or years) are summed in a single wide aggregation. Each key is therefore shuffled
    only once, and a downstream join on the key needs no second shuffle.
    """
    period = F.col("period")
    seconds = overlap_seconds(
        calendar.opening(period), calendar.opening(period + 1), now
    )
    offsets = range(max(len(calendar), 1))
    sums_sql = ", ".join(
        f"sum(if(period = {calendar.first + offset}, amount, NULL))"
        for offset in offsets
    )
    return (
        explode_periods(get_active_spans(instances, calendar, OVERLAPS_PERIOD))
        .withColumn("amount", zero_if_null(F.col("vcpus") * seconds))
        .groupBy(*keys)
        .agg(F.expr(f"array({sums_sql}) AS sums"))
        .select(*keys, F.posexplode("sums").alias("period", "vcpu_seconds"))
        .filter("vcpu_seconds IS NOT NULL")
        .withColumn("period", period + calendar.first)
    )
