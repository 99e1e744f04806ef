"""Tests for calendars and the spans of periods in which an instance is active."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from campusmeter.functions import alive
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators import lifetimes
from campusmeter.operators.calendars import Calendar, Grain, explode_periods
from tests.support import create_dataframe, collect_sorted_rows

RULES = [rule for rule in vars(lifetimes).values() if isinstance(rule, lifetimes.Rule)]


def test_calendar_contains_only_complete_periods(spark):
    quarters = Calendar.within(Grain.QUARTER, date(2012, 5, 5), date(2013, 6, 30))
    assert collect_sorted_rows(quarters.labelled(quarters.periods(spark))) == [
        ("2012Q3",),
        ("2012Q4",),
        ("2013Q1",),
    ]
    assert (quarters.start, quarters.end) == (date(2012, 7, 1), date(2013, 4, 1))
    assert len(Calendar.within(Grain.DAY, date(2016, 2, 1), date(2016, 3, 1))) == 29


def test_calendar_is_empty_for_reversed_date_range(spark):
    days = Calendar.within(Grain.DAY, date(2018, 1, 9), date(2018, 1, 1))
    assert not days
    assert days.periods(spark).isEmpty()
    assert days.every_period(spark.range(1)).isEmpty()


def test_daily_activity_predicates_handle_day_boundaries(spark):
    # Each case is (created, deleted, active, expected), with one expected digit per predicate below.
    cases = [
        ("09 12", "11 12", False, "1111"),
        ("09 12", None, True, "1111"),
        ("10 06", "11 12", False, "1110"),
        ("10 06", None, True, "1010"),
        ("09 12", "10 18", False, "1110"),
        ("10 06", "10 18", False, "1000"),
        ("09 12", "10 00", False, "1100"),
        ("09 12", "11 00", False, "1100"),
        ("10 00", "11 12", False, "1110"),
        ("11 00", "11 12", False, "1100"),
        ("09 12", None, False, "0000"),
        ("08 12", "09 12", False, "0000"),
    ]
    records = [
        (f"2016-03-{start}", end and f"2016-03-{end}", *rest)
        for start, end, *rest in cases
    ]
    instances_df = create_dataframe(
        spark,
        "created timestamp_ntz, deleted timestamp_ntz, active boolean, expected string",
        records,
    )
    day_bounds = timestamp_literal(date(2016, 3, 10)), timestamp_literal(
        date(2016, 3, 11)
    )
    predicates = (
        alive.touches_day,
        alive.touches_day_lasting,
        alive.held_on_day,
        alive.ran_whole_day,
    )
    actual_flags = F.concat(
        *(
            F.when(predicate(*day_bounds), "1").otherwise("0")
            for predicate in predicates
        )
    )
    assert (
        collect_sorted_rows(instances_df.filter(actual_flags != F.col("expected")))
        == []
    )


@pytest.mark.parametrize("grain", list(Grain))
def test_active_spans_cover_exactly_the_periods_matching_each_rule(spark, grain):
    first_period = grain.number(date(2017, 10, 1))
    calendar = Calendar(grain, first_period, first_period + 2)
    boundaries = [
        datetime.combine(grain.begins(period), time())
        for period in range(first_period - 2, first_period + 6)
    ]
    offsets = [
        timedelta(microseconds=-1),
        timedelta(),
        timedelta(microseconds=1),
        timedelta(hours=2.5),
    ]
    timestamps = [
        boundary + offset for boundary, offset in product(boundaries, offsets)
    ]
    records = product(timestamps, [*timestamps, None], [True, False])
    instances_df = create_dataframe(
        spark, "created timestamp_ntz, deleted timestamp_ntz, active boolean", records
    )

    actual_df = explode_periods(
        lifetimes.get_active_spans(instances_df, calendar, *RULES)
    )
    period_bounds = calendar.opening(F.col("period")), calendar.opening(
        F.col("period") + 1
    )
    matching_rules = F.array_compact(
        F.array(*(F.when(rule.holds(*period_bounds), rule.name) for rule in RULES))
    )
    expected_df = calendar.every_period(instances_df).withColumn(
        "rule", F.explode(matching_rules)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )


def test_vcpu_seconds_are_split_at_period_boundaries_and_capped_at_current_time(spark):
    instances = [
        {
            "id": "a",
            "vcpus": 2,
            "created": "2016-12-31 23:00",
            "deleted": "2017-01-01 01:15",
            "active": False,
        },
        {
            "id": "b",
            "vcpus": 1,
            "created": "2017-03-01 00:00",
            "deleted": None,
            "active": False,
        },
        {
            "id": "c",
            "vcpus": 1,
            "created": "2017-02-01 00:10",
            "deleted": "2017-02-01 00:00",
            "active": False,
        },
    ]
    years = Calendar(Grain.YEAR, 2016, 2017)
    usage_df = lifetimes.vcpu_seconds(
        create_dataframe(spark, "instances", instances),
        ["id"],
        years,
        datetime(2017, 3, 1, 0, 1),
    )
    assert collect_sorted_rows(usage_df) == [
        ("a", 2016, 7200),
        ("a", 2017, 9000),
        ("b", 2017, 60),
        ("c", 2017, -600),
    ]
