"""Reporting periods encoded as consecutive integers, so that range logic reduces to integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.times import quarter_label

_EPOCH = date(1970, 1, 1)


class Grain(Enum):
    """Period granularity, as a length in months. Days are numbered from the Unix epoch, other grains from year 0."""

    DAY = 0
    MONTH = 1
    QUARTER = 3
    YEAR = 12

    def number(self, day: date) -> int:
        """Return the number of the period containing ``day``."""
        if self is Grain.DAY:
            return (day - _EPOCH).days
        return (day.year * 12 + day.month - 1) // self.value

    def begins(self, period: int) -> date:
        """Return the first day of a period."""
        if self is Grain.DAY:
            return _EPOCH + timedelta(period)
        year, month = divmod(period * self.value, 12)
        return date(year, month + 1, 1)

    def period(self, timestamp: Column) -> Column:
        """Return the period containing a date or timezone-naive timestamp."""
        day = timestamp.cast("date")
        if self is Grain.DAY:
            return F.unix_date(day)
        if self is Grain.YEAR:
            return F.year(day)
        return ((F.year(day) * 12 + F.month(day) - 1) / self.value).cast("int")

    def earliest_period(self, timestamp: Column) -> Column:
        """Return the period containing a timestamp, or the previous period if it falls exactly on a boundary."""
        day = timestamp.cast("date")
        is_midnight = timestamp.cast("timestamp_ntz") == day.cast("timestamp_ntz")
        return self.period(F.date_sub(day, is_midnight.cast("int")))

    def first_day(self, period: Column) -> Column:
        if self is Grain.DAY:
            return F.date_from_unix_date(period)
        return F.add_months(
            F.date_from_unix_date(F.lit(0)), period * self.value - _EPOCH.year * 12
        )

    def last_day(self, period: Column) -> Column:
        return F.date_sub(self.first_day(period + 1), 1)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of periods from ``first`` to ``last``. Empty when ``last < first``."""

    grain: Grain
    first: int
    last: int

    @classmethod
    def within(cls, grain: Grain, start: date, end: date) -> Calendar:
        """Build a calendar of the complete periods between ``start`` (inclusive) and ``end`` (exclusive)."""
        return cls(grain, grain.number(start - timedelta(1)) + 1, grain.number(end) - 1)

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)

    @property
    def start(self) -> date:
        """The first day of the first period."""
        return self.grain.begins(self.first)

    @property
    def end(self) -> date:
        """The exclusive end date: the day after the last period."""
        return self.grain.begins(self.last + 1)

    def latest(self, count: int) -> Calendar:
        """Return a calendar of ``count`` periods ending at this calendar's last period."""
        return replace(self, first=self.last - count + 1)

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per period."""
        return spark.range(
            self.first, self.first + len(self), numPartitions=1
        ).selectExpr("int(id) AS period")

    def every_period(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every ``period`` in the calendar. Intended for small, aggregated inputs."""
        return self.covering(
            df.withColumn(
                "period", F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))
            )
        )

    def opening(self, period: Column) -> Column:
        """Return the start timestamp (midnight) of a period in the calendar, or of the period just after it."""
        start_literals = (
            f"TIMESTAMP_NTZ '{self.grain.begins(self.first + i)}'"
            for i in range(len(self) + 1)
        )
        return F.get(F.expr(f"array({', '.join(start_literals)})"), period - self.first)

    def covering(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``period`` is in the calendar."""
        return df.filter(F.col("period").between(self.first, self.last))

    def from_period(self, df: DataFrame, period: Column) -> DataFrame:
        """Add the ``period`` in which each row takes effect.

        Rows before the calendar, or with a null period, are assigned to its first period and form
        the opening balance. Rows after the calendar are dropped.
        """
        return df.withColumn("period", F.greatest(period, F.lit(self.first))).filter(
            F.col("period") <= self.last
        )

    def dated(self, df: DataFrame, date_col: str) -> DataFrame:
        """Replace ``period`` with a leading column containing the period's last day."""
        return _replace_period_column(
            df, self.grain.last_day(F.col("period")).alias(date_col)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace ``period`` with a leading ``quarter_label`` column, such as ``2012Q1``."""
        return _replace_period_column(
            df,
            quarter_label(self.grain.first_day(F.col("period"))).alias("quarter_label"),
        )


def _replace_period_column(df: DataFrame, replacement: Column) -> DataFrame:
    return df.select(replacement, *(name for name in df.columns if name != "period"))


def clip(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Clip spans to the calendar range, dropping those that have a null bound or are empty after clipping."""
    first = f"greatest(first_period, {calendar.first})"
    last = f"least(last_period, {calendar.last})"
    return spans.filter(
        f"first_period <= last_period AND {first} <= {last}"
    ).withColumns({"first_period": F.expr(first), "last_period": F.expr(last)})


def explode_periods(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``period``, avoiding a range join against the calendar."""
    periods = F.explode(F.sequence("first_period", "last_period"))
    return spans.withColumn("period", periods).drop("first_period", "last_period")
