"""Compute levels over time as running totals of deltas.

An instance adds its size in its first period and subtracts it after its last; a ledger entry is
already a delta. Deltas are aggregated by key and period before the shuffle, so each window
partition holds at most one row per calendar period, regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.operators.calendars import Calendar, explode_periods


def spans_to_deltas(
    spans: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Convert span starts and ends into the net delta of each weight per key and ``period``."""
    boundaries = spans.select(
        "*",
        F.posexplode(F.expr("array(first_period, last_period + 1)")).alias(
            "ending", "period"
        ),
    )
    sign = F.expr("1L - 2 * ending")
    return boundaries.groupBy(*keys, "period").agg(
        *(total(sign * weight).alias(name) for name, weight in weights.items())
    )


def sum_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum deltas to one row per key and ``period``."""
    return deltas.groupBy(*keys, "period").agg(
        *(total(name).alias(name) for name in measures)
    )


def deltas_to_spans(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return each key's running totals as spans, from each delta to the next or to the end of the calendar."""
    net_deltas = sum_deltas(
        deltas.filter(F.col("period") <= calendar.last), keys, measures
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return states_to_spans(
        net_deltas.withColumns({name: F.sum(name).over(window) for name in measures}),
        keys,
        calendar,
    )


def deltas_to_levels(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return each key's running totals for every ``period`` from its first delta onward."""
    return explode_periods(deltas_to_spans(deltas, keys, measures, calendar))


def states_to_spans(
    states: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Convert one state per key and ``period`` into spans, each valid until the key's next state."""
    next_period = F.lead("period", default=calendar.last + 1).over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return states.withColumn("last_period", next_period - 1).withColumnRenamed(
        "period", "first_period"
    )


def states_to_deltas(
    states: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert one state per key and ``period`` into deltas, which can be summed across keys.

    A null measure is treated as 0, so the previous value is reset rather than forward-filled.
    """
    window = Window.partitionBy(*keys).orderBy("period")
    zero_filled = states.fillna(0, list(measures))
    return zero_filled.withColumns(
        {name: F.col(name) - F.lag(name, default=0).over(window) for name in measures}
    )
