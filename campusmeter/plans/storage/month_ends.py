"""Month-end snapshots of every gauge, persisted so that later runs need not re-rank historical readings.

The store also keeps a digest of each month's readings for change detection. A late, corrected or
deleted reading changes its month's digest, and only changed months are re-ranked. Subsequent months
are then forward-filled using the stored snapshots.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.calendars import Calendar, Grain, clip, explode_periods
from campusmeter.operators.differences import digests
from campusmeter.operators.shaping import union_all
from campusmeter.operators.sweep import states_to_spans
from campusmeter.plans.storage.common import GAUGE_KEYS
from campusmeter.plans.storage.gauges import (
    MEASURES,
    has_gauge_and_timestamp,
    latest_state,
    with_measures,
    filter_readings_before,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import DatePartitioning
from campusmeter.sources.tables import read_table

log = logging.getLogger(__name__)


class MonthEndSnapshots:
    """Stored snapshots for the complete months since ``history_start``. Older readings count toward the first month."""

    def __init__(self, store: Store, settings: Settings):
        self.months = Calendar.within(
            Grain.MONTH, settings.history_start, settings.today
        )
        self._states = store.table(
            "storage_month_ends", DatePartitioning("month_end", Grain.MONTH)
        )
        self._digests = store.table("storage_month_digests")

    def read(self) -> DataFrame:
        """Return the latest ``extraction_date`` and measures as of each ``month_end``, for every gauge read by then."""
        return self._states.read_periods("month_end", self.months)

    def refresh(self, readings: DataFrame) -> list[date]:
        """Update the snapshots from the readings and return the start dates of the re-ranked months."""
        readings = filter_readings_before(
            readings.filter(has_gauge_and_timestamp()), self.months.end
        )
        source_digests = digests(readings, self._month_read()).withColumnRenamed(
            "group", "period"
        )
        monthly_digests = self.months.periods(readings.sparkSession).join(
            source_digests, "period", "left"
        )
        # Tie digests to one snapshot version, so a failure between the two commits cannot make stale digests look valid.
        draft = self._digests.draft(
            monthly_digests.withColumn("version", F.lit(self._states.version + 1))
        )
        changed_digests = draft.rows.drop("version")
        if self._digests.version:
            stored_digests = self._digests.read().filter(
                F.col("version") == self._states.version
            )
            changed_digests = changed_digests.subtract(stored_digests.drop("version"))
        changed_months = sorted(
            month for (month,) in changed_digests.select("period").collect()
        )
        if changed_months or not self._states.version:
            log.info(
                "storage_month_ends: ranking the readings of %d months",
                len(changed_months),
            )
            self._rebuild(readings, changed_months)
            draft.publish()
        return [Grain.MONTH.begins(month) for month in changed_months]

    def readings_from(self, readings: DataFrame, day: date) -> DataFrame:
        """Return the inputs for gauge levels from ``day`` onward: the prior month-end snapshot and later readings."""
        month = min(Grain.MONTH.number(day) - 1, self.months.last)
        if month < self.months.first:
            return readings
        recent_readings = readings.filter(
            F.col("extraction_date") >= timestamp_literal(Grain.MONTH.begins(month + 1))
        )
        return with_measures(recent_readings).unionByName(
            self._stored(month, month).drop("period")
        )

    def _rebuild(self, readings: DataFrame, changed_months: list[int]) -> None:
        pending = replace(
            self.months, first=min(changed_months, default=self.months.first)
        )
        snapshot_dfs = []
        if pending.first > self.months.first:
            readings = readings.filter(
                F.col("extraction_date") >= timestamp_literal(pending.start)
            )
            snapshot_dfs.append(self._stored(pending.first - 1, pending.first - 1))
        if len(changed_months) < len(pending):
            unchanged_states = self._stored(pending.first, pending.last).filter(
                ~F.col("period").isin(changed_months)
            )
            snapshot_dfs.append(
                unchanged_states.filter(self._month_read() == F.col("period"))
            )
        readings_to_rank = readings.withColumn("period", self._month_read()).filter(
            F.col("period").isin(changed_months)
        )
        updated_states = latest_state(readings_to_rank, MEASURES, ["period"])
        snapshot_dfs.append(
            updated_states.withColumns(
                {name: F.col(name).cast(AMOUNT_TYPE) for name in MEASURES}
            )
        )
        states = explode_periods(
            clip(states_to_spans(union_all(snapshot_dfs), GAUGE_KEYS, pending), pending)
        )
        columns = ["period", *GAUGE_KEYS, "extraction_date", *MEASURES]
        self._states.replace_periods(
            pending.dated(states.select(columns), "month_end"), "month_end", pending
        )

    def _stored(self, first: int, last: int) -> DataFrame:
        states = self._states.read_periods(
            "month_end", Calendar(Grain.MONTH, first, last)
        )
        return states.withColumn("period", Grain.MONTH.period(F.col("month_end"))).drop(
            "month_end"
        )

    def _month_read(self) -> Column:
        return F.greatest(
            Grain.MONTH.period(F.col("extraction_date")), F.lit(self.months.first)
        )


def storage_month_end_state(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each gauge's provisioned, used and unused storage at each month end, with its last reading time."""
    snapshots = MonthEndSnapshots(Store(spark, store), settings)
    snapshots.refresh(read_table(spark, source, "storage_readings"))
    return snapshots.read().withColumnRenamed("extraction_date", "last_read")
