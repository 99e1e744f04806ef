"""Cloud load reports: headroom, peak concurrent usage and quota breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmeter.functions.numbers import zero_if_null
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.lifetimes import HELD_ON_DAY, get_active_spans
from campusmeter.operators.shaping import union_all, sum_with_zero_fill
from campusmeter.operators.sweep import spans_to_deltas, deltas_to_spans
from campusmeter.plans.cloud.common import (
    cell_label,
    rename_project_key,
    with_assignments,
)
from campusmeter.plans.cloud.daily import faculty_load, compute_faculty_quota
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table, read_tables


def compute_daily_peaks(instances: DataFrame, days: Calendar) -> DataFrame:
    """Compute peak concurrent vCPUs per day and cell, and the time each peak was first reached.

    Instances can be heavily skewed towards one cell, so events are partitioned by cell and day before sorting.
    The peak is the maximum intraday increase plus the opening load, a running sum of prior days' net changes.
    """
    intraday_window = (
        Window.partitionBy("cell", "period")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = _build_load_events(instances, days).withColumn(
        "rise", F.sum("change").over(intraday_window)
    )
    daily_stats = running_totals.groupBy("cell", "period").agg(
        F.sum("change").alias("net"),
        F.max("rise").alias("rise"),
        F.min(F.struct(-F.col("rise"), "at"))["at"].alias("peak_at"),
    )
    prior_days_window = (
        Window.partitionBy("cell")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak = zero_if_null(F.sum("net").over(prior_days_window)) + F.col("rise")
    return days.dated(
        daily_stats.select("period", "cell", peak.alias("peak_vcpus"), "peak_at"),
        "report_date",
    )


def _build_load_events(instances: DataFrame, days: Calendar) -> DataFrame:
    """Build net vCPU deltas per cell at each midnight, launch and deletion, clamping earlier events to ``days.start``."""
    start_ts = timestamp_literal(days.start)
    end_ts = timestamp_literal(days.end)
    created = F.col("created")
    deleted = F.col("deleted")
    runs_after_start = ((deleted > created) & (deleted > start_ts)) | (
        deleted.isNull() & F.col("active")
    )
    events = instances.filter(
        runs_after_start & (created < end_ts) & F.isnotnull("vcpus")
    ).select(
        cell_label(),
        F.expr(
            "stack(2, created, bigint(vcpus), deleted, -bigint(vcpus)) AS (at, change)"
        ),
    )
    clamped_events = events.filter(F.col("at") < end_ts).withColumn(
        "at", F.greatest("at", start_ts)
    )
    cell_days = days.every_period(instances.select(cell_label()).distinct())
    midnight_events = cell_days.select(
        "cell", days.opening(F.col("period")).alias("at"), F.lit(0).alias("change")
    )
    net_deltas = (
        union_all([clamped_events, midnight_events])
        .groupBy("cell", "at")
        .agg(F.sum("change").alias("change"))
    )
    return net_deltas.withColumn("period", days.grain.period(F.col("at")))


def find_quota_breaches(
    instances: DataFrame, projects: DataFrame, days: Calendar
) -> DataFrame:
    """Find runs of consecutive days on which a project exceeded its vCPU quota.

    Adjacent spans of constant load are merged, which avoids exploding each project to one row per day.
    """
    deltas = spans_to_deltas(
        get_active_spans(instances, days, HELD_ON_DAY),
        ["project_id"],
        {"vcpus": F.col("vcpus")},
    )
    over_quota = (
        deltas_to_spans(deltas, ["project_id"], ["vcpus"], days)
        .join(
            rename_project_key(projects).select("project_id", "quota_vcpus"),
            "project_id",
        )
        .filter("vcpus > 0 AND vcpus > quota_vcpus")
        .withColumn("days", F.expr("last_period - first_period + 1"))
    )
    cumulative_window = (
        Window.partitionBy("project_id")
        .orderBy("first_period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: the cumulative count of days within quota is constant throughout a run.
    runs = over_quota.withColumn(
        "run", F.col("last_period") - F.sum("days").over(cumulative_window)
    )
    return (
        runs.groupBy("project_id", "run")
        .agg(
            days.grain.first_day(F.min("first_period")).alias("first_day"),
            days.grain.first_day(F.max("last_period")).alias("last_day"),
            F.sum("days").cast("int").alias("days"),
            F.max("quota_vcpus").alias("quota_vcpus"),
            F.max("vcpus").alias("peak_vcpus"),
            F.sum(F.expr("(vcpus - quota_vcpus) * days")).alias("excess_vcpu_days"),
        )
        .drop("run")
    )


def cloud_burst_headroom(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each faculty's daily vCPU headroom (allocated minus used), utilisation and 30-day rolling mean usage."""
    instances, projects, requests = read_tables(
        spark, source, "instances", "projects", "allocation_requests"
    )
    days = settings.days
    result_store = Store(spark, store)
    projects = with_assignments(projects, result_store)
    allocated = compute_faculty_quota(
        projects, requests, days, settings
    ).withColumnRenamed("quota_vcpus", "allocated")
    used = faculty_load(instances, projects, days, settings).withColumnRenamed(
        "vcpus", "used"
    )
    rolling_30d_window = (
        Window.partitionBy("faculty").orderBy("period").rowsBetween(-29, 0)
    )
    measures = {
        "headroom": F.col("allocated") - F.col("used"),
        "utilisation": F.try_divide("used", "allocated"),
        "used_mean_30d": F.avg("used").over(rolling_30d_window),
    }
    daily_totals = sum_with_zero_fill(
        union_all([allocated, used]), days, ["allocated", "used"], faculty=FACULTIES
    )
    return result_store.save(
        "cloud_burst_headroom",
        days.dated(daily_totals.withColumns(measures), "report_date"),
    )


def cloud_peak_vcpus(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return peak concurrent vCPUs per cell and day."""
    return compute_daily_peaks(read_table(spark, source, "instances"), settings.days)


def cloud_quota_breaches(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return runs of consecutive days on which a project exceeded its vCPU quota."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    return find_quota_breaches(instances, projects, settings.days)
