"""Reports on vCPU-hours charged to projects and the underlying instance lifetimes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.alive import overlaps_period
from campusmeter.functions.numbers import nearest_hour, zero_if_null, total
from campusmeter.functions.text import map_code_to_label, contains_any, empty_if_null
from campusmeter.functions.times import clock_text, timestamp_literal
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.joins import disable_broadcast, skew_join
from campusmeter.operators.lifetimes import overlap_seconds, vcpu_seconds
from campusmeter.operators.ordered import concat_pages, build_ordered_pages
from campusmeter.plans.cloud.allocations import (
    CONTACT_COLUMNS,
    current_allocations,
    primary_research_code,
)
from campusmeter.plans.cloud.common import (
    filter_home_projects,
    is_home_project,
    rename_project_key,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table, read_tables

# Columns that identify a project and its contacts in reports.
PROJECT_DETAIL_COLUMNS = ("project_name", *CONTACT_COLUMNS)

_SUBTOTAL_LEVELS = {
    "detail": ("year", "organisation", "cell_name"),
    "organisation": ("year", "organisation"),
    "cell": ("year", "cell_name"),
    "year": ("year",),
    "total": (),
}


def compute_charged_hours(
    instances: DataFrame,
    periods: Calendar,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute positive ``vcpu_hours`` per project, ``period`` and ``group_cols``, rounding after aggregation."""
    seconds = vcpu_seconds(
        instances, ["project_id", *group_cols], periods, settings.now
    )
    hours = seconds.withColumn("vcpu_hours", nearest_hour(F.col("vcpu_seconds")))
    return hours.filter("vcpu_hours > 0").drop("vcpu_seconds")


def get_allocated_projects(
    projects: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return home projects that have an allocation, with its name, contacts and research code."""
    home_projects = filter_home_projects(projects, settings).select(
        "project_id", "assigned_faculty"
    )
    home_requests = skew_join(
        requests, home_projects, "project_id", "left_semi", grows=True
    )
    allocations = current_allocations(
        home_requests,
        *PROJECT_DETAIL_COLUMNS,
        primary_research_code().alias("for_code"),
    )
    return allocations.join(disable_broadcast(home_projects), "project_id")


def compute_project_hours(
    instances: DataFrame,
    allocated_projects: DataFrame,
    periods: Calendar,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join charged vCPU-hours to ``allocated_projects``, replacing a null chief investigator with an empty string."""
    hours = compute_charged_hours(instances, periods, settings, group_cols).join(
        disable_broadcast(allocated_projects), "project_id"
    )
    return hours.withColumn("chief_investigator", empty_if_null("chief_investigator"))


def clip_lifetimes(instances: DataFrame, start: date, end: date) -> DataFrame:
    """Return instances overlapping a period, with the clipped lifetime in ``span`` formatted as ``start - end``."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    span = F.concat_ws(
        " - ",
        clock_text(F.greatest("created", start_ts)),
        clock_text(F.least("deleted", end_ts)),
    )
    overlaps = (F.col("created") < end_ts) & (
        F.isnull("deleted") | (F.col("deleted") >= start_ts)
    )
    return instances.filter(overlaps).withColumn("span", span)


def cloud_project_hours(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save quarterly vCPU-hours per allocated home project and export them by quarter in descending order."""
    instances, projects, requests = read_tables(
        spark, source, "instances", "projects", "allocation_requests"
    )
    quarters = settings.quarters
    result_store = Store(spark, store)
    hours = compute_project_hours(
        instances,
        get_allocated_projects(projects, requests, settings),
        quarters,
        settings,
    )
    report = quarters.dated(
        hours.select("period", "project_id", *PROJECT_DETAIL_COLUMNS, "vcpu_hours"),
        "quarter_end",
    )
    saved_report = result_store.save("cloud_project_hours", report)
    result_store.exports.csv(
        "cloud_project_hours",
        saved_report,
        [F.desc("vcpu_hours"), "project_id"],
        by=["quarter_end"],
    )
    return saved_report


def cloud_hours_subtotals(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cloud-wide vCPU time by year, organisation and cell, with ``level`` identifying each grouping set."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    dimensions = _SUBTOTAL_LEVELS["detail"]
    level_by_grouping_id = {
        sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grouping_set
        ): level
        for level, grouping_set in _SUBTOTAL_LEVELS.items()
    }
    return (
        vcpu_seconds(
            instances, ["project_id", "cell_name"], settings.years, settings.now
        )
        .withColumnRenamed("period", "year")
        .join(rename_project_key(projects), "project_id", "left")
        .groupingSets(
            [list(grouping_set) for grouping_set in _SUBTOTAL_LEVELS.values()],
            *dimensions,
        )
        .agg(
            F.grouping_id().cast("int").alias("grouping"),
            F.sum("vcpu_seconds").alias("vcpu_seconds"),
        )
        .select(
            map_code_to_label("grouping", level_by_grouping_id).alias("level"),
            *dimensions,
            "vcpu_seconds",
            nearest_hour(F.col("vcpu_seconds")).alias("vcpu_hours"),
        )
    )


def cloud_cohort_usage(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    name_pattern: str = r"^geo(?:[-_]|pn)",
    home_name_contains: Sequence[str] = ("atlas",),
    project_ids: Sequence[str] = ("7c1e5a90d3b24f68a1c07e93b5d2f846",),
    start: date = date(2017, 1, 1),
    end: date = date(2017, 4, 1),
) -> DataFrame:
    """Return instance counts, vCPUs, vCPU-hours, quotas and contacts for a project cohort from ``start`` up to ``end``.

    A project is in the cohort if its name matches the regular expression ``name_pattern``, if it is
    a home project whose name contains one of ``home_name_contains``, or if its ID is in ``project_ids``.
    """
    instances, projects, requests = read_tables(
        spark, source, "instances", "projects", "allocation_requests"
    )
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    usage = (
        instances.filter(overlaps_period(start_ts, end_ts))
        .groupBy("project_id")
        .agg(
            F.count("*").alias("instances"),
            total("vcpus").alias("vcpus"),
            nearest_hour(
                total(F.col("vcpus") * overlap_seconds(start_ts, end_ts, settings.now))
            ).alias("vcpu_hours"),
        )
    )
    in_cohort = (
        F.col("display_name").rlike(f"(?iu){name_pattern}")
        | (
            contains_any("display_name", *home_name_contains)
            & is_home_project(settings)
        )
        | F.col("project_id").isin(*project_ids)
    )
    quota_cols = [
        "quota_instances",
        "quota_vcpus",
        "quota_memory",
        "quota_volume_total",
    ]
    return (
        usage.join(rename_project_key(projects), "project_id", "left")
        .filter(in_cohort)
        .select(
            "project_id",
            "display_name",
            "description",
            "instances",
            "vcpus",
            "vcpu_hours",
            *quota_cols,
        )
        .join(
            current_allocations(requests, "contact_email", "chief_investigator"),
            "project_id",
            "left",
        )
    )


def cloud_project_timeline(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    start: date = date(2017, 1, 1),
    end: date = date(2017, 4, 1),
) -> DataFrame:
    """Concatenate each project's instance lifetimes from ``start`` up to ``end`` in launch order, for auditing.

    The text is stored in pages, so it can be read sequentially even when it is too large for a single value.
    """
    lifetimes = clip_lifetimes(read_table(spark, source, "instances"), start, end)
    pages = build_ordered_pages(
        lifetimes, ["project_id"], F.col("span"), ["created", "id"], " | "
    )
    saved_pages = Store(spark, store).save("cloud_project_timeline_pages", pages)
    return concat_pages(saved_pages, ["project_id"], " | ").withColumnsRenamed(
        {"items": "instances", "text": "spans"}
    )


def cloud_lifetime_listing(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    start: date = date(2017, 1, 1),
    end: date = date(2017, 4, 1),
) -> DataFrame:
    """Save and export the project timelines as one row per instance, with its span and charged vCPU-seconds."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    seconds = F.when(
        overlaps_period(start_ts, end_ts),
        overlap_seconds(start_ts, end_ts, settings.now),
    )
    charged_vcpu_seconds = zero_if_null(F.col("vcpus") * seconds)
    report = clip_lifetimes(read_table(spark, source, "instances"), start, end).select(
        "project_id",
        F.col("id").alias("instance_id"),
        "created",
        "span",
        "vcpus",
        charged_vcpu_seconds.alias("vcpu_seconds"),
    )
    result_store = Store(spark, store)
    saved_report = result_store.save("cloud_lifetime_listing", report)
    result_store.exports.csv(
        "cloud_lifetime_listing", saved_report, ["project_id", "created", "instance_id"]
    )
    return saved_report
