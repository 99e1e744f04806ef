"""Persisted daily cloud reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.operators.calendars import Calendar, Grain, explode_periods
from campusmeter.operators.joins import disable_broadcast, skew_join
from campusmeter.operators.lifetimes import (
    HELD_ON_DAY,
    RAN_WHOLE_DAY,
    TOUCHES_DAY,
    TOUCHES_DAY_LASTING,
    Rule,
    get_active_spans,
)
from campusmeter.operators.presence import (
    count_present,
    mask_where,
    merge_masks,
    mask_difference,
    spans_to_masks,
)
from campusmeter.operators.ranking import get_top_k_per_period
from campusmeter.operators.shaping import pivot_totals, sum_with_zero_fill
from campusmeter.operators.sweep import (
    deltas_to_levels,
    spans_to_deltas,
    deltas_to_spans,
)
from campusmeter.plans.cloud.common import (
    LOAD_MEASURES,
    get_faculty_projects,
    filter_home_projects,
    rename_project_key,
    machine_load_columns,
    reported_faculty,
    with_assignments,
)
from campusmeter.plans.summaries import Summary
from campusmeter.settings import DEFAULTS, FACULTIES, UNKNOWN, Settings
from campusmeter.sinks.parsed import save_parsed
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.responses import FUNDING_SOURCES, parse_capacity_returns
from campusmeter.sources.tables import read_table, read_tables

USED = Summary("cloud_used")
ALLOCATED = Summary("cloud_allocated")
ACTIVE_USERS = Summary("cloud_active_users")
TOP_PROJECTS = Summary("cloud_top_projects")
PRIVATE_CELL = Summary("cloud_private_cell", split=Grain.MONTH)
CAPACITY = Summary("cloud_capacity")


def _join_project_details(
    spans: DataFrame, details: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join project details onto spans, keeping ``extra_cols`` and dropping the wide ``project_id`` join key.

    A project's spans rarely share a day, so aggregating before the join would only shuffle the IDs twice.
    """
    pruned_spans = spans.select(
        "project_id", "first_period", "last_period", *extra_cols
    )
    return skew_join(
        pruned_spans, details, "project_id", how, grows=True, presort=True
    ).drop("project_id")


def compute_faculty_deltas(
    instances: DataFrame, projects: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the net change in ``instances`` and ``vcpus`` per faculty and ``period``."""
    project_faculties = get_faculty_projects(projects, settings).select(
        "project_id", "faculty"
    )
    spans = _join_project_details(
        get_active_spans(instances, days, HELD_ON_DAY),
        project_faculties,
        "inner",
        "vcpus",
    )
    return spans_to_deltas(spans, ["faculty"], machine_load_columns())


def faculty_load(
    instances: DataFrame, projects: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the ``instances`` and ``vcpus`` in use per faculty and ``period``."""
    return deltas_to_levels(
        compute_faculty_deltas(instances, projects, days, settings),
        ["faculty"],
        LOAD_MEASURES,
        days,
    )


def compute_faculty_quota(
    projects: DataFrame, requests: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Compute the total ``quota_vcpus`` per faculty and ``period``.

    The source stores only a project's current quota, so it applies from the latest change to the project's requests.
    """
    last_modified = requests.groupBy("project_id").agg(
        F.max("modified_time").alias("changed")
    )
    quotas = get_faculty_projects(projects, settings).join(
        disable_broadcast(last_modified), "project_id", "left"
    )
    eligible_quotas = quotas.filter(F.col("enabled") | settings.disabled_quota_counts)
    filled_quotas = eligible_quotas.fillna(
        {"quota_vcpus": settings.missing_quota_vcpus}
    )
    quota_deltas = days.from_period(
        filled_quotas, days.grain.earliest_period(F.col("changed"))
    )
    return deltas_to_levels(quota_deltas, ["faculty"], ["quota_vcpus"], days)


def vcpus_in_use(
    instances: DataFrame, projects: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Return daily vCPUs in use, pivoted to one column per faculty."""
    load = faculty_load(instances, projects, days, settings)
    return days.dated(
        pivot_totals(load, days, "faculty", FACULTIES, "vcpus"), "report_date"
    )


def vcpus_granted(
    projects: DataFrame, requests: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Return the daily vCPU quota, pivoted to one column per faculty."""
    quota = compute_faculty_quota(projects, requests, days, settings)
    return days.dated(
        pivot_totals(quota, days, "faculty", FACULTIES, "quota_vcpus"), "report_date"
    )


def users_by_location(
    instances: DataFrame, projects: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Count daily active users of home projects by cell location, plus other projects' users in home cells."""
    valid_instances = instances.dropna(
        subset=["created_by", "project_id", "cell_name"]
    ).withColumn("in_home_cell", F.col("cell_name").isin(*settings.home_cells))
    home_projects = filter_home_projects(projects, settings).selectExpr(
        "project_id", "true AS home_project"
    )
    spans = _join_project_details(
        get_active_spans(valid_instances, days, TOUCHES_DAY),
        home_projects,
        "left",
        "created_by",
        "in_home_cell",
    )
    in_home_project = F.isnotnull("home_project")
    in_home_cell = F.col("in_home_cell")
    user_masks = merge_masks(
        spans_to_masks(spans, days),
        ["created_by"],
        at_home=mask_where(in_home_project & in_home_cell),
        elsewhere=mask_where(in_home_project & ~in_home_cell),
        visiting=mask_where(~in_home_project & in_home_cell),
    )
    at_home = F.col("at_home")
    elsewhere = F.col("elsewhere")
    segments = {
        "at_home_only": mask_difference(at_home, elsewhere),
        "elsewhere_only": mask_difference(elsewhere, at_home),
        "in_both": at_home.bitwiseAND(elsewhere),
        "others_at_home": F.col("visiting"),
    }
    return days.dated(
        sum_with_zero_fill(
            count_present(user_masks, [], **segments), days, list(segments)
        ),
        "report_date",
    )


def largest_projects(
    instances: DataFrame,
    projects: DataFrame,
    days: Calendar,
    settings: Settings,
    count: int = 20,
    rule: Rule = TOUCHES_DAY_LASTING,
) -> DataFrame:
    """Return the top ``count`` home projects by vCPUs for each day, breaking ties by ascending project ID."""
    tenant_names = F.collect_list(
        F.struct(F.col("display_name").alias("tenant_name"))
    ).alias("names")
    sorted_projects = (
        filter_home_projects(projects, settings)
        .groupBy("project_id")
        .agg(tenant_names)
        .orderBy("project_id")
    )
    # Order-preserving surrogate keys replace the project IDs in the next four shuffles.
    project_lookup = materialise(
        sorted_projects.withColumn("number", F.monotonically_increasing_id())
    )
    spans = _join_project_details(
        get_active_spans(instances, days, rule),
        project_lookup.drop("names"),
        "inner",
        "vcpus",
    )
    load_spans = deltas_to_spans(
        spans_to_deltas(spans, ["number"], machine_load_columns()),
        ["number"],
        LOAD_MEASURES,
        days,
    ).filter("instances > 0")
    top_projects = get_top_k_per_period(
        load_spans, [F.desc("vcpus"), F.asc("number")], count
    )
    named_projects = top_projects.join(
        disable_broadcast(project_lookup), "number"
    ).select("period", "project_id", "vcpus", F.inline("names"))
    return days.dated(named_projects, "report_date")


def private_cell_load(
    instances: DataFrame, projects: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Return daily load per project, across all organisations, from instances that ran all day in the private cell."""
    private_instances = instances.filter(
        (F.col("cell_name") == settings.private_cell) & F.isnotnull("project_id")
    )
    deltas = spans_to_deltas(
        get_active_spans(private_instances, days, RAN_WHOLE_DAY),
        ["project_id"],
        machine_load_columns(),
    )
    load_spans = deltas_to_spans(deltas, ["project_id"], LOAD_MEASURES, days).filter(
        "instances > 0"
    )
    organisation = F.coalesce("organisation", F.lit(UNKNOWN)).alias("organisation")
    project_details = disable_broadcast(
        rename_project_key(projects).select(
            "project_id", "display_name", "organisation", "assigned_faculty"
        )
    )
    daily_load = explode_periods(load_spans.join(project_details, "project_id", "left"))
    return days.dated(
        daily_load.select(
            "period",
            "project_id",
            *LOAD_MEASURES,
            "display_name",
            organisation,
            reported_faculty(),
        ),
        "report_date",
    )


def compute_cores_by_funding(capacity_returns: DataFrame, days: Calendar) -> DataFrame:
    """Sum site-reported cores per day and funding source. Missing days are not forward-filled."""
    daily_capacity = capacity_returns.withColumn(
        "period", days.grain.period(F.col("day"))
    )
    rename_map = {source: f"{source}_contribution" for source in FUNDING_SOURCES}
    cores = pivot_totals(daily_capacity, days, "source", FUNDING_SOURCES, "cores")
    return days.dated(cores.withColumnsRenamed(rename_map), "report_date")


def cloud_used(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily report of vCPUs in use by home projects, per faculty."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    result_store = Store(spark, store)
    build_report = partial(
        vcpus_in_use, instances, with_assignments(projects, result_store)
    )
    return USED.refresh(result_store, settings, build_report)


def cloud_allocated(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily report of home projects' vCPU quota, per faculty.

    Stored days are the only record of past quotas, so they are rebuilt only under ``rebuild_days``.
    """
    projects, requests = read_tables(spark, source, "projects", "allocation_requests")
    result_store = Store(spark, store)
    build_report = partial(
        vcpus_granted, with_assignments(projects, result_store), requests
    )
    return ALLOCATED.refresh(result_store, settings, build_report)


def cloud_active_users(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh daily counts of home project users (home cells only, other cells only, both) and guests in home cells."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    return ACTIVE_USERS.refresh(
        Store(spark, store), settings, partial(users_by_location, instances, projects)
    )


def cloud_top_projects(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    count: int = 20,
) -> DataFrame:
    """Refresh the daily report of the top ``count`` home projects by vCPUs."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    build_report = partial(largest_projects, instances, projects, count=count)
    return TOP_PROJECTS.refresh(Store(spark, store), settings, build_report)


def cloud_private_cell(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the daily report of instances and vCPUs per project in the private cell."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    result_store = Store(spark, store)
    build_report = partial(
        private_cell_load, instances, with_assignments(projects, result_store)
    )
    return PRIVATE_CELL.refresh(result_store, settings, build_report)


def cloud_capacity(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh daily cores per funding source from the sites' capacity CSVs. Invalid rows are quarantined."""
    result_store = Store(spark, store)
    capacity_returns = save_parsed(
        result_store,
        "cloud_capacity",
        parse_capacity_returns(read_table(spark, source, "saved_files")),
    )
    return CAPACITY.refresh(
        result_store,
        settings,
        lambda days, _: compute_cores_by_funding(capacity_returns, days),
    )
