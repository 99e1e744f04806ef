"""Persisted quarterly cloud summaries and the committee report built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.text import contains_any
from campusmeter.functions.times import quarter_label
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.joins import disable_broadcast, skew_join
from campusmeter.operators.lifetimes import (
    ACTIVE_IN_PERIOD,
    CHANGED_OR_RUNNING,
    Rule,
    get_active_spans,
)
from campusmeter.operators.presence import (
    count_present,
    mask_where,
    merge_masks,
    spans_to_masks,
)
from campusmeter.operators.shaping import (
    pivot_totals,
    union_all,
    unpivot_labels,
    with_percent,
    sum_with_zero_fill,
)
from campusmeter.plans.attribution.people import Directory, read_with_directory
from campusmeter.plans.cloud.common import (
    is_home_project,
    rename_project_key,
    with_assignments,
)
from campusmeter.plans.cloud.hours import get_allocated_projects, compute_project_hours
from campusmeter.plans.summaries import Report, Summary, refresh_all
from campusmeter.settings import DEFAULTS, FACULTIES, NAMED_FACULTIES, OTHER, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_tables

ACTIVITY = Summary("cloud_quarterly_activity", Grain.QUARTER)
USERS = Summary("cloud_quarterly_users", Grain.QUARTER)
HOURS = Summary("cloud_quarterly_hours", Grain.QUARTER)
EXCLUDED_HOURS = Summary("cloud_hours_left_out", Grain.QUARTER, split=Grain.YEAR)

CLOUD_TABLES = ("instances", "projects", "allocation_requests", "user_accounts")

_HEADLINE_COLUMNS = ["projects_active", "home_projects_active", "home_users_active"]


def _get_creator_addresses(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr("id AS created_by", "lower(email) AS address")


def activity_counts(
    instances: DataFrame,
    projects: DataFrame,
    accounts: DataFrame,
    quarters: Calendar,
    settings: Settings,
    all_projects_rule: Rule = CHANGED_OR_RUNNING,
) -> DataFrame:
    """Compute six distinct counts of active projects and users per quarter.

    To match the published series, ``projects_active`` by default excludes instances that ran throughout a
    quarter and were deleted later. Pass ``ACTIVE_IN_PERIOD`` to include them, as the other five counts do.
    """
    rules = {rule.name: rule for rule in (all_projects_rule, ACTIVE_IN_PERIOD)}
    instance_masks = spans_to_masks(
        get_active_spans(instances, quarters, *rules.values()), quarters
    )
    project_creator_masks = merge_masks(
        instance_masks,
        ["project_id", "created_by"],
        listed=mask_where(F.col("rule") == all_projects_rule.name),
        mask=mask_where(F.col("rule") == ACTIVE_IN_PERIOD.name),
    )
    masks_with_email = skew_join(
        materialise(project_creator_masks, compression="zstd"),
        _get_creator_addresses(accounts),
        "created_by",
        grows=True,
    )
    memberships = materialise(masks_with_email, compression="zstd")
    active_mask = F.col("mask")
    home_user_mask = mask_where(contains_any("address", settings.home_marker))
    project_masks = merge_masks(
        memberships,
        ["project_id"],
        listed=F.col("listed"),
        mask=active_mask,
        ours=home_user_mask,
    )
    project_attributes = disable_broadcast(
        rename_project_key(projects).select("project_id", "organisation", "personal")
    )
    project_counts = count_present(
        project_masks.filter("project_id IS NOT NULL").join(
            project_attributes, "project_id", "left"
        ),
        [],
        projects_active=F.col("listed"),
        home_projects_active=mask_where(is_home_project(settings) & ~F.col("personal")),
        all_home_projects_active=mask_where(is_home_project(settings)),
        home_participation=F.col("ours"),
    )
    users_with_email = memberships.filter("address IS NOT NULL")
    email_counts = count_present(
        merge_masks(users_with_email, ["address"]), [], all_users_active=active_mask
    )
    user_counts = count_present(
        merge_masks(users_with_email, ["created_by"], mask=home_user_mask),
        [],
        home_users_active=active_mask,
    )
    counts = union_all([project_counts, email_counts, user_counts])
    return quarters.dated(
        sum_with_zero_fill(counts, quarters, counts.columns[1:]), "quarter_end"
    )


def users_by_faculty(
    instances: DataFrame,
    accounts: DataFrame,
    directory: Directory,
    quarters: Calendar,
    settings: Settings,
) -> DataFrame:
    """Count distinct home-user emails with an active instance per quarter, pivoted by faculty."""
    creator_masks = merge_masks(
        spans_to_masks(
            get_active_spans(instances, quarters, ACTIVE_IN_PERIOD), quarters
        ),
        ["created_by"],
    )
    home_accounts = _get_creator_addresses(accounts).filter(
        contains_any("address", settings.home_marker)
    )
    email_masks = merge_masks(
        creator_masks.join(disable_broadcast(home_accounts), "created_by"), ["address"]
    )
    attributed_masks = directory.resolve(email_masks, "address").select(
        "person.faculty", "block", "mask"
    )
    user_counts = count_present(attributed_masks, ["faculty"], users=F.col("mask"))
    return quarters.dated(
        pivot_totals(user_counts, quarters, "faculty", FACULTIES, "users"),
        "quarter_end",
    )


def compute_attributed_hours(
    instances: DataFrame,
    projects: DataFrame,
    requests: DataFrame,
    quarters: Calendar,
    settings: Settings,
) -> DataFrame:
    """Compute rounded ``vcpu_hours`` per allocated project and ``period``, with the assigned faculty."""
    project_hours = compute_project_hours(
        instances,
        get_allocated_projects(projects, requests, settings),
        quarters,
        settings,
    )
    return project_hours.select(
        "period", "project_id", "project_name", "assigned_faculty", "vcpu_hours"
    )


def get_excluded_hours(hours: DataFrame, quarters: Calendar) -> DataFrame:
    """Return the project hours whose assigned faculty is null or not in ``FACULTIES``."""
    is_unattributed = F.isnull("assigned_faculty") | ~F.col("assigned_faculty").isin(
        *FACULTIES
    )
    return quarters.dated(hours.filter(is_unattributed), "quarter_end")


def pivot_hours_by_faculty(hours: DataFrame, quarters: Calendar) -> DataFrame:
    """Sum rounded project hours per quarter, pivoted by faculty. Projects without a faculty are excluded."""
    return quarters.dated(
        pivot_totals(hours, quarters, "assigned_faculty", FACULTIES, "vcpu_hours"),
        "quarter_end",
    )


def build_hours_report(
    instances: DataFrame, projects: DataFrame, requests: DataFrame, store: Store
) -> Report:
    """Build the ``HOURS`` report. It writes excluded projects first so they exist for every published quarter."""

    def run_report(quarters: Calendar, settings: Settings) -> DataFrame:
        attributed_projects = with_assignments(projects, store)
        hours = materialise(
            compute_attributed_hours(
                instances, attributed_projects, requests, quarters, settings
            )
        )
        EXCLUDED_HOURS.table(store).replace_periods(
            get_excluded_hours(hours, quarters), "quarter_end", quarters
        )
        return pivot_hours_by_faculty(hours, quarters)

    return run_report


def build_quarterly_reports(
    instances: DataFrame,
    projects: DataFrame,
    requests: DataFrame,
    accounts: DataFrame,
    directory: Directory,
    store: Store,
) -> dict[Summary, Report]:
    """Map the three quarterly summaries to their report functions, for use with ``refresh_all``."""
    return {
        HOURS: build_hours_report(instances, projects, requests, store),
        ACTIVITY: partial(activity_counts, instances, projects, accounts),
        USERS: partial(users_by_faculty, instances, accounts, directory),
    }


def build_committee_sections(
    activity: DataFrame, users: DataFrame, hours: DataFrame
) -> DataFrame:
    """Combine the headline counts with each faculty's users and hours as a share of the university total."""

    def compute_faculty_shares(pivoted: DataFrame) -> DataFrame:
        unpivoted = unpivot_labels(
            pivoted, ["quarter_end"], NAMED_FACULTIES, "faculty", "value"
        )
        label = F.when(F.col("faculty") == OTHER, "SERVICES").otherwise(
            F.upper("faculty")
        )
        return with_percent(unpivoted, ["quarter_end"], "value").withColumn(
            "label", label
        )

    sections = {
        "projects": activity.unpivot(
            "quarter_end", _HEADLINE_COLUMNS, "label", "value"
        ),
        "users": compute_faculty_shares(users),
        "hours": compute_faculty_shares(hours),
    }
    rows = union_all(
        section.withColumn("section", F.lit(name)) for name, section in sections.items()
    )
    quarter = quarter_label(F.col("quarter_end")).alias("quarter_label")
    return rows.select(quarter, "section", "label", "value", "percent")


def get_latest_quarter(table: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the row with the latest ``quarter_end`` within an inclusive date range."""
    return (
        table.filter(F.col("quarter_end").between(start_date, end_date))
        .orderBy(F.desc("quarter_end"))
        .limit(1)
    )


def cloud_quarterly_activity(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the six distinct counts of active projects and users for each complete quarter."""
    instances, projects, accounts = read_tables(
        spark, source, "instances", "projects", "user_accounts"
    )
    return ACTIVITY.refresh(
        Store(spark, store),
        settings,
        partial(activity_counts, instances, projects, accounts),
    )


def cloud_quarterly_users(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the quarterly counts of active home users, grouped by their faculty in the directory."""
    instances, accounts, directory = read_with_directory(
        spark, source, settings, "instances", "user_accounts"
    )
    return USERS.refresh(
        Store(spark, store),
        settings,
        partial(users_by_faculty, instances, accounts, directory),
    )


def cloud_quarterly_hours(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh quarterly vCPU-hours by faculty, saving projects without a faculty to a separate table."""
    instances, projects, requests = read_tables(
        spark, source, "instances", "projects", "allocation_requests"
    )
    output_store = Store(spark, store)
    return HOURS.refresh(
        output_store,
        settings,
        build_hours_report(instances, projects, requests, output_store),
    )


def cloud_committee_report(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    newest_between: Sequence[date] | None = None,
) -> DataFrame:
    """Refresh the quarterly tables and build the cloud committee report from them.

    The report covers every stored quarter, or only the latest within the inclusive range ``newest_between``.
    """
    output_store = Store(spark, store)
    sources = read_with_directory(spark, source, settings, *CLOUD_TABLES)
    tables = refresh_all(
        output_store, settings, build_quarterly_reports(*sources, output_store)
    )
    if newest_between:
        tables = {
            summary: get_latest_quarter(table, *newest_between)
            for summary, table in tables.items()
        }
    report = output_store.save(
        "cloud_committee_report",
        build_committee_sections(tables[ACTIVITY], tables[USERS], tables[HOURS]),
    )
    output_store.exports.tsv(
        "cloud_committee_report", report, ["quarter_label", "label"], by=["section"]
    )
    return report
