"""Reports on allocation requests: current versions, contacts and change history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.alive import active_in_period
from campusmeter.functions.classify import dominant_code
from campusmeter.functions.documents import extract_integer_field
from campusmeter.functions.numbers import zero_if_null
from campusmeter.functions.text import contains_any
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.calendars import Grain
from campusmeter.operators.joins import disable_broadcast
from campusmeter.operators.latest import (
    get_last_per_key,
    prefer_lowest,
    get_latest_rows,
)
from campusmeter.operators.shaping import sum_with_zero_fill
from campusmeter.operators.sweep import deltas_to_levels, states_to_deltas
from campusmeter.plans.cloud.common import (
    get_faculty_projects,
    is_home_project,
    rename_project_key,
    with_assignments,
)
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import StoredTable
from campusmeter.sources.schemas import QUOTA_COLUMNS
from campusmeter.sources.tables import read_table, read_tables

CONTACT_COLUMNS = ("chief_investigator", "contact_email")


def primary_research_code() -> Column:
    """Return the field of research code with the highest weight in a request."""
    slots = (1, 2, 3)
    codes = [F.col(f"field_of_research_{slot}") for slot in slots]
    return dominant_code(codes, [F.col(f"for_percentage_{slot}") for slot in slots])


def _filter_approved(requests: DataFrame) -> DataFrame:
    """Filter to approved requests. A request has no ``project_id`` until it is approved."""
    return requests.filter("project_id <> ''")


def current_allocations(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from each project's most recently modified request.

    A null ``modified_time`` sorts earliest, and ties go to the lowest id.
    """
    versions = _filter_approved(requests).select(
        "project_id", "id", "modified_time", *columns
    )
    return get_last_per_key(
        versions, ["project_id"], ["modified_time", prefer_lowest("id")]
    ).drop("id", "modified_time")


def get_project_contacts(
    projects: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return home projects that have an instance quota and a contact, joined to their current allocation."""
    allocations = current_allocations(
        requests,
        *CONTACT_COLUMNS,
        primary_research_code().alias("for_code"),
        "end_date",
    )
    with_quota = get_faculty_projects(projects, settings).filter("quota_instances > 0")
    return with_quota.join(
        disable_broadcast(allocations.filter("contact_email IS NOT NULL")), "project_id"
    )


def merge_allocations(table: StoredTable, changes: DataFrame) -> None:
    """Upsert request versions into a table with one row per project, writing only changed rows.

    ``action`` is ``kept`` for rows unchanged since the initial load, and ``inserted`` or ``updated``
    for rows written by a later merge. Changes must be batched by modification time, so that
    versions with the same timestamp arrive in the same batch.
    """
    per_timestamp = (
        _filter_approved(changes)
        .groupBy("project_id", "modified_time")
        .agg(
            F.min("id").alias("request_id"),
            F.min_by("contact_email", "id").alias("contact_email"),
            F.count("*").alias("tied_versions"),
        )
    )
    columns = [
        "project_id",
        "request_id",
        "contact_email",
        "modified_time",
        "tied_versions",
    ]
    # After the initial load, incoming rows have a null action until they are selected for upsert.
    action = F.lit(None if table.version else "kept").cast("string").alias("action")
    latest = get_last_per_key(per_timestamp, ["project_id"], ["modified_time"]).select(
        *columns, action
    )

    def select_upserts(candidates: DataFrame) -> DataFrame:
        precedence = F.struct(
            "modified_time", "tied_versions", prefer_lowest("request_id"), "action"
        )
        per_project = candidates.groupBy("project_id").agg(
            F.max_by(F.struct(*candidates.columns), precedence).alias("winner"),
            F.count("action").alias("stored"),
        )
        upserts = per_project.filter("winner.action IS NULL")
        return upserts.selectExpr(
            *(f"winner.{name}" for name in columns),
            "if(stored > 0, 'updated', 'inserted') action",
        )

    table.merge_keys(materialise(latest), ["project_id"], select_upserts)


def allocation_sync(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    changes_since: datetime = datetime(2016, 6, 23),
) -> DataFrame:
    """Maintain one current allocation per project.

    The first run loads the history before ``changes_since``. Every run merges changes from that time onward.
    """
    requests = read_table(spark, source, "allocation_requests")
    table = Store(spark, store).table("current_allocations")
    is_changed = F.col("modified_time") >= timestamp_literal(changes_since)
    if not table.version:
        merge_allocations(
            table, requests.filter(F.isnull("modified_time") | ~is_changed)
        )
    merge_allocations(table, requests.filter(is_changed))
    return table.read()


def allocation_daily_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest request versions per project and day, including ties. Midnight changes count on both days."""
    detail_cols = ["project_id", "contact_email", "modified_time"]
    requests = _filter_approved(
        read_table(spark, source, "allocation_requests")
    ).selectExpr("id AS request_id", *detail_cols)
    modified_time = F.col("modified_time")
    days = F.explode(
        F.sequence(
            Grain.DAY.earliest_period(modified_time), Grain.DAY.period(modified_time)
        )
    )
    changes = get_latest_rows(
        requests.withColumn("period", days), ["project_id", "period"], "modified_time"
    )
    return changes.select(
        Grain.DAY.first_day(F.col("period")).alias("report_date"), *requests.columns
    )


def cloud_allocation_history(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report daily project counts and granted cores by faculty, using the request version effective on each day."""
    projects, requests = read_tables(spark, source, "projects", "allocation_requests")
    days = settings.days
    measures = ["projects", "cores"]
    result_store = Store(spark, store)
    projects = with_assignments(projects, result_store)
    versions = days.from_period(
        requests.selectExpr(
            "project_id", "id", "modified_time", "bigint(cores) AS cores"
        ),
        days.grain.earliest_period(F.col("modified_time")),
    )
    effective = get_last_per_key(
        versions, ["project_id", "period"], ["modified_time", prefer_lowest("id")]
    )
    attributed = effective.join(
        get_faculty_projects(projects, settings), "project_id"
    ).withColumn("projects", F.lit(1))
    history = deltas_to_levels(
        states_to_deltas(attributed, ["project_id"], measures),
        ["faculty"],
        measures,
        days,
    )
    daily = days.dated(
        sum_with_zero_fill(history, days, measures, faculty=FACULTIES), "report_date"
    )
    return result_store.save("cloud_allocation_history", daily)


def cloud_project_contacts(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contacts, primary research code and quotas of each approved home project."""
    projects, requests = read_tables(spark, source, "projects", "allocation_requests")
    contacts = get_project_contacts(projects, requests, settings)
    return contacts.select(
        "project_id",
        *CONTACT_COLUMNS,
        "for_code",
        "end_date",
        "description",
        *QUOTA_COLUMNS,
    )


def cloud_find_allocations(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    people: Sequence[str] = (
        "ilvara.teskow@unihome.example",
        "dorwen.malkiro@unihome.example",
    ),
    name_contains: Sequence[str] = ("informatics",),
) -> DataFrame:
    """Find current allocations that belong to the given people or to home projects with a matching name."""
    projects, requests = read_tables(spark, source, "projects", "allocation_requests")
    emails = [email.lower() for email in people]
    by_investigator, by_contact = (
        F.isnotnull(column) & F.lower(column).isin(emails) for column in CONTACT_COLUMNS
    )
    by_name = contains_any("display_name", *name_contains) & is_home_project(settings)
    detail_cols = [
        *CONTACT_COLUMNS,
        "display_name",
        "description",
        "organisation",
        *QUOTA_COLUMNS,
    ]
    return (
        current_allocations(requests, *CONTACT_COLUMNS)
        .join(rename_project_key(projects), "project_id", "left")
        .select(
            "project_id",
            (by_investigator | by_contact).alias("by_person"),
            by_name.alias("by_name"),
            *detail_cols,
        )
        .filter("by_person OR by_name")
    )


def cloud_allocation_links(spark: SparkSession, source: str) -> DataFrame:
    """Link non-trial projects to the original request referenced in their ``extra`` JSON."""
    projects, requests = read_tables(spark, source, "projects", "allocation_requests")
    non_trial_projects = rename_project_key(projects).filter(
        ~F.col("display_name").ilike("pt-%")
    )
    request_id = extract_integer_field("extra", "allocation_id")
    links = non_trial_projects.select(
        "project_id", "display_name", request_id.alias("request_id")
    )
    original_requests = requests.filter("parent_request_id IS NULL").selectExpr(
        "id AS request_id"
    )
    return links.join(original_requests, "request_id", "left_semi").select(
        *links.columns
    )


def cloud_reclaimable_allocations(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    idle_days: int = 90,
) -> DataFrame:
    """Report approved home projects that are ``idle``, or ``expired`` but still running instances.

    A project can only be idle if it has a quota and a contact and was not first requested within
    the last ``idle_days``. Expired projects are included even if their quota has been withdrawn.
    """
    instances, projects, requests = read_tables(
        spark, source, "instances", "projects", "allocation_requests"
    )
    result_store = Store(spark, store)
    cutoff = timestamp_literal(settings.now - timedelta(idle_days))
    activity = (
        instances.filter(active_in_period(cutoff, timestamp_literal(settings.now)))
        .groupBy("project_id")
        .agg(
            F.bool_or("active").alias("running"),
            F.expr("sum(vcpus) FILTER (WHERE active) AS running_vcpus"),
        )
    )
    first_requested = F.min(
        F.least(F.col("submit_date").cast("timestamp_ntz"), "modified_time")
    )
    recency = requests.groupBy("project_id").agg(
        (first_requested > cutoff).alias("recent")
    )
    is_idle = F.expr(
        "running IS NULL AND recent IS NOT TRUE AND quota_instances > 0 AND contact_email IS NOT NULL"
    )
    finding = F.when(is_idle, "idle").when(
        F.col("running") & (F.col("end_date") < settings.today), "expired"
    )
    findings = (
        get_faculty_projects(with_assignments(projects, result_store), settings)
        .join(
            current_allocations(requests, "contact_email", "end_date").join(
                recency, "project_id"
            ),
            "project_id",
        )
        .join(activity, "project_id", "left")
        .withColumns(
            {"finding": finding, "running_vcpus": zero_if_null("running_vcpus")}
        )
        .filter("finding IS NOT NULL")
        .select(
            "project_id",
            "finding",
            "faculty",
            "contact_email",
            "end_date",
            "quota_vcpus",
            "running_vcpus",
        )
    )
    return result_store.save("cloud_reclaimable_allocations", findings)
