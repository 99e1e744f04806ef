"""Attribute cloud projects to faculties using their contacts and field of research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import zero_if_null
from campusmeter.operators.rule_joins import label_by_prefix
from campusmeter.operators.shaping import union_all
from campusmeter.plans.attribution.people import Directory, read_with_directory
from campusmeter.plans.cloud.allocations import (
    get_project_contacts,
    primary_research_code,
)
from campusmeter.plans.cloud.common import ASSIGNMENTS, with_assignments
from campusmeter.plans.cloud.hours import compute_charged_hours
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, OTHER, UNKNOWN, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.rules import Rules
from campusmeter.sources.tables import read_tables


def with_research_faculty(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``research_faculty`` that each ``for_code`` maps to."""
    labelled = label_by_prefix(
        df, "for_code", rules.research_prefix, "research_faculty"
    )
    return labelled.fillna({"research_faculty": UNKNOWN})


def with_candidate_faculties(allocations: DataFrame, directory: Directory) -> DataFrame:
    """Add the ``research_faculty`` for ``for_code`` and the allocation's candidate ``faculties``.

    Candidates come from the chief investigator, falling back to the contact and then the research code.
    """
    person_faculties = F.col("person.faculties")
    faculties = F.when(
        person_faculties == F.lit([UNKNOWN]), F.array("research_faculty")
    ).otherwise(person_faculties)
    labelled = with_research_faculty(allocations, directory.rules)
    resolved = directory.resolve_either(
        labelled, "chief_investigator", "contact_email", any_faculty=True
    )
    return resolved.withColumn("faculties", faculties).drop("person")


def derive_faculties(
    projects: DataFrame, requests: DataFrame, directory: Directory
) -> DataFrame:
    """Return each approved home project with a single ``derived_faculty`` based on the current rules."""
    preferred = directory.settings.preferred_faculty
    faculty = (
        F.when(F.array_size("faculties") == 1, F.get("faculties", 0))
        .when(
            F.array_contains("faculties", F.col("research_faculty")),
            F.col("research_faculty"),
        )
        .when(F.array_contains("faculties", preferred), preferred)
        .otherwise(F.try_element_at(F.array_remove("faculties", OTHER), F.lit(-1)))
    )
    contacts = get_project_contacts(projects, requests, directory.settings)
    return with_candidate_faculties(contacts, directory).withColumn(
        "derived_faculty", faculty
    )


def assign_faculties(
    projects: DataFrame, requests: DataFrame, directory: Directory, store: Store
) -> DataFrame:
    """Insert missing faculty assignments into the store and return the full table.

    Manually assigned faculties are stored unchanged. The rest are flagged as ``derived`` and stored
    with their supporting evidence. ``inserted`` flags the derived rows added by this run.
    """
    evidence_cols = ["for_code", "description", "chief_investigator", "contact_email"]
    derived = derive_faculties(projects, requests, directory)
    candidates = materialise(
        derived.select(
            "project_id", "assigned_faculty", "derived_faculty", *evidence_cols
        )
    )
    manual_assignments = projects.filter("assigned_faculty IS NOT NULL").selectExpr(
        "id AS project_id", "assigned_faculty AS allocated_faculty", "false AS derived"
    )
    derived_assignments = candidates.filter("assigned_faculty IS NULL").selectExpr(
        "project_id",
        "derived_faculty AS allocated_faculty",
        "true AS derived",
        *evidence_cols,
    )
    counts = candidates.agg(
        F.count("*").alias("candidates"),
        F.count_if(F.col("derived_faculty") != UNKNOWN).alias("with_known_faculty"),
    )
    assignments = store.table(ASSIGNMENTS)
    run_version = assignments.version + 1
    incoming = union_all([manual_assignments, derived_assignments]).withColumn(
        "added_in", F.lit(run_version)
    )
    run_concurrently(
        store.spark,
        lambda: assignments.insert_absent(incoming, ["project_id"]),
        lambda: store.save("project_faculty_counts", counts),
    )
    return assignments.read().withColumn(
        "inserted", F.col("derived") & (F.col("added_in") == run_version)
    )


def classify_research_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return each allocation request's primary research code and the faculty it maps to."""
    requests, lookups = read_tables(
        spark, source, "allocation_requests", "site_lookups"
    )
    request_codes = requests.select(
        F.col("id").alias("request_id"), primary_research_code().alias("for_code")
    )
    return with_research_faculty(request_codes, Rules.load(lookups)).withColumnRenamed(
        "research_faculty", "faculty"
    )


def attribute_projects(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign a faculty to each approved home project without overwriting existing assignments."""
    projects, requests, directory = read_with_directory(
        spark, source, settings, "projects", "allocation_requests"
    )
    assignments = assign_faculties(projects, requests, directory, Store(spark, store))
    inserted_code = F.when(F.col("inserted"), F.col("for_code")).alias("for_code")
    return assignments.select(
        "project_id", "allocated_faculty", "inserted", inserted_code
    )


def faculty_assignment_drift(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report projects whose assigned and derived faculties differ, with the vCPU hours a correction would move."""
    instances, projects, requests, directory = read_with_directory(
        spark, source, settings, "instances", "projects", "allocation_requests"
    )
    result_store = Store(spark, store)
    derived = derive_faculties(
        with_assignments(projects, result_store), requests, directory
    )
    drifted = derived.filter("assigned_faculty <> derived_faculty")
    quarterly_hours = compute_charged_hours(instances, settings.quarters, settings)
    project_hours = quarterly_hours.groupBy("project_id").agg(
        F.sum("vcpu_hours").alias("hours")
    )
    findings = drifted.join(project_hours, "project_id", "left").select(
        "project_id",
        F.col("assigned_faculty").alias("stored_faculty"),
        "derived_faculty",
        zero_if_null("hours").alias("hours_affected"),
    )
    return result_store.save("faculty_assignment_drift", findings)
