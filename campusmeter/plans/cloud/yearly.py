"""Yearly listings of allocated home projects, each attributed to a person and a faculty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.functions.text import map_code_to_label
from campusmeter.operators.calendars import Calendar, Grain, explode_periods
from campusmeter.operators.lifetimes import ACTIVE_BY_END_TIME, get_active_spans
from campusmeter.plans.attribution.people import Directory, read_with_directory
from campusmeter.plans.attribution.projects import with_candidate_faculties
from campusmeter.plans.cloud.allocations import CONTACT_COLUMNS
from campusmeter.plans.cloud.hours import (
    PROJECT_DETAIL_COLUMNS,
    get_allocated_projects,
    compute_project_hours,
)
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, OTHER, UNKNOWN, Settings
from campusmeter.sinks.store import Store

# The hours listing is more granular than faculty level: it labels one institute's department band
# separately and relabels Other as "Staff".
_INSTITUTE_BANDS = {"780": "Bio 21"}
_LISTING_LABELS = {OTHER: "Staff"}


def _read_inputs(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[DataFrame, DataFrame, Directory]:
    instances, projects, requests, directory = read_with_directory(
        spark, source, settings, "instances", "projects", "allocation_requests"
    )
    return instances, get_allocated_projects(projects, requests, settings), directory


def _with_listing_labels(directory: Directory) -> Directory:
    label = F.coalesce(
        map_code_to_label("code", _INSTITUTE_BANDS),
        map_code_to_label("label", _LISTING_LABELS),
        "label",
    )
    bands = directory.rules.department_band.withColumn("label", label)
    return Directory(
        directory.entries,
        replace(directory.rules, department_band=bands),
        directory.settings,
    )


def _export_yearly_listings(
    store: Store,
    name: str,
    listing: DataFrame,
    order_by: Sequence[Column | str],
    totals: DataFrame,
) -> None:
    """Export one CSV listing per year and a TSV summary with one row of totals per year."""
    run_concurrently(
        store.spark,
        lambda: store.exports.csv(
            name, listing, [*order_by, "project_id"], by=["year"]
        ),
        lambda: store.exports.tsv(f"{name}_totals", totals, ["year"]),
    )


def cloud_yearly_vcpus(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    years: int = 6,
) -> DataFrame:
    """Sum instance vCPUs per project for each recent year, regardless of how long the instances ran."""
    instances, allocated_projects, directory = _read_inputs(spark, source, settings)
    active_instances = explode_periods(
        get_active_spans(instances, settings.years.latest(years), ACTIVE_BY_END_TIME)
    )
    project_vcpus = active_instances.groupBy(
        F.col("period").alias("year"), "project_id"
    ).agg(F.sum("vcpus").alias("vcpus"))
    attributed_vcpus = project_vcpus.filter("vcpus > 0").join(
        directory.resolve_either(allocated_projects, *CONTACT_COLUMNS), "project_id"
    )
    entries = attributed_vcpus.selectExpr(
        "year",
        "project_id",
        *PROJECT_DETAIL_COLUMNS,
        "person.display_name AS attributed_to",
        "person.faculty",
        "vcpus",
    )

    output_store = Store(spark, store)
    listing = output_store.save("cloud_yearly_vcpus", entries)
    totals = listing.groupBy("year").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("faculty") == UNKNOWN).alias("unknown_entries"),
    )
    _export_yearly_listings(
        output_store, "cloud_yearly_vcpus", listing, ["vcpus"], totals
    )
    return listing


def cloud_yearly_hours(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each project's yearly vCPU-hours, with all faculties of the person it is attributed to."""
    instances, allocated_projects, directory = _read_inputs(spark, source, settings)
    attributed_projects = _with_listing_labels(directory).resolve_either(
        allocated_projects, *CONTACT_COLUMNS, any_faculty=True
    )
    hours = compute_project_hours(
        instances, attributed_projects, settings.years, settings
    ).selectExpr(
        "period AS year",
        "project_id",
        *PROJECT_DETAIL_COLUMNS,
        "person.display_name AS attributed_to",
        "array_join(person.faculties, ' ') AS faculties",
        "vcpu_hours",
    )

    output_store = Store(spark, store)
    listing = output_store.save("cloud_yearly_hours", hours)
    totals = listing.groupBy("year").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("faculties") == UNKNOWN).alias("unknown_entries"),
        F.sum("vcpu_hours").alias("vcpu_hours"),
        F.format_number(F.sum("vcpu_hours"), 0).alias("vcpu_hours_text"),
    )
    _export_yearly_listings(
        output_store, "cloud_yearly_hours", listing, [F.desc("vcpu_hours")], totals
    )
    return listing


def cloud_yearly_hours_by_cell(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    faculty: str = "MDHS",
) -> DataFrame:
    """Report vCPU-hours per complete year, project and cell for projects associated with the given faculty."""
    instances, allocated_projects, directory = _read_inputs(spark, source, settings)
    years = Calendar.within(Grain.YEAR, settings.history_start, settings.today)
    hours = compute_project_hours(
        instances,
        with_candidate_faculties(allocated_projects, directory),
        years,
        settings,
        ["cell_name"],
    )
    detail_columns = ["year", "project_id", "cell_name", *PROJECT_DETAIL_COLUMNS]
    all_faculty_hours = hours.withColumnRenamed("period", "year").select(
        *detail_columns, "faculties", "vcpu_hours"
    )

    output_store = Store(spark, store)
    entries = output_store.save("cloud_yearly_cell_hours", all_faculty_hours)
    in_faculty = F.array_contains("faculties", faculty)
    listing = entries.filter(in_faculty).select(
        *detail_columns, F.lit(faculty).alias("faculty"), "vcpu_hours"
    )
    totals = entries.groupBy("year").agg(
        F.count_if(in_faculty).alias("entries"),
        total(F.when(in_faculty, F.col("vcpu_hours"))).alias("vcpu_hours"),
        F.count_if(F.col("faculties") == F.lit([UNKNOWN])).alias(
            "entries_without_faculty"
        ),
    )
    _export_yearly_listings(
        output_store,
        "cloud_yearly_hours_by_cell",
        listing,
        ["project_name", "cell_name"],
        totals,
    )
    return listing
