"""Constants, column expressions and transformations shared by the cloud reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.functions.text import contains_any
from campusmeter.operators.joins import disable_broadcast
from campusmeter.settings import FACULTIES, UNKNOWN, Settings
from campusmeter.sinks.store import Store

LOAD_MEASURES = ("instances", "vcpus")

# Stored table of project-to-faculty assignments, maintained by ``attribute_projects``.
ASSIGNMENTS = "project_faculties"


def machine_load_columns() -> dict[str, Column]:
    """Return one instance's contribution to each measure in ``LOAD_MEASURES``."""
    return {"instances": F.lit(1), "vcpus": F.col("vcpus")}


def machine_location_columns(settings: Settings) -> dict[str, Column]:
    """Return flags for whether an instance is in a home cell, is in a home availability zone, or has no zone."""
    return {
        "home_cell": F.col("cell_name").isin(*settings.home_cells),
        "home_zone": contains_any("availability_zone", settings.home_marker),
        "no_zone": F.isnull("availability_zone"),
    }


def cell_label() -> Column:
    """Return an instance's ``cell`` label. Null and empty names both become the string ``NULL``."""
    return F.expr("coalesce(nullif(cell_name, ''), 'NULL') AS cell")


def reported_faculty() -> Column:
    """Return a project's assigned ``faculty`` if it exactly matches a faculty name, otherwise Unknown."""
    assigned = F.col("assigned_faculty")
    return (
        F.when(assigned.isin(*FACULTIES), assigned).otherwise(UNKNOWN).alias("faculty")
    )


def with_assignments(projects: DataFrame, store: Store) -> DataFrame:
    """Override each project's manually entered faculty with its stored assignment, if any.

    Every job that writes metrics by faculty applies this, keeping all tables in a store consistent.
    """
    assignments = store.table(ASSIGNMENTS)
    if not assignments.version:
        return projects
    stored = disable_broadcast(
        assignments.read().selectExpr("project_id AS id", "allocated_faculty")
    )
    faculty = F.coalesce("allocated_faculty", "assigned_faculty")
    return (
        projects.join(stored, "id", "left")
        .withColumn("assigned_faculty", faculty)
        .drop("allocated_faculty")
    )


def rename_project_key(projects: DataFrame) -> DataFrame:
    """Rename ``id`` to ``project_id`` to match the foreign key in other tables."""
    return projects.withColumnRenamed("id", "project_id")


def is_home_project(settings: Settings) -> Column:
    return contains_any("organisation", settings.home_marker)


def filter_home_projects(projects: DataFrame, settings: Settings) -> DataFrame:
    """Filter to projects of the university and its affiliates, including personal trials."""
    return rename_project_key(projects).filter(is_home_project(settings))


def get_faculty_projects(projects: DataFrame, settings: Settings) -> DataFrame:
    """Return home projects with their reported ``faculty``, excluding personal trials."""
    return (
        filter_home_projects(projects, settings)
        .filter("NOT personal")
        .select("*", reported_faculty())
    )
