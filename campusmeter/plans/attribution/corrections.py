"""Apply staff corrections to stored faculty assignments. This is the only way to update an existing assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.operators.shaping import union_all
from campusmeter.plans.cloud.common import ASSIGNMENTS
from campusmeter.session import run_concurrently
from campusmeter.settings import FACULTIES
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table

CHANGE_LOG = "project_faculty_changes"
REJECTS = "rejected_faculty_corrections"


def correct_faculties(store: Store, corrections: DataFrame) -> DataFrame:
    """Upsert (``project_id``, ``faculty``) corrections into the stored assignments and return each project's outcome.

    A correction is valid if it exactly matches a faculty name and no other correction for the project
    names a different valid faculty. ``action`` is ``kept`` if there is no correction, ``rejected`` if
    none is valid, and otherwise ``inserted``, ``confirmed`` or ``updated``. Reports use the new
    faculties from their next period onward; stored periods are not backfilled.
    """
    table = store.table(ASSIGNMENTS)
    existing = table.read()
    next_version = F.lit(table.version + 1)
    submitted = corrections.select("project_id", "faculty").dropna()
    valid_faculty = F.when(F.col("faculty").isin(*FACULTIES), F.col("faculty"))
    unique_faculty = F.when(
        F.min(valid_faculty) == F.max(valid_faculty), F.min(valid_faculty)
    )
    proposals = submitted.groupBy("project_id").agg(
        unique_faculty.alias("corrected"), F.count("*").alias("entered")
    )
    action = """CASE WHEN entered IS NULL THEN 'kept' WHEN corrected IS NULL THEN 'rejected'
                     WHEN previous_faculty IS NULL THEN 'inserted' WHEN corrected = previous_faculty THEN 'confirmed'
                     ELSE 'updated' END AS action"""
    outcomes = materialise(
        existing.selectExpr("project_id", "allocated_faculty AS previous_faculty")
        .join(proposals, "project_id", "full")
        .selectExpr("project_id", "previous_faculty", "corrected", action)
    )

    changes = outcomes.filter("action IN ('inserted', 'updated')")
    updated = existing.join(
        changes.select("project_id", "corrected"), "project_id", "left"
    )
    inserted = changes.filter("action = 'inserted'").withColumns(
        {"derived": F.lit(False), "added_in": next_version}
    )
    faculty = F.coalesce("corrected", "allocated_faculty")
    merged = union_all([updated, inserted]).withColumn("allocated_faculty", faculty)
    log_entries = changes.selectExpr(
        "project_id", "previous_faculty AS old_faculty", "corrected AS new_faculty"
    )
    applied = outcomes.selectExpr("project_id", "corrected AS faculty")
    draft, *_ = run_concurrently(
        store.spark,
        lambda: table.draft(merged.select(*existing.columns)),
        lambda: store.log_changes(CHANGE_LOG, log_entries, table),
        lambda: store.save(
            REJECTS, submitted.join(applied, submitted.columns, "left_anti")
        ),
    )
    draft.publish()
    result = outcomes.join(table.read(), "project_id", "left")
    return result.select(
        "project_id", "previous_faculty", "allocated_faculty", "action"
    )


def apply_faculty_corrections(
    spark: SparkSession, source: str, *, store: str, corrections: str | None = None
) -> DataFrame:
    """Apply manual corrections to the stored assignments, logging each change and quarantining invalid rows.

    ``corrections`` is a CSV file with the header ``project_id,faculty``. If omitted, the faculties in
    the source projects table are used. Raises ``UnknownTableError`` if no assignments are stored yet.
    """
    if corrections:
        submitted = spark.read.csv(
            corrections,
            "project_id string, faculty string",
            header=True,
            enforceSchema=False,
        )
    else:
        submitted = read_table(spark, source, "projects").selectExpr(
            "id AS project_id", "assigned_faculty AS faculty"
        )
    return correct_faculties(Store(spark, store), submitted)
