"""Referential integrity checks on the source tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.operators.shaping import union_all
from campusmeter.plans.storage.common import FACULTY_CODES, decode_faculty
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_tables


class ForeignKey(NamedTuple):
    """A child table column that references a parent table's ``id``."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("instances", "project_id", "projects"),
    ForeignKey("instances", "created_by", "user_accounts"),
    ForeignKey("hpc_jobs", "user_id", "user_accounts"),
    ForeignKey("storage_ledger", "application_id", "storage_requests"),
    ForeignKey("storage_ledger", "collection_id", "storage_collections"),
    ForeignKey("storage_readings", "collection_id", "storage_collections"),
)


def check_referential_integrity(
    key: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return one row counting null, matched and dangling child rows, and unreferenced parents.

    ``surely_unused_parents`` follows SQL ``NOT IN`` semantics: a null foreign key could refer to any parent.
    """
    tagged_ids = [
        child_df.selectExpr(f"{key.column} AS id", "1L AS children", "false AS known"),
        parent_df.selectExpr("id", "0L AS children", "true AS known"),
    ]
    per_id = (
        union_all(tagged_ids)
        .groupBy("id")
        .agg(F.sum("children").alias("children"), F.bool_or("known").alias("known"))
    )
    counts = per_id.selectExpr(
        f"'{key.child}.{key.column}' AS child",
        "coalesce(sum(children) FILTER (WHERE id IS NULL), 0) AS null_rows",
        "coalesce(sum(children) FILTER (WHERE known), 0) AS matched_rows",
        "coalesce(sum(children) FILTER (WHERE id IS NOT NULL AND NOT known), 0) AS dangling_rows",
        "count(id) FILTER (WHERE NOT known) AS dangling_keys",
        "count_if(children = 0) AS unused_parents",
    )
    return counts.selectExpr(
        "*", "if(null_rows > 0, 0, unused_parents) AS surely_unused_parents"
    )


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """Count null, matched and dangling rows, and unreferenced parents, for each foreign key."""
    names = sorted({table for key in FOREIGN_KEYS for table in (key.child, key.parent)})
    tables = dict(zip(names, read_tables(spark, source, *names)))
    return union_all(
        check_referential_integrity(key, tables[key.child], tables[key.parent])
        for key in FOREIGN_KEYS
    )


def check_orphans(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """List projects that are not any user's default project, with their request contacts for follow-up."""
    projects, accounts, requests = read_tables(
        spark, source, "projects", "user_accounts", "allocation_requests"
    )
    defaults = accounts.selectExpr(
        "default_project AS project_id", "true AS has_users"
    ).distinct()
    flagged = materialise(
        projects.selectExpr("id AS project_id").join(defaults, "project_id", "left")
    )
    counts = flagged.selectExpr(
        "count(has_users) AS with_users", "count_if(has_users IS NULL) AS without_users"
    )

    orphans = flagged.filter("has_users IS NULL")
    contacts = requests.selectExpr(
        "project_id", "contact_email", "submit_date", "true AS has_request"
    ).distinct()
    with_request = contacts.join(orphans, "project_id", "left_semi")
    without_request = orphans.join(
        requests.select("project_id").distinct(), "project_id", "left_anti"
    )
    findings = union_all(
        [with_request, without_request.selectExpr("project_id", "false AS has_request")]
    )
    stored, _ = Store(spark, store).save_all(
        orphan_projects=findings, orphan_project_counts=counts
    )
    return stored


def check_collection_faculties(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find collections whose requests name no faculty or several, which storage reports may attribute inconsistently.

    A collection requested only by other institutions is External and needs no faculty.
    """
    collections, requests = read_tables(
        spark, source, "storage_collections", "storage_requests"
    )
    is_external = F.col("institution_code") != settings.home_institution
    valid_faculty = F.when(F.col("faculty_code").isin(*FACULTY_CODES), decode_faculty())
    request_stats = requests.groupBy("collection_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_external).alias("external_requests"),
        F.sort_array(F.collect_set(valid_faculty)).alias("faculties"),
    )
    finding = (
        F.when(F.isnull("requests"), "no_request")
        .when(F.array_size("faculties") > 1, "several_faculties")
        .when(
            (F.array_size("faculties") == 0)
            & (F.col("external_requests") < F.col("requests")),
            "no_faculty",
        )
    )
    return (
        collections.selectExpr("id AS collection_id", "name AS collection_name")
        .join(request_stats, "collection_id", "left")
        .withColumns({"finding": finding, "faculties": F.concat_ws(" ", "faculties")})
        .filter("finding IS NOT NULL")
        .select("collection_id", "collection_name", "finding", "faculties")
    )
