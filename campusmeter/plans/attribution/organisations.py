"""Standardise each project's organisation name, which determines whether the home reports include it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.text import contains_any, trim_blanks
from campusmeter.operators.joins import skew_join
from campusmeter.plans.cloud.common import is_home_project, rename_project_key
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sources.tables import read_tables


def get_mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the most frequent non-empty string per key, breaking ties by the first in code-point order."""
    counts = (
        df.filter(F.isnotnull(key) & (F.col(value_col) != ""))
        .groupBy(key, value_col)
        .count()
    )
    return counts.groupBy(key).agg(
        F.min_by(value_col, F.struct(-F.col("count"), value_col)).alias(value_col)
    )


def get_member_domains(instances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the most common email ``domain`` among each project's members.

    Members are the accounts that launched an instance in the project or have it as their default.
    """
    email_domain = F.lower(trim_blanks(F.substring_index("email", "@", -1)))
    with_domain = accounts.filter(F.col("email").contains("@")).withColumn(
        "domain", email_domain
    )
    creators = instances.selectExpr("project_id", "created_by AS id")
    members = (
        creators.union(with_domain.select("default_project", "id")).dropna().distinct()
    )
    return get_mode_per_key(
        skew_join(members, with_domain.select("id", "domain"), "id", "inner"),
        "project_id",
        "domain",
    )


def organisation_suggestions(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a canonical organisation name for each project, based on its users' email domains.

    A domain's canonical name is the most common spelling among its projects. A project with no
    organisation uses its own domain. Other projects use the most common domain for their spelling,
    so that a single project with mostly guest users is not reassigned. ``changes_home`` flags
    projects that would be added to or removed from the home reports.
    """
    projects, instances, accounts = read_tables(
        spark, source, "projects", "instances", "user_accounts"
    )
    spelling = F.nullif(trim_blanks("organisation"), F.lit("")).alias("spelling")
    project_domains = rename_project_key(projects).join(
        get_member_domains(instances, accounts), "project_id", "left"
    )
    project_domains = materialise(
        project_domains.select("project_id", "organisation", "domain", spelling)
    )
    top_domains = get_mode_per_key(project_domains, "spelling", "domain").toDF(
        "spelling", "usual_domain"
    )
    canonical_names = get_mode_per_key(project_domains, "domain", "spelling").toDF(
        "deciding_domain", "name"
    )
    lookup_domain = F.expr("if(spelling IS NULL, domain, usual_domain)")
    with_join_key = skew_join(project_domains, top_domains, "spelling").withColumn(
        "deciding_domain", lookup_domain
    )
    suggestion = F.coalesce("name", "spelling")
    return skew_join(with_join_key, canonical_names, "deciding_domain").select(
        "project_id",
        "organisation",
        "domain",
        suggestion.alias("suggested_organisation"),
        (
            contains_any(suggestion, settings.home_marker) != is_home_project(settings)
        ).alias("changes_home"),
    )
