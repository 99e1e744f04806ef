"""Graph analysis of projects connected by shared users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.operators.graph import find_connected_groups, propagate_labels
from campusmeter.settings import NAMED_FACULTIES, UNKNOWN
from campusmeter.sources.tables import read_table, read_tables


def build_project_user_links(instances: DataFrame) -> DataFrame:
    """Return distinct edges between projects (``node``) and the users who launched instances in them (``via``)."""
    return (
        instances.selectExpr("project_id AS node", "created_by AS via")
        .dropna()
        .distinct()
    )


def project_collaboration_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group projects into connected components, linked directly or transitively by shared users."""
    components = find_connected_groups(
        build_project_user_links(read_table(spark, source, "instances"))
    )
    return components.toDF("project_id", "group_id", "group_projects", "group_users")


def faculty_propagation(
    spark: SparkSession, source: str, *, waves: int = 5
) -> DataFrame:
    """Suggest faculties for unassigned projects by propagating labels between projects that share users."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    nodes = projects.selectExpr("id AS node", "assigned_faculty AS label")
    edges = build_project_user_links(instances).join(nodes, "node", "left_semi")
    labels = propagate_labels(
        edges, nodes.filter(F.col("label").isin(*NAMED_FACULTIES)), waves
    )
    suggestions = (
        nodes.select("node").join(labels, "node", "left").fillna({"label": UNKNOWN})
    )
    return suggestions.toDF("project_id", "faculty", "labelled_in")
