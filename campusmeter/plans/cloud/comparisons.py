"""Compare instance counts under different rules to explain discrepancies between reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.times import timestamp_literal
from campusmeter.operators import lifetimes
from campusmeter.operators.lifetimes import get_active_spans
from campusmeter.operators.presence import (
    count_present,
    mask_where,
    merge_masks,
    spans_to_masks,
)
from campusmeter.operators.shaping import union_all, sum_with_zero_fill
from campusmeter.operators.sweep import deltas_to_levels, spans_to_deltas
from campusmeter.plans.cloud.common import (
    LOAD_MEASURES,
    filter_home_projects,
    machine_load_columns,
    machine_location_columns,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sources.tables import read_table, read_tables

DAILY_RULES = (
    lifetimes.TOUCHES_DAY,
    lifetimes.TOUCHES_DAY_LASTING,
    lifetimes.HELD_ON_DAY,
    lifetimes.RAN_WHOLE_DAY,
)
PERIOD_RULES = (
    lifetimes.ACTIVE_IN_PERIOD,
    lifetimes.ACTIVE_BY_END_TIME,
    lifetimes.CHANGED_OR_RUNNING,
    lifetimes.OVERLAPS_PERIOD,
)


def alive_daily_rules(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cloud-wide daily instance and vCPU counts for each daily activity rule."""
    days = settings.days
    spans = get_active_spans(read_table(spark, source, "instances"), days, *DAILY_RULES)
    load = deltas_to_levels(
        spans_to_deltas(spans, ["rule"], machine_load_columns()),
        ["rule"],
        LOAD_MEASURES,
        days,
    )
    return days.dated(
        sum_with_zero_fill(
            load, days, LOAD_MEASURES, rule=[rule.name for rule in DAILY_RULES]
        ),
        "report_date",
    )


def alive_period_rules(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cloud-wide quarterly instance, project and vCPU counts for each period activity rule."""
    quarters = settings.quarters
    spans = get_active_spans(
        read_table(spark, source, "instances"), quarters, *PERIOD_RULES
    )
    load = deltas_to_levels(
        spans_to_deltas(spans, ["rule"], machine_load_columns()),
        ["rule"],
        LOAD_MEASURES,
        quarters,
    )
    rule_names = [rule.name for rule in PERIOD_RULES]
    project_masks = merge_masks(
        spans_to_masks(spans.filter("project_id IS NOT NULL"), quarters),
        ["project_id"],
        **{rule: mask_where(F.col("rule") == rule) for rule in rule_names},
    )
    project_counts = count_present(
        project_masks, [], **{rule: F.col(rule) for rule in rule_names}
    )
    metrics = union_all(
        [load, project_counts.unpivot("period", rule_names, "rule", "projects")]
    )
    return quarters.labelled(
        sum_with_zero_fill(
            metrics, quarters, ["instances", "projects", "vcpus"], rule=rule_names
        )
    )


def cloud_machines_on_day(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    day: date | None = None,
) -> DataFrame:
    """List the instances active on ``day`` (default: yesterday), with a boolean flag per daily activity rule."""
    day = day or settings.today - timedelta(1)
    day_bounds = timestamp_literal(day), timestamp_literal(day + timedelta(1))
    rule_flags = (
        F.coalesce(rule.holds(*day_bounds), F.lit(False)).alias(rule.name)
        for rule in DAILY_RULES
    )
    detail_cols = ["project_id", "cell_name", "vcpus", "created", "deleted", "active"]
    instances = read_table(spark, source, "instances").filter(
        lifetimes.TOUCHES_DAY.holds(*day_bounds)
    )
    return instances.select(F.col("id").alias("instance_id"), *detail_cols, *rule_flags)


def reconcile_home_counts(
    spark: SparkSession, source: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily home instance counts by cell and by zone, and report other organisations' usage of home cells."""
    instances, projects = read_tables(spark, source, "instances", "projects")
    days = settings.days
    location_cols = machine_location_columns(settings)
    home_instances = instances.withColumns(location_cols).filter(
        "home_cell OR home_zone"
    )
    spans = get_active_spans(home_instances, days, lifetimes.TOUCHES_DAY_BY_END_TIME)
    deltas = (
        spans_to_deltas(spans, ["project_id", *location_cols], machine_load_columns())
        .join(
            filter_home_projects(projects, settings).selectExpr(
                "project_id", "true AS ours"
            ),
            "project_id",
            "left",
        )
        .withColumn(
            "guest", F.expr("home_cell AND project_id IS NOT NULL AND ours IS NULL")
        )
    )
    counts = deltas_to_levels(
        deltas, [*location_cols, "guest"], LOAD_MEASURES, days
    ).selectExpr(
        "period",
        "if(home_cell, instances, 0) AS by_cell",
        "if(home_zone, instances, 0) AS by_zone",
        "by_cell - by_zone AS difference",
        "if(no_zone, by_cell, 0) AS cell_without_zone",
        "if(guest, instances, 0) AS guest_instances",
        "if(guest, vcpus, 0) AS guest_vcpus",
    )
    return days.dated(
        sum_with_zero_fill(counts, days, counts.columns[1:]), "report_date"
    )
