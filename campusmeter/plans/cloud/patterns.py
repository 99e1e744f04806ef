"""Cloud usage patterns: rolling active users, instance lifetime quantiles and project clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.functions.times import SECONDS_PER_DAY, seconds_between
from campusmeter.operators.calendars import clip
from campusmeter.operators.clustering import assign_clusters
from campusmeter.operators.lifetimes import ACTIVE_IN_PERIOD, get_active_spans
from campusmeter.operators.presence import (
    count_present,
    mask_where,
    merge_masks,
    spans_to_masks,
)
from campusmeter.operators.shaping import union_all
from campusmeter.plans.cloud.common import cell_label
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table

_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

_SHORT_LIFE_SECONDS = SECONDS_PER_DAY
_LONG_LIFE_SECONDS = 30 * SECONDS_PER_DAY
_MIN_MACHINES = 5


def approx_rolling_active_users(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    window_days: int = 30,
) -> DataFrame:
    """Count distinct users and projects active in each day's trailing ``window_days``, per cell and overall (null cell).

    An approximation would suffice, but the counts are exact. Spans are extended by the window and merged
    as bitmasks, whereas daily sketches would require exploding every instance to one row per day.
    """
    days = settings.days
    instances = read_table(spark, source, "instances").select("*", cell_label())
    spans = get_active_spans(
        instances, days.latest(len(days) + window_days - 1), ACTIVE_IN_PERIOD
    )
    extended_spans = clip(
        spans.withColumn("last_period", F.col("last_period") + window_days - 1), days
    )
    instance_masks = spans_to_masks(extended_spans, days)

    def count_distinct_active(id_col: str, output_col: str) -> DataFrame:
        cell_masks = merge_masks(instance_masks, ["cell", id_col])
        all_masks = union_all([cell_masks, merge_masks(cell_masks, [id_col])])
        # Null IDs are not counted, but still produce a row for their cell and day.
        return count_present(
            all_masks,
            ["cell"],
            seen=F.col("mask"),
            **{output_col: mask_where(F.isnotnull(id_col))},
        )

    counts = union_all(
        [
            count_distinct_active("created_by", "users"),
            count_distinct_active("project_id", "projects"),
        ]
    )
    totals = counts.groupBy("period", "cell").agg(
        *(total(name).alias(name) for name in ("users", "projects", "seen"))
    )
    return days.dated(totals.filter("seen > 0").drop("seen"), "report_date")


def approx_lifetime_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail lifetimes of terminated instances per cell and launch year using quantile sketches."""
    created = F.col("created")
    deleted = F.col("deleted")
    terminated_instances = read_table(spark, source, "instances").filter(
        ~F.col("active") & (deleted >= created)
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    lifetime_stats = terminated_instances.groupBy(
        cell_label(), F.year(created.cast("date")).alias("year")
    ).agg(
        F.count("*").alias("instances"),
        F.count_if(created.cast("date") == deleted.cast("date")).alias("same_day"),
        F.percentile_approx(
            seconds_between(created, deleted), probabilities, _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    percentile_cols = {
        f"p{percentile}_seconds": F.get("quantiles", index)
        for index, percentile in enumerate(_PERCENTILES)
    }
    return lifetime_stats.withColumns(percentile_cols).drop("quantiles")


def project_usage_clusters(
    spark: SparkSession, source: str, *, store: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster projects by their shares of short- and long-lived instances to separate burst workloads from services."""
    created = F.col("created")
    deleted = F.col("deleted")
    lifetime = seconds_between(created, deleted)
    has_valid_lifetime = (deleted >= created) | (deleted.isNull() & F.col("active"))
    features = (
        read_table(spark, source, "instances")
        .filter(F.isnotnull("project_id") & has_valid_lifetime)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("machines"),
            (F.count_if(lifetime < _SHORT_LIFE_SECONDS) / F.count("*")).alias(
                "short_share"
            ),
            (
                F.count_if(deleted.isNull() | (lifetime >= _LONG_LIFE_SECONDS))
                / F.count("*")
            ).alias("long_share"),
        )
        .filter(F.col("machines") >= _MIN_MACHINES)
    )
    assignments = assign_clusters(
        materialise(features), "short_share", "long_share", clusters
    )
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("projects"),
        F.avg("short_share").alias("short_share"),
        F.avg("long_share").alias("long_share"),
    )
    saved_assignments, _ = Store(spark, store).save_all(
        project_usage_clusters=assignments, project_usage_cluster_centres=centroids
    )
    return saved_assignments
