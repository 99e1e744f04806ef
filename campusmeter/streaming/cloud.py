"""Streaming jobs for cloud instance records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmeter.functions.times import seconds_between
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.sweep import deltas_to_levels, sum_deltas
from campusmeter.plans.cloud.common import LOAD_MEASURES, cell_label, with_assignments
from campusmeter.plans.cloud.daily import compute_faculty_deltas
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.store import Store
from campusmeter.sources.tables import read_table
from campusmeter.streaming.feed import CATCH_UP, Feed, create_small_state_session

_ALL_DAYS = Calendar.within(Grain.DAY, date(1970, 1, 1), date.max)


def stream_cloud_used(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    feed: Feed = CATCH_UP,
) -> DataFrame:
    """Update daily instance and vCPU counts per faculty as instance records arrive.

    Each micro-batch is aggregated to daily deltas with the same code as the nightly report, then added to
    the stored deltas. The deltas have no end date, so the table also grows when the date advances without new data.
    The feed must deliver each instance exactly once: records are additive and never update an earlier record.
    """
    projects_df = read_table(spark, source, "projects")
    result_store = Store(spark, store)
    days = settings.days
    deltas_table = result_store.table("live_cloud_changes")
    usage_table = result_store.table("live_cloud_used")

    def refresh_usage() -> None:
        usage_df = deltas_to_levels(
            days.from_period(deltas_table.read(), F.col("period")),
            ["faculty"],
            LOAD_MEASURES,
            days,
        )
        usage_table.replace(days.dated(usage_df.filter("instances > 0"), "report_date"))

    def process_batch(instances_df: DataFrame, batch_id: int) -> None:
        deltas_df = compute_faculty_deltas(
            instances_df,
            with_assignments(projects_df, result_store),
            _ALL_DAYS,
            settings,
        )
        deltas_table.merge(
            deltas_df,
            lambda stored_df, new_df: sum_deltas(
                stored_df.unionByName(new_df), ["faculty"], LOAD_MEASURES
            ),
            batch_id,
        )
        refresh_usage()

    version_before = usage_table.version
    feed.follow(
        feed.read(spark, source, "instances"),
        result_store,
        "live_cloud_used",
        process_batch,
    )
    if usage_table.version == version_before:
        refresh_usage()
    return usage_table.read()


def find_launch_gaps(daily_launches_df: DataFrame) -> DataFrame:
    """Find gaps of over 24 hours between a cell's launches, given each day's ``earliest`` and ``latest`` launch."""
    previous_launch = F.lag("latest").over(
        Window.partitionBy("cell").orderBy("earliest")
    )
    gaps_df = daily_launches_df.select(
        "cell",
        previous_launch.alias("last_launch"),
        F.col("earliest").alias("next_launch"),
    )
    return gaps_df.filter("next_launch - last_launch > INTERVAL 24 HOURS").withColumn(
        "silent_seconds", seconds_between(F.col("last_launch"), F.col("next_launch"))
    )


def stream_launch_silences(
    spark: SparkSession, source: str, *, store: str | None = None, feed: Feed = CATCH_UP
) -> DataFrame:
    """Track launch gaps of over 24 hours per cell, retracting gaps that late records fill.

    Such a gap cannot fit within a calendar day, so the state needs only two timestamps per cell and day.
    """
    result_store = Store(spark, store)
    gaps_table = result_store.table("launch_silences")
    daily_launches_df = (
        feed.read(create_small_state_session(spark), source, "instances")
        .groupBy(cell_label(), F.col("created").cast("date").alias("day"))
        .agg(F.min("created").alias("earliest"), F.max("created").alias("latest"))
    )
    feed.follow_totals(
        daily_launches_df,
        result_store,
        "launch_silences",
        lambda batch_df: gaps_table.replace(find_launch_gaps(batch_df)),
    )
    return gaps_table.read()
