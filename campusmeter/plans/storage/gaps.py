"""Detect gaps in gauge readings, where the reports forward-fill the last reading regardless of ledger changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE, zero_if_null, total
from campusmeter.functions.times import timestamp_literal
from campusmeter.operators.joins import skew_join
from campusmeter.operators.shaping import union_all
from campusmeter.plans.storage.common import GAUGE_KEYS, filter_reported_products
from campusmeter.plans.storage.gauges import (
    has_gauge_and_timestamp,
    filter_readings_before,
)
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sources.tables import read_tables


def find_reading_gaps(
    readings: DataFrame, longer_than_days: int, settings: Settings
) -> DataFrame:
    """Find each gauge's long gaps before today, with ``last_read``, ``next_read`` (if any) and ``carried_gb``.

    No such gap fits inside a bucket of ``longer_than_days`` days, so only each bucket's first and last
    timestamps are sorted. This bounds a gauge's window partition by the date range, however often it was read.
    """
    read_time = F.col("extraction_date")
    by_timestamp = filter_readings_before(
        readings.filter(has_gauge_and_timestamp()), settings.today
    ).groupBy(*GAUGE_KEYS, read_time)
    sums = by_timestamp.agg(total("used_capacity").cast(AMOUNT_TYPE).alias("used"))
    buckets = sums.groupBy(
        *GAUGE_KEYS, F.floor(F.unix_date(read_time.cast("date")) / longer_than_days)
    ).agg(
        F.min(read_time).alias("first_read"),
        F.max(read_time).alias("last_read"),
        F.max_by("used", read_time).alias("carried_gb"),
    )
    next_read = (
        F.lead("first_read")
        .over(Window.partitionBy(*GAUGE_KEYS).orderBy("last_read"))
        .alias("next_read")
    )
    gap_duration = F.coalesce("next_read", timestamp_literal(settings.today)) - F.col(
        "last_read"
    )
    return buckets.select(*GAUGE_KEYS, "last_read", next_read, "carried_gb").filter(
        gap_duration > timedelta(longer_than_days)
    )


def with_grants(gaps: DataFrame, ledger: DataFrame, settings: Settings) -> DataFrame:
    """Add the ledger balance at the start and end of each materialised gap, and the amount ``handed_back`` during it.

    Ledger entries are pre-aggregated by the next gap boundary, so only those sums need sorting.
    """
    cutoff = timestamp_literal(settings.today)
    edges = gaps.select(
        "*",
        F.posexplode(F.array("last_read", F.coalesce("next_read", cutoff))).alias(
            "side", "edge"
        ),
    )
    entry_time = F.coalesce(
        "creation_date", timestamp_literal(settings.undated_grant_day)
    )
    edges_by_gauge = materialise(
        edges.groupBy(*GAUGE_KEYS).agg(F.collect_set("edge").alias("edges"))
    )
    next_edge = F.array_min(F.filter("edges", lambda edge: edge >= entry_time)).alias(
        "edge"
    )
    sums = (
        skew_join(
            ledger.filter(entry_time < cutoff), edges_by_gauge, GAUGE_KEYS, "inner"
        )
        .groupBy(*GAUGE_KEYS, next_edge)
        .agg(
            F.sum("size_gb").alias("granted"),
            F.expr("sum(if(size_gb < 0, -size_gb, 0)) AS returned"),
        )
        .filter("edge IS NOT NULL")
    )
    window = Window.partitionBy(*GAUGE_KEYS).orderBy("edge")
    running_totals = {
        name: zero_if_null(F.sum(name).over(window)) for name in ("granted", "returned")
    }
    measures = {
        "granted_before": "if(side = 0, granted, 0)",
        "granted_after": "if(side = 1, granted, 0)",
        "handed_back": "if(side = 1, returned, -returned)",
    }
    by_gap = (
        union_all([edges, sums])
        .withColumns(running_totals)
        .filter("side IS NOT NULL")
        .groupBy(*gaps.columns)
    )
    return by_gap.agg(
        *(
            F.sum(F.expr(expr)).cast(AMOUNT_TYPE).alias(name)
            for name, expr in measures.items()
        )
    )


def storage_reading_gaps(
    spark: SparkSession,
    source: str,
    *,
    settings: Settings = DEFAULTS,
    longer_than_days: int = 30,
) -> DataFrame:
    """Report long gaps in gauge readings, with the forward-filled usage and any storage released during each gap."""
    readings, ledger = read_tables(spark, source, "storage_readings", "storage_ledger")
    gaps = materialise(
        find_reading_gaps(
            filter_reported_products(readings, settings), longer_than_days, settings
        )
    )
    return with_grants(gaps, ledger, settings)
