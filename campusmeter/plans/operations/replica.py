"""Detect drift in the reporting replica of the instances table and sync it with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.differences import (
    Original,
    RowFilter,
    split_upserts_and_deletes,
    every_row,
    split_unchanged_and_changed,
    row_changes,
)
from campusmeter.operators.lifetimes import TOUCHES_DAY_BY_END_TIME, get_active_spans
from campusmeter.operators.shaping import union_all
from campusmeter.operators.sweep import deltas_to_levels, spans_to_deltas
from campusmeter.plans.cloud.common import machine_location_columns
from campusmeter.plans.operations.landing import IncompleteCopyError
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import StagedWrite, StoredTable
from campusmeter.sources.schemas import REPLICA_TABLE
from campusmeter.sources.tables import read_table

CHANGE_LOG = "replica_changes"
_KEY_COLUMNS = ["id"]


def compute_daily_counts(
    instances: DataFrame, days: Calendar, settings: Settings
) -> DataFrame:
    """Return partial instance counts. Sum ``count`` by ``period`` and ``measure`` to get the daily totals."""
    locations = machine_location_columns(settings)
    created = F.col("created")
    spans = get_active_spans(
        instances.withColumns(locations), days, TOUCHES_DAY_BY_END_TIME
    )
    measures = """array('alive', if(home_zone, 'by_zone', NULL), if(home_cell, 'by_cell', NULL),
                        if(home_cell AND no_zone, 'cell_without_zone', NULL))"""
    active_counts = deltas_to_levels(
        spans_to_deltas(spans, list(locations), {"count": F.lit(1)}),
        list(locations),
        ["count"],
        days,
    )
    launch_days = F.explode(
        F.sequence(days.grain.earliest_period(created), days.grain.period(created))
    )
    launch_counts = (
        days.covering(instances.select(launch_days.alias("period")))
        .groupBy("period")
        .count()
    )
    return active_counts.selectExpr(
        "period", "count", f"explode(array_compact({measures})) AS measure"
    ).unionByName(launch_counts.withColumn("measure", F.lit("launched")))


def reconcile_copies(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    copy: str | None = None,
) -> DataFrame:
    """Report the days on which counts differ between the instances table and its replica, with both counts.

    ``copy`` names a second source whose instances table is compared instead of this source's replica.
    """
    days = settings.days
    tables = {
        "source_count": read_table(spark, source, "instances"),
        "replica_count": (
            read_table(spark, copy, "instances")
            if copy
            else read_table(spark, source, REPLICA_TABLE)
        ),
    }
    counts = [
        compute_daily_counts(df, days, settings).withColumnRenamed("count", name)
        for name, df in tables.items()
    ]
    totals = (
        union_all(counts)
        .groupBy("period", "measure")
        .agg(*(total(name).alias(name) for name in tables))
    )
    mismatches = totals.withColumn(
        "difference", F.expr("source_count - replica_count")
    ).filter("difference <> 0")
    return Store(spark, store).save(
        "reconcile_copies", days.dated(mismatches, "report_date")
    )


def replica_sync(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Merge instance inserts, updates and deletes into the store's copy of the replica, and log the changes.

    The first run seeds the copy from the source's replica. The source and the copy are compared by per-bucket
    digests; only rows in mismatched buckets are joined, and only changed rows are written. If
    every bucket differs, a single join yields both the changed and unchanged rows. The
    merged copy is published once it has been read back and all its digests match; otherwise
    ``IncompleteCopyError`` is raised. Returns this run's changes with each instance's new values, or its
    last known values if it was deleted.
    """
    source_table = Original(read_table(spark, source, "instances"), _KEY_COLUMNS)
    result_store = Store(spark, store)
    # Unlike the default codec, zstd also compresses non-repeating strings such as ids.
    replica = result_store.table(REPLICA_TABLE, compression="zstd")
    if not replica.version:
        replica.replace(read_table(spark, source, REPLICA_TABLE))
    if mismatch_filter := source_table.suspects(replica.read):
        changes, staged_merge = _stage_merge(source_table, replica, mismatch_filter)
        _verify_merge(source_table, staged_merge)
        result_store.log_changes(CHANGE_LOG, changes, replica)
        staged_merge.publish()
        replica.compact()
    else:
        changes = row_changes(
            source_table.rows.limit(0), source_table.rows.limit(0), _KEY_COLUMNS
        )
        if not result_store.table(CHANGE_LOG).version:
            result_store.log_changes(CHANGE_LOG, changes, replica)
    latest = changes.withColumn("latest", F.coalesce("new", "old"))
    return latest.selectExpr(
        "id AS instance_id", "action", "changed_columns", "latest.*"
    )


def _stage_merge(
    source_table: Original, replica: StoredTable, mismatch_filter: RowFilter
) -> tuple[DataFrame, StagedWrite]:
    """Return the changes needed to sync the replica and a staged write that applies them."""
    if mismatch_filter is not every_row:
        changes = materialise(
            row_changes(
                mismatch_filter(source_table.rows),
                replica.read(mismatch_filter),
                _KEY_COLUMNS,
            )
        )
        return changes, replica.patch(
            _KEY_COLUMNS, *split_upserts_and_deletes(changes, _KEY_COLUMNS)
        )
    # Rewrite in full: a patch with this many keys is too large to broadcast, so verification and every
    # later read would shuffle the table.
    unchanged, changes = split_unchanged_and_changed(
        source_table.paired_with(replica.read()), _KEY_COLUMNS
    )
    upserts, _ = split_upserts_and_deletes(changes, _KEY_COLUMNS)
    return changes, replica.draft(unchanged.unionByName(upserts))


def _verify_merge(source_table: Original, staged_merge: StagedWrite) -> None:
    if mismatch_filter := source_table.suspects(staged_merge.read):
        mismatch = row_changes(
            mismatch_filter(source_table.rows),
            staged_merge.read(mismatch_filter),
            _KEY_COLUMNS,
        ).first()
        detail = (
            f"for instance in machine {mismatch.id}"
            if mismatch
            else "which changed during the run"
        )
        raise IncompleteCopyError(f"the merged copy differs from the source, {detail}")
