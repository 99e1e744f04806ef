"""Restate stored cloud history of any age from late-arriving and corrected instance records.

The nightly harvest never reprocesses a stored period. This job recomputes only the periods affected
by a changed instance, and writes only the rows whose values differ.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.times import MILLIS_PER_DAY, epoch_to_utc_date
from campusmeter.operators.calendars import Calendar
from campusmeter.operators.differences import (
    RowFilter,
    split_upserts_and_deletes,
    pairs_to_changes,
    every_row,
    row_changes,
    pair_rows_by_series,
)
from campusmeter.operators.joins import disable_broadcast, skew_join
from campusmeter.operators.lifetimes import get_bounding_spans
from campusmeter.operators.presence import merge_masks, spans_to_masks
from campusmeter.operators.shaping import union_all
from campusmeter.plans.attribution.people import read_with_directory
from campusmeter.plans.cloud import daily, quarterly
from campusmeter.plans.cloud.common import with_assignments
from campusmeter.plans.operations.downloads import (
    read_published_points,
    republish_charts,
)
from campusmeter.plans.operations.harvest import RUN_LOG, get_measure_columns
from campusmeter.plans.operations.replica import CHANGE_LOG
from campusmeter.plans.summaries import Report, Summary
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.schemas import REPLICA_TABLE

FIGURE_LOG = "restated_figures"
PROGRESS = "restated_versions"

_LISTINGS = (daily.TOP_PROJECTS, daily.PRIVATE_CELL, quarterly.EXCLUDED_HOURS)
_FIGURE_KEYS = ["table_name", "period", "project_id", "column_name"]


def restate(
    source: str, store: Store, changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate the figures affected by a change log's ``old`` and ``new`` instances, and return those that changed.

    Figures are recomputed from the current source, including current faculty assignments, so replaying
    a log is idempotent. Quotas do not depend on instances and are never restated. The figures are
    logged before any table is updated and the charts are republished last, so an interrupted run can
    be completed by rerunning it. Raises ``UnknownTableError`` if the cloud has not been harvested.
    """
    instances = _union_old_and_new(changes)
    lifetimes = materialise(instances.drop("project_id"), compression="zstd")
    projects = materialise(instances.select("project_id").distinct())
    reports = _build_reports(source, store, projects, settings)
    harvested = {
        summary.grain: _get_harvested_periods(summary, store)
        for summary in (daily.USED, quarterly.HOURS)
    }

    def diff_summary(summary: Summary) -> DataFrame:
        table = summary.table(store)
        affected = _get_affected_periods(
            lifetimes, _get_covered_periods(summary, harvested[summary.grain], store)
        )
        if not affected:
            return row_changes(
                table.read().limit(0), table.read().limit(0), _keys(summary)
            )
        calendar = Calendar(summary.grain, min(affected), max(affected))
        is_affected = summary.grain.period(F.col(summary.date_column)).isin(affected)
        stored = table.read_periods(summary.date_column, calendar).filter(is_affected)
        recomputed = reports[summary](calendar, settings).filter(is_affected)
        keys = _keys(summary)
        if summary is not daily.PRIVATE_CELL:
            return materialise(row_changes(recomputed, stored, keys))
        pairs = pair_rows_by_series(recomputed, stored, keys, "project_id")
        return materialise(
            pairs_to_changes(
                pairs.join(disable_broadcast(projects), "project_id", "left_semi"), keys
            )
        )

    differences = _map_summaries_concurrently(store, list(reports), diff_summary)
    changed = [summary for summary, df in differences.items() if not df.isEmpty()]
    logged = {
        summary: df
        for summary, df in differences.items()
        if summary is not quarterly.EXCLUDED_HOURS
    }
    figures = union_all(
        _get_changed_figures(summary, df, store) for summary, df in logged.items()
    )
    if changed:
        store.add_to_log(FIGURE_LOG, figures, ["table_name", "version"])
        _map_summaries_concurrently(
            store,
            changed,
            lambda summary: _apply_differences(summary, differences[summary], store),
        )
    republish_charts(store)
    return _with_published_values(figures, logged, store)


def _union_old_and_new(changes: DataFrame) -> DataFrame:
    """Return the old and new instance records, skipping zone-only changes since no harvested table uses the zone."""
    relevant = changes.filter("NOT changed_columns <=> 'availability_zone'")
    instances = relevant.selectExpr("inline(array_compact(array(old, new)))")
    return instances.select("project_id", "created", "deleted", "active")


def _build_reports(
    source: str, store: Store, changed_projects: DataFrame, settings: Settings
) -> dict[Summary, Report]:
    instances, projects, requests, accounts, directory = read_with_directory(
        store.spark, source, settings, *quarterly.CLOUD_TABLES
    )
    attributed = with_assignments(projects, store)
    private = instances.filter(F.col("cell_name") == settings.private_cell).drop(
        "id", "created_by", "availability_zone"
    )
    affected_private = skew_join(
        private, changed_projects, "project_id", "left_semi", grows=True, presort=True
    )
    hours_lock = Lock()

    @cache
    def compute_hours(quarters: Calendar) -> DataFrame:
        return materialise(
            quarterly.compute_attributed_hours(
                instances, attributed, requests, quarters, settings
            )
        )

    def get_hours(quarters: Calendar) -> DataFrame:
        """Return the cached hours under a lock, since two concurrently compared tables share them."""
        with hours_lock:
            return compute_hours(quarters)

    return {
        daily.PRIVATE_CELL: partial(
            daily.private_cell_load, affected_private, attributed
        ),
        daily.TOP_PROJECTS: partial(daily.largest_projects, instances, projects),
        daily.ACTIVE_USERS: partial(daily.users_by_location, instances, projects),
        daily.USED: partial(daily.vcpus_in_use, instances, attributed),
        quarterly.ACTIVITY: partial(
            quarterly.activity_counts, instances, projects, accounts
        ),
        quarterly.USERS: partial(
            quarterly.users_by_faculty, instances, accounts, directory
        ),
        quarterly.HOURS: lambda quarters, _: quarterly.pivot_hours_by_faculty(
            get_hours(quarters), quarters
        ),
        quarterly.EXCLUDED_HOURS: lambda quarters, _: quarterly.get_excluded_hours(
            get_hours(quarters), quarters
        ),
    }


def _get_harvested_periods(dense_summary: Summary, store: Store) -> Calendar:
    """Return the periods known to be covered by all tables of a grain. A listing may have no rows for some."""
    (first,) = (
        dense_summary.table(store).read().agg(F.min(dense_summary.date_column)).first()
    )
    (last_run,) = (
        store.read(RUN_LOG).filter("command <> 'storage'").agg(F.max("today")).first()
    )
    return Calendar(
        dense_summary.grain,
        dense_summary.grain.number(first),
        dense_summary.grain.number(last_run or first) - 1,
    )


def _get_covered_periods(
    summary: Summary, harvested: Calendar, store: Store
) -> Calendar:
    """Return the periods one table covers. Writing past them would make the next harvest skip those in between."""
    last = summary.table(store).greatest(summary.date_column)
    return (
        replace(harvested, last=max(harvested.last, summary.grain.number(last)))
        if last
        else harvested
    )


def _get_affected_periods(instances: DataFrame, calendar: Calendar) -> list[int]:
    """Return the periods the instances may contribute to. Collects one bitmask per 64 periods to the driver."""
    masks = merge_masks(
        spans_to_masks(get_bounding_spans(instances, calendar), calendar), []
    ).collect()
    return [
        block + bit for block, mask in masks for bit in range(64) if mask >> bit & 1
    ]


def _keys(summary: Summary) -> list[str]:
    return (
        [summary.date_column, "project_id"]
        if summary in _LISTINGS
        else [summary.date_column]
    )


def _map_summaries_concurrently(
    store: Store, summaries: Sequence[Summary], func: Callable
) -> Mapping[Summary, DataFrame]:
    return dict(
        zip(
            summaries,
            run_concurrently(
                store.spark, *(partial(func, summary) for summary in summaries)
            ),
        )
    )


def _apply_differences(summary: Summary, differences: DataFrame, store: Store) -> None:
    table, keys = summary.table(store), _keys(summary)
    table.patch(keys, *split_upserts_and_deletes(differences, keys)).publish()
    table.compact()


def _explode_figures(summary: Summary, df: DataFrame, structs_sql: str) -> DataFrame:
    """Explode each table row into one row per figure, given a comma-separated list of SQL structs."""
    project_sql = "project_id" if summary in _LISTINGS else "string(NULL) AS project_id"
    return df.selectExpr(
        f"'{summary.name}' AS table_name",
        f"{summary.date_column} AS period",
        project_sql,
        f"inline(array({structs_sql}))",
    )


def _get_changed_figures(
    summary: Summary, differences: DataFrame, store: Store
) -> DataFrame:
    """Return each changed figure, tagged with its table's next ``version``."""
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, old.{name} AS old_value, new.{name} AS new_value)"
        for name in get_measure_columns(differences.select("new.*"))
    )
    changed = _explode_figures(summary, differences, structs_sql).filter(
        "NOT old_value <=> new_value"
    )
    return changed.withColumn("version", F.lit(summary.table(store).version + 1))


def _build_restated_row_filter(differences: DataFrame) -> RowFilter:
    """Build a filter for a daily listing's changed rows. Using only project as the join key co-locates similar rows."""
    by_project = differences.groupBy(F.col("project_id").alias("project"))
    days = disable_broadcast(by_project.agg(F.collect_set("report_date").alias("days")))
    is_restated = F.expr("project_id = project AND array_contains(days, report_date)")
    return lambda df: df.join(days, is_restated).select(*df.columns)


def _with_published_values(
    figures: DataFrame, differences: Mapping[Summary, DataFrame], store: Store
) -> DataFrame:
    """Join each figure to its current values in the stored tables and the published charts."""

    def read_stored_figures(summary: Summary) -> DataFrame:
        row_filter = (
            _build_restated_row_filter(differences[summary])
            if summary is daily.PRIVATE_CELL
            else every_row
        )
        df = summary.table(store).read(row_filter)
        structs_sql = ", ".join(
            f"struct('{name}' AS column_name, {name} AS new_value)"
            for name in get_measure_columns(df)
        )
        return _explode_figures(summary, df, structs_sql)

    def select_key_value(df: DataFrame, value_column: str) -> DataFrame:
        return df.select(F.struct(*_FIGURE_KEYS).alias("figure"), value_column)

    published = read_published_points(store).withColumns(
        {
            "period": epoch_to_utc_date(F.col("epoch_ms"), MILLIS_PER_DAY),
            "project_id": F.lit(None).cast("string"),
            "column_name": F.lower("series_key"),
            "published_value": F.col("value"),
        }
    )
    changed = select_key_value(figures, "old_value")
    stored = select_key_value(
        union_all(map(read_stored_figures, differences)), "new_value"
    )
    # Unlike the outer join, this semi join can avoid shuffling the tables when only a few figures changed.
    current = stored.join(disable_broadcast(changed), "figure", "left_semi")
    return (
        changed.join(disable_broadcast(current), "figure", "left")
        .join(select_key_value(published, "published_value"), "figure", "left")
        .select("figure.*", "old_value", "new_value", "published_value")
    )


def restate_cloud_history(
    spark: SparkSession,
    source: str,
    *,
    store: str,
    settings: Settings = DEFAULTS,
    log: str = CHANGE_LOG,
    after_version: int | None = None,
) -> DataFrame:
    """Apply instance changes to all stored cloud history, log each restated figure and republish the charts.

    ``log`` names the stored instance change log, by default the one written by ``replica_sync``.
    Only entries newer than ``after_version`` are processed; by default, those no completed run has processed.
    """
    result_store = Store(spark, store)
    entries = result_store.read(log)
    progress = result_store.table(PROGRESS)
    if after_version is None and progress.version:
        (after_version,) = (
            progress.read().filter(F.col("log") == log).agg(F.max("version")).first()
        )
    entries = entries.filter(F.col("version") > (after_version or 0))
    if log == CHANGE_LOG:
        # Skip entries from an interrupted sync, as they will be overwritten under the same version.
        entries = entries.filter(
            F.col("version") <= result_store.table(REPLICA_TABLE).version
        )
    figures = restate(source, result_store, entries, settings)
    if not entries.isEmpty():
        progress.append(
            entries.agg(F.lit(log).alias("log"), F.max("version").alias("version"))
        )
    return figures
