"""The nightly harvest: validate the sources, then incrementally refresh every stored table.

The harvest keeps no checkpoint of its own. Each table resumes from its last stored period and is
published atomically, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from campusmeter.operators.calendars import Calendar
from campusmeter.operators.lifetimes import build_pushdown_filter
from campusmeter.operators.shaping import union_all
from campusmeter.plans.attribution.people import Directory
from campusmeter.plans.attribution.projects import assign_faculties
from campusmeter.plans.cloud import daily
from campusmeter.plans.cloud.common import with_assignments
from campusmeter.plans.cloud.quarterly import CLOUD_TABLES, build_quarterly_reports
from campusmeter.plans.quality.checks import (
    detect_cell_changes,
    detect_product_changes,
    record_freshness,
)
from campusmeter.plans.storage import capacity, gauges, ledger
from campusmeter.plans.storage.common import by_faculty, by_family
from campusmeter.plans.storage.month_ends import MonthEndSnapshots
from campusmeter.plans.summaries import Summary, get_longest_backlog, refresh_all
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, Settings
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sources.rules import Rules
from campusmeter.sources.tables import read_tables

RUN_LOG = "harvest_runs"

SummaryTables = dict[Summary, DataFrame]


def _harvest_cloud(
    sources: Mapping[str, DataFrame], days: Calendar, store: Store, settings: Settings
) -> SummaryTables:
    instances, projects, requests, accounts = (sources[name] for name in CLOUD_TABLES)
    lookups = sources["site_lookups"]
    directory = Directory(sources["directory_entries"], Rules.load(lookups), settings)
    filtered_instances, *_ = run_concurrently(
        store.spark,
        lambda: _prefilter_machines(instances, days),
        lambda: record_freshness(
            store, {"instances": instances}, daily.USED.pending(store, settings).start
        ),
        lambda: store.save("cell_findings", detect_cell_changes(instances, lookups)),
        lambda: assign_faculties(projects, requests, directory, store),
    )
    attributed_projects = with_assignments(projects, store)
    reports = {
        daily.PRIVATE_CELL: partial(
            daily.private_cell_load, filtered_instances, attributed_projects
        ),
        daily.TOP_PROJECTS: partial(
            daily.largest_projects, filtered_instances, projects
        ),
        daily.ACTIVE_USERS: partial(
            daily.users_by_location, filtered_instances, projects
        ),
        daily.USED: partial(
            daily.vcpus_in_use, filtered_instances, attributed_projects
        ),
        daily.ALLOCATED: partial(daily.vcpus_granted, attributed_projects, requests),
        **build_quarterly_reports(
            instances, projects, requests, accounts, directory, store
        ),
    }
    return refresh_all(store, settings, reports)


def _prefilter_machines(instances: DataFrame, days: Calendar) -> DataFrame:
    """Materialise the pending days' instances once for all reports, since they are scattered across the table."""
    return materialise(
        instances.filter(build_pushdown_filter(days)).drop("id", "availability_zone"),
        compression="zstd",
    )


def _harvest_storage(
    sources: Mapping[str, DataFrame], days: Calendar, store: Store, settings: Settings
) -> SummaryTables:
    store.save("product_findings", detect_product_changes(sources["site_lookups"]))
    grant_tables, gauge_tables = run_concurrently(
        store.spark,
        lambda: _harvest_grants(sources, store, settings),
        lambda: _harvest_gauges(sources, days, store, settings),
    )
    return grant_tables | gauge_tables


def _harvest_grants(
    sources: Mapping[str, DataFrame], store: Store, settings: Settings
) -> SummaryTables:
    entries = sources["storage_ledger"]
    requests = sources["storage_requests"]
    capacity_df = capacity.record_capacity(sources["site_lookups"], store, settings)
    reports = {
        ledger.ALLOCATED: partial(ledger.balance_by_family, entries),
        ledger.ALLOCATED_BY_FACULTY: partial(
            ledger.balance_by_faculty, entries, requests
        ),
    }
    tables = refresh_all(store, settings, reports)
    compute_unallocated = partial(
        capacity.ungranted, capacity_df, tables[ledger.ALLOCATED]
    )
    return (
        tables
        | {capacity.CAPACITY: capacity_df}
        | refresh_all(store, settings, {capacity.UNALLOCATED: compute_unallocated})
    )


def _harvest_gauges(
    sources: Mapping[str, DataFrame], days: Calendar, store: Store, settings: Settings
) -> SummaryTables:
    """Refresh the four gauge tables in one pass over recent readings, using month-end snapshots for older ones."""
    report_specs = {
        gauges.USED: (by_family, "used"),
        gauges.UNUSED: (by_family, "unused"),
        gauges.USED_BY_FACULTY: (by_faculty, "used"),
        gauges.UNUSED_BY_FACULTY: (by_faculty, "unused"),
    }
    snapshots = MonthEndSnapshots(store, settings)
    requests = sources["storage_requests"]
    snapshots.refresh(sources["storage_readings"])
    readings = snapshots.readings_from(sources["storage_readings"], days.start)
    levels = materialise(
        gauges.compute_faculty_levels(
            readings, requests, ["used", "unused"], days, settings
        )
    )
    reports = {
        summary: partial(builder, levels, measure)
        for summary, (builder, measure) in report_specs.items()
    }
    return refresh_all(store, settings, reports)


class _Service(NamedTuple):
    """Harvest definition for one service. ``run`` receives a calendar covering all its daily tables' pending days."""

    reads: Sequence[str]
    daily_tables: Sequence[Summary]
    run: Callable[[Mapping[str, DataFrame], Calendar, Store, Settings], SummaryTables]


_CLOUD = _Service(
    (*CLOUD_TABLES, "directory_entries", "site_lookups"),
    (
        daily.USED,
        daily.ALLOCATED,
        daily.ACTIVE_USERS,
        daily.TOP_PROJECTS,
        daily.PRIVATE_CELL,
    ),
    _harvest_cloud,
)
_STORAGE = _Service(
    ("storage_ledger", "storage_readings", "storage_requests", "site_lookups"),
    (
        ledger.ALLOCATED,
        ledger.ALLOCATED_BY_FACULTY,
        gauges.USED,
        gauges.USED_BY_FACULTY,
        gauges.UNUSED,
        gauges.UNUSED_BY_FACULTY,
        capacity.UNALLOCATED,
    ),
    _harvest_storage,
)
COMMANDS = {"cloud": (_CLOUD,), "storage": (_STORAGE,), "all": (_CLOUD, _STORAGE)}


def harvest(
    command: str,
    source: str,
    store: Store,
    start: date | None,
    today: date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Harvest ``cloud``, ``storage`` or ``all`` through the day before ``today``.

    Returns the control totals from ``compute_digest``. ``start`` is the start date for tables that have
    no rows yet. Before anything is written, raises ``MissingStartDateError`` if a first run omits it,
    or ``SchemaMismatch`` if a source does not match its declared schema.
    """
    if command not in COMMANDS:
        raise ValueError(
            f"the command must be one of {', '.join(COMMANDS)}, not {command!r}"
        )
    services = COMMANDS[command]
    settings = replace(
        settings.on(today), start=start or _get_initial_start_date(store)
    )
    backlogs = [
        get_longest_backlog(store, settings, service.daily_tables)
        for service in services
    ]
    table_names = sorted({name for service in services for name in service.reads})
    sources = dict(zip(table_names, read_tables(store.spark, source, *table_names)))

    tables: SummaryTables = {}
    for service, days in zip(services, backlogs):
        tables |= service.run(sources, days, store, settings)
    _record_run(store, command, source, start, settings)
    return compute_digest(tables)


def _get_initial_start_date(store: Store) -> date | None:
    """Return the earliest start date of previous runs, for tables that have no rows to resume from."""
    run_log = store.table(RUN_LOG)
    return run_log.read().agg(F.min("start")).first()[0] if run_log.version else None


def _record_run(
    store: Store, command: str, source: str, start: date | None, settings: Settings
) -> None:
    run_log = store.table(RUN_LOG)
    entry = store.spark.range(1, numPartitions=1).select(
        F.lit(run_log.version + 1).alias("run"),
        F.lit(command).alias("command"),
        # Redact JDBC URLs, which may contain a password.
        F.lit("database" if source.startswith("jdbc:") else source).alias("source"),
        F.lit(start).cast("date").alias("start"),
        F.lit(settings.today).alias("today"),
        F.lit(settings.rebuild_days).alias("rebuild_days"),
        F.current_timestamp().alias("finished_at"),
    )
    run_log.append(entry)


def compute_digest(tables: SummaryTables) -> DataFrame:
    """Compute control totals per table and measure column: the row count, date range and column sum."""
    return union_all(
        _compute_table_digest(summary, df) for summary, df in tables.items()
    )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of a summary table's measure (long or decimal) columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (LongType, DecimalType))
    ]


def _compute_table_digest(summary: Summary, df: DataFrame) -> DataFrame:
    measures = get_measure_columns(df)
    totals = df.selectExpr(
        "count(*) AS row_count",
        f"min({summary.date_column}) AS first_date",
        f"max({summary.date_column}) AS last_date",
        *(f"coalesce(sum(`{name}`), 0) AS `{name}`" for name in measures),
    )
    stats_columns = ["row_count", "first_date", "last_date"]
    unpivoted = totals.unpivot(stats_columns, measures, "column_name", "total")
    return unpivoted.select(
        F.lit(summary.name).alias("table_name"), "column_name", *stats_columns, "total"
    )


def harvest_cloud(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the cloud source, assign faculties, then refresh the five daily and three quarterly tables."""
    return harvest(
        "cloud", source, Store(spark, store), settings.start, settings.today, settings
    )


def harvest_storage(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the product catalogue, then refresh the eight allocation, usage, headroom and capacity tables."""
    return harvest(
        "storage", source, Store(spark, store), settings.start, settings.today, settings
    )
