"""Export stored daily and quarterly tables as CSV downloads and chart series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusmeter.functions.times import MILLIS_PER_DAY, subtract_months
from campusmeter.operators.shaping import union_all, unpivot_labels
from campusmeter.plans.cloud import daily
from campusmeter.plans.operations.harvest import harvest, get_measure_columns
from campusmeter.plans.storage.common import ALL_FAMILIES
from campusmeter.plans.storage.gauges import storage_unused_by_faculty
from campusmeter.session import run_concurrently
from campusmeter.settings import DEFAULTS, FACULTIES, Settings
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import UnknownTableError

_DURATION_MONTHS = {"oneMonth": 1, "threeMonths": 3, "sixMonths": 6, "year": 12}
DURATIONS = (*_DURATION_MONTHS, "all")

# Summary tables with one row per period and scope, which excludes the per-project listings.
CHARTED_TABLES = (
    "cloud_active_users",
    "cloud_allocated",
    "cloud_used",
    "cloud_quarterly_activity",
    "cloud_quarterly_hours",
    "cloud_quarterly_users",
    "storage_allocated",
    "storage_allocated_by_faculty",
    "storage_capacity",
    "storage_unallocated",
    "storage_unused",
    "storage_unused_by_faculty",
    "storage_used",
    "storage_used_by_faculty",
)


def resolve_date_range(
    settings: Settings, duration: str = "year", on: date | None = None
) -> tuple[date, date]:
    """Return the inclusive date range of ``duration`` ending today, or the single day ``on`` if given.

    An unknown duration defaults to one year.
    """
    if on:
        return on, on
    if duration == "all":
        return settings.history_start, settings.today
    return (
        subtract_months(settings.today, _DURATION_MONTHS.get(duration, 12)),
        settings.today,
    )


def export_slices(
    store: Store, table_name: str, slices: Mapping[str, tuple[date, date]]
) -> DataFrame:
    """Export each named slice of a daily or quarterly table as ``TABLE_SLICE``, and return the rows read back.

    Raises ``UnknownTableError`` if the table is not in the store.
    """
    table_df = store.read(table_name)
    date_column, second_column, *_ = table_df.columns

    def export_slice(name: str, start_date: date, end_date: date) -> DataFrame:
        slice_df = table_df.filter(F.col(date_column).between(start_date, end_date))
        folder = store.exports.csv(
            f"{table_name}_{name}", slice_df, [date_column, second_column]
        )
        return store.exports.read_csv(folder, table_df.schema).select(
            F.lit(name).alias("slice_name"), "*"
        )

    return union_all(
        run_concurrently(
            store.spark,
            *(partial(export_slice, name, *bounds) for name, bounds in slices.items()),
        )
    )


def build_chart_series(df: DataFrame) -> DataFrame:
    """Unpivot a daily or quarterly table into one series per ``scope`` and measure.

    Each point has a UTC timestamp in epoch milliseconds, a position and an integer value.
    """
    date_column = df.columns[0]
    series_columns = ["scope", "series_key"]
    faculty_labels = {faculty.lower(): faculty for faculty in FACULTIES}
    labels = [
        faculty_labels.get(name, name.capitalize()) for name in get_measure_columns(df)
    ]
    scoped = (
        df if "scope" in df.columns else df.withColumn("scope", F.lit(ALL_FAMILIES))
    )
    position = (
        F.row_number().over(Window.partitionBy(*series_columns).orderBy(date_column))
        - 1
    )
    return unpivot_labels(
        scoped, [date_column, "scope"], labels, "series_key", "value"
    ).select(
        *series_columns,
        (F.unix_date(date_column).cast("long") * MILLIS_PER_DAY).alias("epoch_ms"),
        position.alias("position"),
        F.col("value").cast("long"),
    )


def _format_charts(points: DataFrame) -> DataFrame:
    """Collect points into one row per series. Each has one point per stored period, regardless of source size."""
    values = F.sort_array(F.collect_list(F.array("epoch_ms", "value"))).alias("values")
    return points.groupBy("scope", F.col("series_key").alias("key")).agg(values)


def export_charts(
    store: Store, tables: Sequence[str], start_date: date, end_date: date
) -> None:
    """Replace the published charts with the series of ``tables`` over an inclusive date range.

    The chart index lists one JSON file per table and scope. Files are reused for tables that have not changed
    since they were last published. Raises ``UnknownTableError``, before anything is written, if a table has
    no chart or is not in the store.
    """
    if unknown_tables := [name for name in tables if name not in CHARTED_TABLES]:
        raise UnknownTableError(f"no chart is drawn from {', '.join(unknown_tables)}")
    snapshots = {name: (store.table(name).version, store.read(name)) for name in tables}
    date_range = [start_date.isoformat(), end_date.isoformat()]
    previous_index = store.charts.index()
    cached_entries = (
        previous_index["tables"]
        if previous_index and previous_index["days"] == date_range
        else {}
    )

    def export_table(name: str) -> dict:
        version, df = snapshots[name]
        if name in cached_entries and cached_entries[name]["version"] == version:
            return cached_entries[name]
        points = build_chart_series(
            df.filter(F.col(df.columns[0]).between(start_date, end_date))
        )
        return {
            "version": version,
            "files": store.charts.write(name, _format_charts(points), by="scope"),
        }

    entries = run_concurrently(
        store.spark, *(partial(export_table, name) for name in snapshots)
    )
    if (
        index := {"days": date_range, "tables": dict(zip(snapshots, entries))}
    ) != previous_index:
        store.charts.switch(index)


def republish_charts(store: Store) -> None:
    """Refresh the published charts, if any, from their tables."""
    if index := store.charts.index():
        export_charts(
            store, list(index["tables"]), *map(date.fromisoformat, index["days"])
        )


def read_published_points(store: Store) -> DataFrame:
    """Read all points of the currently published charts."""
    charts = store.charts.read("key string, values array<array<long>>", by="scope")
    points = charts.selectExpr(
        "table_name",
        "scope",
        "key AS series_key",
        "posexplode(values) AS (position, point)",
    )
    return points.selectExpr(
        "* EXCEPT (position, point)",
        "point[0] AS epoch_ms",
        "position",
        "point[1] AS value",
    )


def publish_charts(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = CHARTED_TABLES,
    duration: str = "all",
) -> DataFrame:
    """Publish the chart series of the stored summary tables at ``STORE/charts/index.json``, replacing what was there.

    Returns the points as they are read back from that address. A store that is still empty is harvested first.
    """
    result_store = Store(spark, store)
    if not any(result_store.table(name).version for name in CHARTED_TABLES):
        harvest("all", source, result_store, settings.start, settings.today, settings)
    export_charts(result_store, tables, *resolve_date_range(settings, duration))
    return read_published_points(result_store)


def report_export_csv(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
    ending: date = date(2018, 5, 31),
    durations: Sequence[str] = DURATIONS,
    on: date | None = date(2017, 3, 15),
) -> DataFrame:
    """Refresh the vCPU usage table and export its slices up to ``ending`` as CSV downloads."""
    result_store = Store(spark, store)
    daily.cloud_used(spark, source, store=result_store.root, settings=settings)
    slices = {
        duration: resolve_date_range(settings.on(ending), duration)
        for duration in durations
    }
    if on:
        slices["on"] = resolve_date_range(settings, on=on)
    return export_slices(result_store, daily.USED.name, slices)


def report_chart_series(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the table of unused storage by faculty and export it as JSON chart series."""
    result_store = Store(spark, store)
    unused_storage = storage_unused_by_faculty(
        spark, source, store=result_store.root, settings=settings
    )
    points = build_chart_series(unused_storage)
    result_store.exports.json("report_chart_series", _format_charts(points))
    return points
