"""Tests for incremental refresh of stored reports, both standalone and in the nightly harvest."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from campusmeter.operators.calendars import Grain
from campusmeter.plans.attribution.projects import attribute_projects
from campusmeter.plans.cloud.allocations import allocation_sync
from campusmeter.plans.cloud.daily import cloud_used
from campusmeter.plans.operations.harvest import RUN_LOG, harvest
from campusmeter.plans.storage.capacity import storage_capacity, storage_unallocated
from campusmeter.plans.summaries import Summary
from campusmeter.settings import DEFAULTS
from campusmeter.sinks.folders import Folder
from campusmeter.sources.schemas import SchemaMismatch
from tests.awkward import LOOKUPS, build_edge_case_tables
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    count_rows_written,
    write_source,
    write_table,
)


@pytest.fixture
def refresh(spark, store):
    """Return a helper that refreshes a table, tags computed rows with the run name and concatenates all rows' tags."""

    def run_refresh(summary, run_name, today, **overrides):
        def build_report(calendar, _):
            return calendar.dated(
                calendar.periods(spark), summary.date_column
            ).withColumn("run", F.lit(run_name))

        settings = replace(
            DEFAULTS.on(today), **{"start": date(2018, 1, 29), **overrides}
        )
        return "".join(
            tag
            for _, tag in collect_sorted_rows(
                summary.refresh(store, settings, build_report)
            )
        )

    return run_refresh


def test_daily_refresh_resumes_from_last_stored_day_and_respects_rebuild_days(refresh):
    daily_summary = Summary("days", split=Grain.MONTH)
    assert refresh(daily_summary, "a", date(2018, 2, 3)) == "aaaaa"
    assert refresh(daily_summary, "b", date(2018, 2, 5), start=None) == "aaaabbb"
    assert refresh(daily_summary, "c", date(2018, 2, 5), rebuild_days=5) == "aaccccc"
    assert refresh(daily_summary, "d", date(2018, 2, 8), rebuild_days=1) == "aaccccdddd"


def test_stored_quarter_is_never_recomputed(refresh, store):
    quarterly_summary = Summary("quarters", Grain.QUARTER)
    assert refresh(quarterly_summary, "a", date(2012, 9, 30)) == "aa"
    assert refresh(quarterly_summary, "b", date(2013, 1, 1), rebuild_days=400) == "aabb"
    assert refresh(quarterly_summary, "c", date(2013, 3, 31)) == "aabb"
    assert quarterly_summary.table(store).version == 2


def test_empty_date_range_writes_nothing(refresh, store):
    assert refresh(Summary("days"), "a", date(2018, 1, 29)) == ""
    assert not Path(store.root).exists()


def test_capacity_is_snapshotted_per_run_and_headroom_requires_snapshot(
    spark, store, tmp_path
):
    ledger = [{"id": 1, "product_code": 1, "size_gb": "12.70"}]
    before = write_source(
        tmp_path / "before", site_lookups=LOOKUPS, storage_ledger=ledger
    )
    after = write_source(
        tmp_path / "after", site_lookups=[(1, "product", "10", "Tape", "1.00")]
    )
    for source, day in ((before, 28), (before, 30), (after, 30)):
        history_df = storage_capacity(
            spark, source, store=store.root, settings=DEFAULTS.on(date(2018, 6, day))
        )
    assert [(day.day, *sizes) for day, *sizes in collect_sorted_rows(history_df)] == [
        (28, 10, 2500, 0),
        (30, 0, 0, 1000),
    ]

    headroom_df = storage_unallocated(
        spark,
        before,
        store=store.root,
        settings=replace(DEFAULTS, start=date(2018, 6, 28)),
    )
    assert [row[1:] for row in collect_sorted_rows(headroom_df)] == [
        (-2, 2500, 0),
        (0, 0, 0),
        (-12, 0, 1000),
    ]


def test_allocation_sync_is_idempotent(spark, runs):
    first_run = runs("allocation_sync")
    rows_written = count_rows_written(first_run.store.table("current_allocations"))
    assert_same_table(
        allocation_sync(spark, first_run.source, store=first_run.store.root).toArrow(),
        first_run.result,
    )
    assert (
        count_rows_written(first_run.store.table("current_allocations")) == rows_written
    )


def test_faculty_assignments_are_preserved_when_directory_changes(
    spark, runs, tmp_path
):
    first_run = runs("attribute_projects")
    assert any(
        row["inserted"] and row["allocated_faculty"] != "Unknown"
        for row in first_run.rows
    )
    without_directory = write_source(
        tmp_path, **build_edge_case_tables() | {"directory_entries": []}
    )
    expected = sorted(
        (row["project_id"], row["allocated_faculty"], False, None)
        for row in first_run.rows
    )
    assert (
        collect_sorted_rows(
            attribute_projects(spark, without_directory, store=first_run.store.root)
        )
        == expected
    )


def test_initial_harvest_requires_start_date(awkward, store):
    with pytest.raises(ValueError, match="start date"):
        harvest("all", awkward, store, None, DEFAULTS.today)
    assert not Path(store.root).exists()


def test_harvest_fails_on_schema_mismatch_before_writing(store, tmp_path):
    source = write_source(tmp_path / "source")
    write_table(Path(source, "storage_readings.parquet"), "storage_ledger", [])
    with pytest.raises(
        SchemaMismatch, match="extraction_date should be timestamp_ntz but is missing"
    ):
        harvest("all", source, store, DEFAULTS.start, DEFAULTS.today)
    assert not Path(store.root).exists()


def test_incremental_cloud_harvest_matches_full_load(awkward, store, runs):
    harvest("cloud", awkward, store, DEFAULTS.start, date(2018, 6, 30))
    assert_same_table(
        harvest("cloud", awkward, store, None, DEFAULTS.today).toArrow(),
        runs("harvest_cloud").result,
    )


def test_standalone_job_preserves_faculties_assigned_by_harvest(spark, runs):
    harvest_run = runs("harvest_cloud")
    before = collect_sorted_rows(harvest_run.store.read("cloud_used"))
    assert before != collect_sorted_rows(runs("cloud_used").store.read("cloud_used"))
    assert (
        collect_sorted_rows(
            cloud_used(spark, harvest_run.source, store=harvest_run.store.root)
        )
        == before
    )


def test_interrupted_harvest_completes_on_rerun(awkward, store, runs, monkeypatch):
    harvest("storage", awkward, store, DEFAULTS.start, date(2018, 1, 1))
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if folder.path.startswith(f"{store.root}/tables/storage_used/"):
            raise InterruptedError
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", failing_publish)
        harvest("storage", awkward, store, None, DEFAULTS.today)
    assert (
        store.read("storage_used").count(),
        store.read("storage_unused").count(),
    ) == (549, 730)

    digest = (
        harvest("storage", awkward, store, None, DEFAULTS.today).toArrow().to_pylist()
    )
    mismatched_tables = {
        row["table_name"] for row in digest if row not in runs("harvest_storage").rows
    }
    assert mismatched_tables == {"storage_capacity", "storage_unallocated"}
    assert collect_sorted_rows(store.read("storage_capacity"), "report_date") == [
        (date(2018, 1, 1),),
        (DEFAULTS.today,),
    ]
    assert collect_sorted_rows(
        store.read("storage_unallocated").filter("market <> 0"), "report_date"
    ) == [(date(2018, 1, 1),)]
    assert collect_sorted_rows(
        store.read(RUN_LOG), "run", "command", "start", "today"
    ) == [
        (1, "storage", DEFAULTS.start, date(2018, 1, 1)),
        (2, "storage", None, DEFAULTS.today),
    ]
