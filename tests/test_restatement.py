"""Tests for restating stored cloud history after instance changes, compared with a full reload."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from campusmeter.jobs import JOBS
from campusmeter.plans.operations.downloads import CHARTED_TABLES, read_published_points
from campusmeter.plans.operations.restatement import FIGURE_LOG
from campusmeter.sinks.folders import Folder
from campusmeter.sinks.store import Store
from tests.support import (
    list_data_files,
    collect_sorted_rows,
    count_rows_written,
    write_source,
)
from tests.test_small_site import FIVE_DAYS, SITE

CHARTS = [name for name in CHARTED_TABLES if name.startswith("cloud_")]
TABLES = [*CHARTS, "cloud_top_projects", "cloud_private_cell"]


def collect_report_values(store: Store) -> dict[tuple, int]:
    return {
        (
            table,
            row.get("report_date") or row["quarter_end"],
            row.get("project_id"),
            column,
        ): value
        for table in TABLES
        for row in store.read(table).toArrow().to_pylist()
        for column, value in row.items()
        if isinstance(value, int)
    }


def test_restatement_matches_full_reload_and_is_idempotent(spark, awkward, store, runs):
    JOBS["harvest_cloud"](spark, f"replica:{awkward}", store=store.root)
    JOBS["publish_charts"](spark, awkward, store=store.root, tables=CHARTS)
    JOBS["replica_sync"](spark, awkward, store=store.root)
    expected_store = runs("harvest_cloud").store
    old = collect_report_values(store)
    new = collect_report_values(expected_store)
    changes = {
        (*key, old.get(key), new.get(key))
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    }

    restated = collect_sorted_rows(
        JOBS["restate_cloud_history"](spark, awkward, store=store.root)
    )
    assert (
        len(restated) == len(changes) > 100
        and {row[:-1] for row in restated} == changes
    )
    assert all(
        published == (None if project else value)
        for _, _, project, _, _, value, published in restated
    )
    for table in (*TABLES, "cloud_hours_left_out"):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            expected_store.read(table)
        )
    assert set(collect_sorted_rows(store.read(FIGURE_LOG).drop("version"))) == changes

    data_files = [list_data_files(store.table(name)) for name in (*TABLES, FIGURE_LOG)]
    index = store.charts.index()
    assert JOBS["restate_cloud_history"](
        spark, awkward, store=store.root, after_version=0
    ).isEmpty()
    # The change log has no new entries, so the stale instances are never read.
    assert JOBS["restate_cloud_history"](
        spark, f"replica:{awkward}", store=store.root
    ).isEmpty()
    assert [
        list_data_files(store.table(name)) for name in (*TABLES, FIGURE_LOG)
    ] == data_files
    assert store.charts.index() == index


def test_late_arriving_instance_rewrites_only_affected_days_despite_interruption(
    spark, store, tmp_path, monkeypatch
):
    late_instance = (
        "late",
        "p",
        1,
        "cloud!private",
        None,
        "2018-01-02 12:00",
        "2018-01-04 12:00",
        False,
        16,
    )
    tables = {
        "instances": [*SITE["instances"], late_instance],
        "instances_replica": SITE["instances"],
    }
    source = write_source(tmp_path / "source", **SITE | tables)
    settings = replace(FIVE_DAYS, start=date(2017, 1, 1))
    JOBS["harvest_cloud"](
        spark, f"replica:{source}", store=store.root, settings=settings
    )
    before = collect_sorted_rows(
        JOBS["publish_charts"](
            spark, source, store=store.root, settings=settings, tables=CHARTS
        )
    )
    JOBS["replica_sync"](spark, source, store=store.root)
    rows_written = {name: count_rows_written(store.table(name)) for name in TABLES}

    def failing_publish(folder, name, text, original_publish=Folder.publish_text):
        if folder.path.startswith(f"{store.root}/tables/cloud_private_cell/"):
            raise InterruptedError
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", failing_publish)
        JOBS["restate_cloud_history"](
            spark, source, store=store.root, settings=settings
        )
    assert collect_sorted_rows(read_published_points(store)) == before

    remaining_df = JOBS["restate_cloud_history"](
        spark, source, store=store.root, settings=settings
    )
    assert set(collect_sorted_rows(remaining_df, "table_name", "day(period)")) == {
        ("cloud_private_cell", 3)
    }
    log_rows = collect_sorted_rows(
        store.read(FIGURE_LOG),
        "table_name",
        "day(period)",
        "new_value - coalesce(old_value, 0)",
    )
    assert log_rows == [
        ("cloud_private_cell", 3, 1),
        ("cloud_private_cell", 3, 16),
        *(
            (table, day, 16)
            for table in ("cloud_top_projects", "cloud_used")
            for day in (2, 3, 4)
        ),
    ]
    assert (
        len(set(collect_sorted_rows(read_published_points(store))) - set(before)) == 3
    )
    rows_added = {
        name: count_rows_written(store.table(name)) - count
        for name, count in rows_written.items()
    }
    assert rows_added == dict.fromkeys(TABLES, 0) | {
        "cloud_used": 3,
        "cloud_top_projects": 3,
        "cloud_private_cell": 2,
    }
