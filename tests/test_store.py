"""Tests for stored tables, exports and intermediate results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.sinks.folders import Folder
from campusmeter.sinks.patches import count_writes_to_compact
from campusmeter.sinks.scratch import materialise, new_scratch_path
from campusmeter.sinks.tables import (
    MAX_PATCHES,
    HashPartitioning,
    DatePartitioning,
    UnknownTableError,
)
from tests.support import (
    read_exported_rows,
    create_dataframe,
    collect_sorted_rows,
    count_rows_written,
)

BY_MONTH = DatePartitioning("day", Grain.MONTH)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_dataframe(spark, "day date, note string", rows)


def test_upsert_rewrites_only_affected_partitions(store, notes):
    table = store.table("notes", BY_MONTH)
    table.upsert(
        notes(
            ("2018-01-31", "kept"),
            ("2018-02-01", "old"),
            ("2018-02-02", "also"),
            (None, "old"),
        ),
        ["day"],
    )
    january_files = {path for path in table.read().inputFiles() if "2018-01-01" in path}
    table.upsert(notes(("2018-02-01", "new"), (None, "undated")), ["day"])
    assert collect_sorted_rows(table.read(), "note") == [
        ("also",),
        ("kept",),
        ("new",),
        ("undated",),
    ]
    assert january_files and january_files <= set(table.read().inputFiles())
    assert table.greatest("day") == date(2018, 2, 2)


@pytest.mark.parametrize("split", [None, BY_MONTH])
def test_replace_periods_removes_stale_rows(store, notes, split):
    table = store.table("notes", split)
    table.replace(
        notes(("2018-01-30", "kept"), ("2018-01-31", "stale"), ("2018-02-01", "stale"))
    )
    days = Calendar.within(Grain.DAY, date(2018, 1, 31), date(2018, 2, 2))
    table.replace_periods(notes(("2018-01-31", "new")), "day", days)
    assert collect_sorted_rows(table.read(), "note") == [("kept",), ("new",)]


def test_upsert_merges_full_table_when_partitioning_changes(store, notes):
    store.table("notes", BY_MONTH).replace(
        notes(("2018-01-01", "old"), ("2018-02-01", "kept"))
    )
    store.table("notes", HashPartitioning(["day"], 4)).upsert(
        notes(("2018-01-01", "new")), ["day"]
    )
    assert collect_sorted_rows(store.read("notes"), "note") == [("kept",), ("new",)]


def test_insert_absent_preserves_existing_rows(store, notes):
    table = store.table("notes")
    table.insert_absent(notes(("2018-01-01", "first")), ["day"])
    table.insert_absent(
        notes(("2018-01-01", "ignored"), ("2018-01-02", "second")), ["day"]
    )
    assert collect_sorted_rows(table.read(), "note") == [("first",), ("second",)]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).filter(
                F.assert_true(F.col("id") < 99).isNull()
            )
        )
    assert (table.version, collect_sorted_rows(table.read())) == (1, [(0,), (1,)])


def test_batch_replay_is_idempotent(spark, store):
    table = store.table("numbers")
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.merge(
        spark.range(5),
        lambda target_df, updates_df: target_df.union(updates_df),
        batch=1,
    )
    with pytest.raises(ValueError, match="progress was reset"):
        table.append(spark.range(5), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_compacts_appends_and_lists_superseded_folders(spark, store, monkeypatch):
    monkeypatch.setattr("campusmeter.sinks.tables.MAX_FOLDERS_PER_PART", 2)
    table = store.table("numbers")
    for i in range(3):
        assert store.superseded_folders() == []
        table.append(spark.range(i, i + 1))
    superseded = store.superseded_folders()
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert len(superseded) == 2
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_append_compaction_skips_large_existing_folder(spark, store, monkeypatch):
    monkeypatch.setattr("campusmeter.sinks.tables.MAX_FOLDERS_PER_PART", 3)
    table = store.table("numbers")
    for row_count in (100_000, 1, 1, 1):
        table.append(spark.range(row_count, numPartitions=1))
    assert (table.read().count(), count_rows_written(table)) == (100_003, 100_005)


@pytest.mark.parametrize("split", [None, BY_MONTH])
def test_patch_writes_only_changed_rows_and_is_visible_to_later_writes(
    store, notes, split
):
    table = store.table("notes", split)
    table.replace(
        notes(
            ("2018-01-01", "kept"),
            ("2018-01-02", "old"),
            ("2018-02-01", "gone"),
            (None, "undated"),
        )
    )
    draft = table.patch(
        ["day"],
        notes(("2018-01-02", "new"), ("2018-03-01", "added")),
        notes(("2018-02-01",), (None,)),
    )
    assert collect_sorted_rows(table.read(), "note") == [
        ("gone",),
        ("kept",),
        ("old",),
        ("undated",),
    ]
    draft.publish()
    assert (
        collect_sorted_rows(store.read("notes"), "note")
        == collect_sorted_rows(draft.rows, "note")
        == [("added",), ("kept",), ("new",)]
    )
    assert (
        count_rows_written(table),
        table.greatest("day"),
        store.superseded_folders(),
    ) == (8, date(2018, 3, 1), [])

    table.patch(["day"], notes(), notes(("2018-03-01",))).publish()
    assert table.greatest("day") == date(2018, 1, 2)
    second_day = Calendar.within(Grain.DAY, date(2018, 1, 2), date(2018, 1, 3))
    table.replace_periods(notes(("2018-01-02", "newer")), "day", second_day)
    table.append(notes(("2018-02-01", "back")))
    assert collect_sorted_rows(store.read("notes"), "note") == [
        ("back",),
        ("kept",),
        ("newer",),
    ]


def test_patch_rewrites_table_when_partitioning_changes(store, notes):
    store.table("notes", BY_MONTH).replace(
        notes(("2018-01-01", "old"), ("2018-02-01", "kept"))
    )
    store.table("notes").patch(["day"], notes(("2018-01-01", "new"))).publish()
    assert collect_sorted_rows(store.read("notes"), "note") == [("kept",), ("new",)]


def test_compaction_merges_small_patches_together_and_large_patches_into_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr("campusmeter.sinks.tables.MAX_PATCHES", 2)
    table = store.table("numbers")
    expected = dict.fromkeys(range(50_000), 0)
    table.replace(spark.range(50_000).withColumn("value", F.lit(0)))

    def patch_and_compact(value: int, keys: range, removed_key: int) -> None:
        updates_df = spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
            "value", F.lit(value)
        )
        table.patch(
            ["id"],
            updates_df,
            spark.range(removed_key, removed_key + 1, numPartitions=1),
        ).publish()
        table.compact()
        expected.update(dict.fromkeys(keys, value))
        del expected[removed_key]

    for value in range(1, 5):
        patch_and_compact(value, range(10 - value, 20), removed_key=9 - value)
    assert (
        collect_sorted_rows(table.read()) == sorted(expected.items())
        and count_rows_written(table) < 50_100
    )
    patch_and_compact(5, range(15, 60_000), removed_key=0)
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_compaction_write_amplification_is_bounded():
    patch_sizes, rows_rewritten = [], 0
    for _ in range(100_000):
        patch_sizes.append(1)
        if len(patch_sizes) > MAX_PATCHES:
            num_to_compact = count_writes_to_compact(patch_sizes)
            patch_sizes[-num_to_compact:] = [sum(patch_sizes[-num_to_compact:])]
            rows_rewritten += patch_sizes[-1]
    assert rows_rewritten < 10 * 100_000


def test_update_text_is_atomic(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    texts = [str(i) * 50_000 for i in range(10)]
    folder.update_text("index", texts[0])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [folder.update_text("index", text) for text in texts]
        )
        while not future.done():
            assert (tmp_path / "index").read_text() in texts
    assert future.result() and folder.read_text("index") == texts[-1]


def test_empty_partitioned_table_preserves_schema(store, notes):
    table = store.table("notes", BY_MONTH)
    table.replace(notes())
    assert (table.read().dtypes, table.greatest("day")) == (
        [("day", "date"), ("note", "string")],
        None,
    )


@pytest.mark.parametrize("name", ["never_written", "../elsewhere"])
def test_reading_unknown_table_raises(store, name):
    with pytest.raises(UnknownTableError):
        store.read(name)


def test_publishing_same_version_twice_raises(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_csv_export_round_trips_special_characters(store, notes):
    df = notes(
        ("2018-01-01", ' say "hi",\n\ttwice\\ '),
        ("2018-01-02", "Ødegård"),
        (None, None),
    )
    assert collect_sorted_rows(
        store.exports.read_csv(store.exports.csv("notes", df, ["day"]), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_export_sorts_within_partitions_and_preserves_previous_exports(
    spark, store
):
    df = spark.range(300, numPartitions=5).selectExpr("string(id % 2) AS parity", "id")
    previous_export = store.exports.csv(
        "numbers", df, ["id"], by=["parity"], header=False
    )
    store.exports.csv("numbers", df, [F.desc("id")], by=["parity"], header=False)
    odd_numbers = [[str(number)] for number in range(1, 300, 2)]
    assert read_exported_rows(previous_export, "parity=1") == odd_numbers
    assert (
        read_exported_rows(store.exports.latest("numbers"), "parity=1")
        == odd_numbers[::-1]
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
