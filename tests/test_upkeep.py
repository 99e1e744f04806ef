"""Tests for jobs that sync a store with external systems: corrections, the replica, export folders and charts.

All people, addresses and files are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem

from campusmeter.cli import main
from campusmeter.jobs import JOBS
from campusmeter.operators.differences import Original, row_changes
from campusmeter.plans.operations.export_folder import load_exports
from campusmeter.plans.operations.landing import IncompleteCopyError
from campusmeter.sinks.publications import Publication
from campusmeter.sinks.tables import StoredTable, UnknownTableError
from tests.support import (
    list_data_files,
    create_dataframe,
    collect_sorted_rows,
    count_rows_written,
    write_source,
)
from tests.test_small_site import FIVE_DAYS, HOME, SITE


@pytest.fixture
def job_on(spark, store, tmp_path):
    def create_job_runner(**tables):
        source = write_source(tmp_path / "source", **SITE | tables)
        return lambda job, **options: JOBS[job](
            spark, source, store=store.root, **options
        )

    return create_job_runner


def test_correction_applies_to_later_reports_and_persists_after_reattribution(
    job_on, store, tmp_path
):
    run_job = job_on(
        projects=[
            SITE["projects"][0] | {"assigned_faculty": None},
            *SITE["projects"][1:],
        ]
    )
    run_job("attribute_projects")
    usage_rows = collect_sorted_rows(
        run_job("cloud_used", settings=FIVE_DAYS), "report_date", "mdhs"
    )
    headroom_df = run_job("cloud_burst_headroom", settings=FIVE_DAYS).filter(
        "faculty = 'MDHS' AND used > 0"
    )
    assert collect_sorted_rows(headroom_df, "report_date", "used") == usage_rows

    (tmp_path / "fixes.csv").write_text(
        "project_id,faculty\np,VAS\nq,Mse\nnew,Unknown\ntorn,ABP\ntorn,FBE\n"
    )
    assert collect_sorted_rows(
        run_job("apply_faculty_corrections", corrections=str(tmp_path / "fixes.csv"))
    ) == [
        ("new", None, "Unknown", "inserted"),
        ("p", "MDHS", "VAS", "updated"),
        ("q", "mse", "mse", "rejected"),
        ("r", "External", "External", "kept"),
        ("torn", None, None, "rejected"),
    ]
    rerun_df = run_job(
        "apply_faculty_corrections", corrections=str(tmp_path / "fixes.csv")
    )
    assert collect_sorted_rows(
        rerun_df.filter("action = 'confirmed'"), "project_id"
    ) == [("new",), ("p",)]
    assert collect_sorted_rows(store.read("project_faculty_changes")) == [
        ("new", None, "Unknown", 2),
        ("p", "MDHS", "VAS", 2),
    ]
    assert collect_sorted_rows(store.read("rejected_faculty_corrections")) == [
        ("q", "Mse"),
        ("torn", "ABP"),
        ("torn", "FBE"),
    ]

    run_job("attribute_projects")
    corrected_df = store.read("project_faculties").filter("project_id = 'p'")
    assert collect_sorted_rows(
        corrected_df, "allocated_faculty", "chief_investigator"
    ) == [("VAS", "ada@unihome.example")]
    assert (
        collect_sorted_rows(store.read("cloud_used"), "report_date", "mdhs")
        == usage_rows
    )
    assert (
        collect_sorted_rows(
            run_job("cloud_allocation_history", settings=FIVE_DAYS).filter("cores = 2"),
            "faculty",
        )
        == [("VAS",)] * 2
    )


def test_reclaimable_allocations_exclude_new_projects_and_include_expired_with_zero_quota(
    job_on,
):
    submit_dates = {"old": "2017-01-01", "new": "2018-01-04", "p": "2016-01-01"}
    run_job = job_on(
        projects=[
            HOME | {"id": project_id, "quota_instances": int(project_id != "p")}
            for project_id in submit_dates
        ],
        allocation_requests=[
            dict(
                id=request_id,
                project_id=project_id,
                contact_email="",
                submit_date=day,
                end_date="2017-12-31",
            )
            for request_id, (project_id, day) in enumerate(submit_dates.items())
        ],
    )
    reclaimable_df = run_job("cloud_reclaimable_allocations", settings=FIVE_DAYS)
    assert collect_sorted_rows(
        reclaimable_df, "project_id", "finding", "running_vcpus"
    ) == [("old", "idle", 0), ("p", "expired", 2)]


# The replica missed one deletion and one launch, and still has an instance that was purged from the source.
STALE_INSTANCES = [
    *SITE["instances"][:2],
    ("c", "q", 1, "cloud!home1", "", "2018-01-03 12:00", None, True, 8),
    ("z", "q", 1, None, None, "2015-01-01 00:00", "2015-01-02 00:00", False, 3),
]


def test_reconciliation_reports_daily_count_mismatches_for_stale_replica(job_on):
    mismatches_df = job_on(instances_replica=STALE_INSTANCES)(
        "reconcile_copies", settings=FIVE_DAYS
    )
    assert collect_sorted_rows(
        mismatches_df, "day(report_date)", "measure", "source_count", "difference"
    ) == [
        (3, "cell_without_zone", 1, 1),
        (4, "cell_without_zone", 1, 1),
        (5, "alive", 3, 1),
        (5, "cell_without_zone", 1, 1),
        (5, "launched", 1, 1),
    ]


def test_failed_sync_validation_leaves_replica_unchanged_and_retry_succeeds(
    job_on, store, monkeypatch
):
    run_job = job_on(instances_replica=STALE_INSTANCES)
    original_patch = StoredTable.patch

    def lossy_patch(table, keys, rows, removed=None, **options):
        if table.path.startswith(store.root):
            removed = removed.union(removed.selectExpr("'a'"))
        return original_patch(table, keys, rows, removed, **options)

    with monkeypatch.context() as patched, pytest.raises(
        IncompleteCopyError, match="machine a"
    ):
        patched.setattr(StoredTable, "patch", lossy_patch)
        run_job("replica_sync")
    assert collect_sorted_rows(store.read("instances_replica"), "id") == [
        ("a",),
        ("b",),
        ("c",),
        ("z",),
    ]
    assert collect_sorted_rows(
        run_job("replica_sync"),
        "instance_id",
        "action",
        "changed_columns",
        "active",
        "vcpus",
    ) == [
        ("c", "updated", "active,availability_zone,deleted", False, 8),
        ("d", "inserted", None, False, 1),
        ("z", "removed", None, False, 3),
    ]
    assert collect_sorted_rows(run_job("replica_sync")) == []
    logged_changes = collect_sorted_rows(
        store.read("replica_changes"), "id", "old.active", "new.active"
    )
    assert logged_changes == [
        ("c", True, False),
        ("d", None, False),
        ("z", False, None),
    ]


def test_sync_joins_and_writes_only_changed_data(job_on, store, monkeypatch):
    instances = [
        (f"m{i}", "p", 1, None, None, "2018-01-01", None, True, 2)
        for i in range(20_000)
    ]
    run_job = job_on(
        instances=instances[1:],
        instances_replica=[*instances[:-2], (*instances[-2][:-1], 4)],
    )
    join_input_counts = []

    def row_changes_spy(source, copy, keys):
        if any(store.root in path for path in copy.inputFiles()):
            join_input_counts.append(source.count() + copy.count())
        return row_changes(source, copy, keys)

    monkeypatch.setattr(
        "campusmeter.plans.operations.replica.row_changes", row_changes_spy
    )
    assert collect_sorted_rows(run_job("replica_sync"), "action") == [
        ("inserted",),
        ("removed",),
        ("updated",),
    ]
    replica = store.table("instances_replica")
    change_log = store.table("replica_changes")
    assert (
        count_rows_written(replica) == 19_999 + 3 and 4 <= sum(join_input_counts) < 40
    )

    files_before = list_data_files(replica) | list_data_files(change_log)
    assert collect_sorted_rows(run_job("replica_sync")) == []
    assert (
        list_data_files(replica) | list_data_files(change_log) == files_before
        and len(join_input_counts) == 1
    )


def test_sync_avoids_merge_on_read_when_all_buckets_change(job_on, store, monkeypatch):
    instances = [
        (f"m{i}", "p", 1, None, None, "2018-01-01", None, True, 2) for i in range(400)
    ]
    resized_instances = [(*instance[:-1], None) for instance in instances[100:150]]
    run_job = job_on(
        instances=instances[10:],
        instances_replica=[*instances[:100], *resized_instances],
    )
    monkeypatch.setattr(
        "campusmeter.plans.operations.replica.Original",
        lambda rows, keys: Original(rows, keys, 8),
    )
    change_counts = collect_sorted_rows(
        run_job("replica_sync").groupBy("action", "changed_columns").count()
    )
    assert change_counts == [
        ("inserted", None, 250),
        ("removed", None, 10),
        ("updated", "vcpus", 50),
    ]
    replica_df = store.read("instances_replica")
    assert collect_sorted_rows(replica_df, "id", "vcpus") == sorted(
        (instance[0], 2) for instance in instances[10:]
    )
    assert len({path.rpartition("/")[0] for path in replica_df.inputFiles()}) == 1
    logged_changes = collect_sorted_rows(
        store.read("replica_changes"), "old.vcpus AS was", "new.vcpus", "version"
    )
    assert logged_changes == [(None, 2, 2)] * 300 + [(2, None, 2)] * 10


def test_export_files_are_loaded_in_full_exactly_once(job_on, store, tmp_path):
    run_job = job_on(saved_files=[])
    folder = tmp_path / "in box+"
    usage = "\ufeffAccount|Login|Used\r\ncomp1|ada|120 \r\n"

    def ingest_files(**files: str):
        for name, body in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(body.encode())
        return collect_sorted_rows(run_job("harvest_exports", folder=str(folder)))

    ingest_files(
        **{"kind=usage/quarter=2017Q4/1_20171001T023000.txt": usage, "notes.txt": "?"}
    )
    second_batch = {
        "kind=usage/quarter=2017Q4/2_20180102T000000.5.txt": usage,
        "kind=usage/quarter=2017Q4/2_20180103T000000.txt": "the same id",
        "kind=a%2Fb [c]/quarter=/3_20180102T000000": "",
        "kind=usage/quarter=2017Q4/4_20181302T000000.txt": "no such month",
    }
    size = len(usage.encode())
    digest = sha256(usage.encode()).hexdigest()
    expected = [
        (1, "usage", "2017Q4", datetime(2017, 10, 1, 2, 30), size, digest, 1),
        (2, "usage", "2017Q4", datetime(2018, 1, 2, 0, 0, 0, 500_000), size, digest, 2),
        (3, "a/b [c]", "", datetime(2018, 1, 2), 0, sha256().hexdigest(), 2),
    ]
    assert ingest_files(**second_batch) == ingest_files() == expected
    assert collect_sorted_rows(
        store.read("skipped_export_files"),
        "right(path, 21)",
        "substring_index(reason, ' ', 2)",
    ) == [
        ("2_20180103T000000.txt", "another file"),
        ("4_20181302T000000.txt", "the path"),
        ("notes.txt", "the path"),
    ]
    assert collect_sorted_rows(
        store.read("hpc_committee_report").filter("label = 'core_hours'"), "value"
    ) == [(4,)]


def test_load_exports_opens_only_new_files_and_reports_modified_and_hidden_files(
    store, tmp_path, monkeypatch
):
    folder = tmp_path / "inbox" / "kind=usage" / "quarter=2018Q1"
    access_log = tmp_path / "opened"
    folder.mkdir(parents=True)

    class FileSystemSpy:
        def get_file_info(self, selector):
            return LocalFileSystem().get_file_info(selector)

        def open_input_stream(self, path, **options):
            with access_log.open("a") as log:
                log.write(f"{Path(path).name.split('_')[0]}\n")
            if "locked" in path:
                raise PermissionError
            return LocalFileSystem().open_input_stream(path, **options)

    def ingest_files(files: dict[str, bytes]) -> list[int]:
        access_log.write_text("")
        for name, body in files.items():
            (folder / name.replace("@", "_20180401T000000")).write_bytes(body)
        load_exports(store, str(tmp_path / "inbox"))
        return sorted(map(int, access_log.read_text().split()))

    monkeypatch.setattr(
        "campusmeter.sources.export_files._file_system",
        lambda _, root: (FileSystemSpy(), root),
    )
    assert ingest_files({}) == []
    assert ingest_files(
        {f"{file_id}@.txt": b"x" * file_id for file_id in range(40)}
    ) == list(range(40))
    assert ingest_files({"40@.gz": b"not compressed"}) == [40]
    # The Latin-1 byte is deliberately invalid UTF-8.
    assert ingest_files(
        {"7@.txt": b"edited", "41@.txt": b"caf\xe9", "42@.locked": b"", "_odd.txt": b""}
    ) == [41, 42]
    assert collect_sorted_rows(
        store.read("skipped_export_files"), "substring_index(path, '/', -1)", "reason"
    ) == [
        ("41_20180401T000000.txt", "bytes that are not UTF-8 were stored as U+FFFD"),
        ("42_20180401T000000.locked", "the file could not be read"),
        ("7_20180401T000000.txt", "the file has changed since it was loaded"),
        ("_odd.txt", "the file or its folder is hidden"),
    ]
    stored_rows = collect_sorted_rows(
        store.read("saved_files").filter("file_id IN (0, 7, 40, 41, 42)"),
        "file_id",
        "body",
        "run",
    )
    assert stored_rows == [
        (0, "", 2),
        (7, "x" * 7, 2),
        (40, "not compressed", 3),
        (41, "caf\ufffd", 4),
    ]


def read_published_charts(index_uri: str) -> dict[tuple, list]:
    """Read the chart series listed in the index, as a web client would."""
    index_path = Path(index_uri.removeprefix("file:"))
    return {
        (table, scope, chart["key"]): chart["values"]
        for table, entry in json.loads(index_path.read_text())["tables"].items()
        for scope, files in entry["files"].items()
        for file in files
        for chart in map(
            json.loads, (index_path.parent / file).read_text().splitlines()
        )
    }


def test_charts_are_published_per_scope_and_only_for_known_tables(spark, store, capsys):
    usage_rows = [
        ("2017-12-31", "all", 9, 9),
        ("2018-03-02", "all", "-2.70", 1),
        ("2018-03-01", "vault", 0, 5),
    ]
    schema = "report_date date, scope string, foa decimal(5,2), services long"
    store.save("storage_used_by_faculty", create_dataframe(spark, schema, usage_rows))
    main(
        [
            "charts",
            store.root,
            "storage_used_by_faculty",
            "--duration",
            "oneMonth",
            "--today",
            "2018-03-02",
        ]
    )
    assert {
        series_key[1:]: values
        for series_key, values in read_published_charts(
            capsys.readouterr().out.strip()
        ).items()
    } == {
        ("all", "FoA"): [[1519948800000, -2]],
        ("all", "Services"): [[1519948800000, 1]],
        ("vault", "FoA"): [[1519862400000, 0]],
        ("vault", "Services"): [[1519862400000, 5]],
    }
    for table_name in ("cloud_top_projects", "cloud_used"):
        with pytest.raises(UnknownTableError):
            JOBS["publish_charts"](
                spark, "unused", store=store.root, tables=[table_name]
            )


def test_republishing_replaces_all_charts_atomically(spark, store, monkeypatch):
    def publish(**values_by_table):
        for table_name, value in values_by_table.items():
            if value is not None:
                store.save(
                    table_name,
                    create_dataframe(
                        spark, "report_date date, abp long", [("2018-01-01", value)]
                    ),
                )
        return collect_sorted_rows(
            JOBS["publish_charts"](
                spark, "unused", store=store.root, tables=list(values_by_table)
            ),
            "value",
        )

    def read_published_values():
        return {
            table: value
            for (table, *_), [[_, value]] in read_published_charts(
                f"{store.root}/charts/index.json"
            ).items()
        }

    def write_or_fail(
        publication, table, *args, original_write=Publication.write, **options
    ):
        if table == "storage_used" and publication.path.startswith(store.root):
            raise InterruptedError
        return original_write(publication, table, *args, **options)

    assert publish(cloud_used=1, cloud_allocated=2, storage_used=3) == [
        (1,),
        (2,),
        (3,),
    ]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Publication, "write", write_or_fail)
        publish(cloud_used=4, storage_used=5)
    assert read_published_values() == {
        "cloud_used": 1,
        "cloud_allocated": 2,
        "storage_used": 3,
    }

    previous_entry = store.charts.index()["tables"]["cloud_allocated"]
    assert publish(cloud_used=6, cloud_allocated=None) == [(2,), (6,)]
    assert read_published_values() == {"cloud_used": 6, "cloud_allocated": 2}
    assert store.charts.index()["tables"]["cloud_allocated"] == previous_entry
    assert len(store.charts.superseded_folders()) == 3
    last_month_df = JOBS["publish_charts"](
        spark, "unused", store=store.root, tables=["cloud_used"], duration="oneMonth"
    )
    assert last_month_df.isEmpty() and read_published_values() == {}
