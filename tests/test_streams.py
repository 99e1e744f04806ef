"""Tests that streaming results match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from campusmeter.jobs import JOBS
from campusmeter.plans.definitions import load_definition
from campusmeter.settings import DEFAULTS
from campusmeter.sinks.folders import Folder
from campusmeter.streaming.feed import Feed, create_small_state_session
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    count_rows_written,
    write_table,
)

# Job name -> (source table, target table).
STREAMS = {
    "stream_cloud_used": ("instances", "live_cloud_changes"),
    "stream_storage_latest": ("storage_readings", "latest_storage_readings"),
    "stream_hpc_monthly_usage": ("hpc_jobs", "hpc_monthly_usage"),
    "stream_metric_merge": ("saved_files", "metric_history"),
}


@pytest.mark.parametrize("job", STREAMS)
def test_batch_interrupted_after_write_is_applied_exactly_once(
    spark, awkward, store, tmp_path, monkeypatch, job
):
    source_table, target_table = STREAMS[job]
    rows = build_edge_case_tables()[source_table]
    Random(5).shuffle(rows)
    inbox = tmp_path / "inbox"
    original_publish = Folder.publish_text

    def run_stream():
        return JOBS[job](spark, awkward, store=store.root, feed=Feed(inbox=str(inbox)))

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        if folder.path.startswith(f"{store.root}/tables/{target_table}/"):
            raise InterruptedError

    write_table(inbox / "1.parquet", source_table, rows[0::2])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Folder, "publish_text", publish_then_fail)
        run_stream()
    write_table(inbox / "2.parquet", source_table, rows[1::2])
    assert_matches_sql(run_stream(), awkward, load_definition(job))


def test_running_instances_carry_forward_without_new_records(spark, awkward, store):
    job = JOBS["stream_cloud_used"]
    job(spark, awkward, store=store.root, settings=DEFAULTS.on(date(2017, 1, 1)))
    assert_matches_sql(
        job(spark, awkward, store=store.root),
        awkward,
        load_definition("stream_cloud_used"),
    )


def test_late_arriving_launches_shorten_then_retract_launch_gap(
    spark, awkward, store, tmp_path
):
    def ingest_launches(file_name, *launch_times):
        instances = [
            {"id": time, "created": f"2018-01-{time}", "active": True}
            for time in launch_times
        ]
        write_table(tmp_path / "inbox" / file_name, "instances", instances)
        feed = Feed(inbox=str(tmp_path / "inbox"))
        return collect_sorted_rows(
            JOBS["stream_launch_silences"](spark, awkward, store=store.root, feed=feed),
            "silent_seconds",
        )

    assert ingest_launches("1.parquet", "01 06:00", "03 12:00") == [(54 * 3600,)]
    assert ingest_launches("2.parquet", "02 06:00") == [(30 * 3600,)]
    assert ingest_launches("3.parquet", "02 23:00") == []


def test_invalid_rows_are_quarantined(runs):
    storage_run = runs("stream_storage_latest")
    hpc_run = runs("stream_hpc_monthly_usage")
    conn = connect_duckdb(storage_run.source)
    invalid_readings = conn.sql(
        "FROM storage_readings WHERE collection_id + product_code IS NULL OR extraction_date IS NULL"
    )
    assert len(storage_run.stored("unplaced_storage_readings")) == len(
        invalid_readings.fetchall()
    )
    assert len(hpc_run.stored("hpc_undated_jobs")) == len(
        conn.sql("FROM hpc_jobs WHERE job_date IS NULL").fetchall()
    )
    assert len(runs("stream_metric_merge").stored("unreadable_metric_deliveries")) == 4


def test_batch_writes_one_row_per_updated_key(spark, awkward, store, tmp_path):
    def ingest_readings(batch_name, step, day):
        readings_df = spark.range(0, 1_000_000, step).selectExpr(
            "id AS collection_id",
            "1 AS product_code",
            f"TIMESTAMP_NTZ '{day}' AS extraction_date",
        )
        readings_df.write.parquet(str(tmp_path / "inbox" / batch_name))
        return JOBS["stream_storage_latest"](
            spark, awkward, store=store.root, feed=Feed(inbox=f"{tmp_path}/inbox/*")
        )

    ingest_readings("1", 1, "2018-01-01")
    latest_df = ingest_readings("2", 1_000, "2018-01-02")
    assert count_rows_written(store.table("latest_storage_readings")) == 1_001_000
    assert collect_sorted_rows(latest_df.groupBy("last_read").count(), "count") == [
        (1_000,),
        (999_000,),
    ]


def test_latest_readings_remain_correct_across_compactions(
    spark, awkward, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("campusmeter.sinks.tables.MAX_PATCHES", 1)
    readings = build_edge_case_tables()["storage_readings"]
    for i in range(4):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet", "storage_readings", readings[i::4]
        )
    feed = Feed(inbox=str(tmp_path / "inbox"), bytes_per_batch=1)
    latest_df = JOBS["stream_storage_latest"](
        spark, awkward, store=store.root, feed=feed
    )
    assert_matches_sql(latest_df, awkward, load_definition("stream_storage_latest"))
    assert store.table("latest_storage_readings").version == 5


def test_stateful_stream_session_has_isolated_config(spark):
    config_keys = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
    settings = [
        tuple(map(session.conf.get, config_keys))
        for session in (create_small_state_session(spark), spark)
    ]
    assert settings == [("4", "Australia/Sydney"), ("8", "Australia/Sydney")]
