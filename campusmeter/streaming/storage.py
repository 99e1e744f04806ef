"""Streaming ingestion of storage gauge readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import AMOUNT_TYPE
from campusmeter.operators.latest import sum_latest_rows
from campusmeter.plans.storage.common import GAUGE_KEYS
from campusmeter.plans.storage.gauges import has_gauge_and_timestamp
from campusmeter.session import run_concurrently
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.streaming.feed import CATCH_UP, Feed

_MEASURES = {"readings": "bigint", "provisioned": AMOUNT_TYPE, "used": AMOUNT_TYPE}


def _merge_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per gauge. States with the same timestamp are summed, so ties may span batches."""
    latest_df = sum_latest_rows(
        states, GAUGE_KEYS, "last_read", {name: F.col(name) for name in _MEASURES}
    )
    return latest_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in _MEASURES.items()}
    )


def stream_storage_latest(
    spark: SparkSession, source: str, *, store: str | None = None, feed: Feed = CATCH_UP
) -> DataFrame:
    """Upsert the latest state of each gauge, handling late, tied and duplicate readings.

    Readings without a gauge key or timestamp are quarantined.
    Each micro-batch writes one row per gauge it has readings for, regardless of how many gauges are stored.
    """
    result_store = Store(spark, store)
    gauges_table = result_store.table("latest_storage_readings")
    quarantine_table = result_store.table("unplaced_storage_readings")

    def process_batch(readings_df: DataFrame, batch_id: int) -> None:
        states_df = readings_df.filter(has_gauge_and_timestamp()).selectExpr(
            *GAUGE_KEYS,
            "extraction_date AS last_read",
            "1 AS readings",
            "allocated_capacity AS provisioned",
            "used_capacity AS used",
        )
        run_concurrently(
            spark,
            lambda: gauges_table.merge_keys(
                materialise(_merge_latest_states(states_df)),
                GAUGE_KEYS,
                _merge_latest_states,
                batch_id,
            ),
            lambda: quarantine_table.append(
                readings_df.filter(~has_gauge_and_timestamp()), batch_id
            ),
        )

    feed.follow(
        feed.read(spark, source, "storage_readings"),
        result_store,
        "latest_storage_readings",
        process_batch,
    )
    return gauges_table.read()
