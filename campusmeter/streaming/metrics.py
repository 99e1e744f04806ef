"""Streaming ingestion of saved capacity metric responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    epoch_to_utc_date,
)
from campusmeter.operators.calendars import Grain
from campusmeter.operators.latest import get_last_per_key
from campusmeter.session import run_concurrently
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import DatePartitioning
from campusmeter.sources.responses import parse_metric_json
from campusmeter.sources.saved_files import get_valid_rows, get_rejected_rows
from campusmeter.streaming.feed import CATCH_UP, Feed

_KEY_COLUMNS = ("target", "epoch_s")
# History is partitioned by day. Out-of-range samples share a partition, so bad timestamps cannot inflate the count.
_VALID_EPOCH_RANGE = (epoch_seconds(date(2000, 1, 1)), epoch_seconds(date(2060, 1, 1)))


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep one sample per series and timestamp: the last one listed in the most recently saved file."""
    return get_last_per_key(
        samples, _KEY_COLUMNS, ["saved_at", "file_id", "series_pos", "point_pos"]
    )


def stream_metric_merge(
    spark: SparkSession, source: str, *, store: str | None = None, feed: Feed = CATCH_UP
) -> DataFrame:
    """Upsert overlapping responses into a history table with one value per series and timestamp.

    A missing value in a newer file never overwrites a known value, and a late-arriving older file only fills gaps.
    """
    result_store = Store(spark, store)
    history_table = result_store.table(
        "metric_history", DatePartitioning("sampled_on", Grain.DAY)
    )
    quarantine_table = result_store.table("unreadable_metric_deliveries")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialise(parse_metric_json(files_df))
        samples_df = get_valid_rows(parsed_df).dropna(
            subset=["target", "epoch_s", "value"]
        )
        sample_date = F.when(
            F.col("epoch_s").between(*_VALID_EPOCH_RANGE),
            epoch_to_utc_date(F.col("epoch_s"), SECONDS_PER_DAY),
        )
        updates_df = materialise(
            _deduplicate_samples(samples_df).withColumn("sampled_on", sample_date)
        )
        run_concurrently(
            spark,
            lambda: history_table.merge_keys(
                updates_df, _KEY_COLUMNS, _deduplicate_samples, batch_id
            ),
            lambda: quarantine_table.append(get_rejected_rows(parsed_df), batch_id),
        )

    feed.follow(
        feed.read(spark, source, "saved_files"),
        result_store,
        "metric_history",
        process_batch,
    )
    return history_table.read().select("target", "epoch_s", "value", "file_id")
