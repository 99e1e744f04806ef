"""Streaming aggregation of job records from the older HPC cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.functions.numbers import total
from campusmeter.operators.calendars import Grain
from campusmeter.session import run_concurrently
from campusmeter.sinks.scratch import materialise
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import DatePartitioning
from campusmeter.streaming.feed import CATCH_UP, Feed

_KEY_COLUMNS = ("month", "project_id")


def _aggregate_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*_KEY_COLUMNS).agg(
        F.sum("jobs").alias("jobs"),
        total("cpu_seconds").alias("cpu_seconds"),
        F.max("max_mem").alias("max_mem"),
    )


def stream_hpc_monthly_usage(
    spark: SparkSession, source: str, *, store: str | None = None, feed: Feed = CATCH_UP
) -> DataFrame:
    """Incrementally update monthly usage per project, deduplicating records within and across batches.

    A duplicate may arrive years later, so every processed record must be retained. Records are stored in a
    table partitioned by job date rather than in executor state, and a batch reads only the partitions it touches.
    """
    result_store = Store(spark, store)
    usage_table = result_store.table(
        "hpc_monthly_usage", DatePartitioning("month", Grain.YEAR)
    )
    processed_table = result_store.table(
        "hpc_counted_jobs", DatePartitioning("job_date", Grain.QUARTER)
    )
    quarantine_table = result_store.table("hpc_undated_jobs")

    def merge_new_jobs(dated_df: DataFrame, batch_id: int) -> None:
        # Semi-join on job ID first, so a small batch can filter the stored records without shuffling them.
        candidates_df = processed_table.read_beside(dated_df).join(
            dated_df.select("job_id").distinct(), "job_id", "left_semi"
        )
        new_jobs_df = materialise(
            dated_df.distinct().subtract(candidates_df.select(*dated_df.columns))
        )
        new_usage_df = new_jobs_df.selectExpr(
            "trunc(job_date, 'month') AS month",
            "project_id",
            "1 AS jobs",
            "cpu_usage AS cpu_seconds",
            "mem AS max_mem",
        )
        # Write usage first, so a batch replayed before its usage was committed still sees the same records as new.
        usage_table.merge_keys(
            materialise(_aggregate_usage(new_usage_df)),
            _KEY_COLUMNS,
            _aggregate_usage,
            batch_id,
        )
        processed_table.append(new_jobs_df, batch_id)

    def process_batch(jobs_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: merge_new_jobs(jobs_df.filter("job_date IS NOT NULL"), batch_id),
            lambda: quarantine_table.append(
                jobs_df.filter("job_date IS NULL"), batch_id
            ),
        )

    feed.follow(
        feed.read(spark, source, "hpc_jobs"),
        result_store,
        "hpc_monthly_usage",
        process_batch,
    )
    return usage_table.read()
