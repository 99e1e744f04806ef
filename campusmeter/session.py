"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution uses runtime statistics to broadcast small join inputs and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The reports share many stages; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per application, a per-session class loader only slows down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("campusmeter").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small stages can use otherwise idle task slots.

    Results are returned in input order. If an action fails, running actions finish before the error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
