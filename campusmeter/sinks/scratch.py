"""Intermediate results, stored in the cluster's checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from campusmeter.sinks.folders import generate_unique_name


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_folder().name
    return f"{base_dir.rstrip('/')}/campusmeter/{generate_unique_name()}"


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    """Return a temporary directory that is reused for the lifetime of the process."""
    return TemporaryDirectory(prefix="campusmeter-", ignore_cleanup_errors=True)


def materialise(rows: DataFrame, *, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
