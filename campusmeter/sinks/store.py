"""The output store: a root directory that holds all job outputs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusmeter.session import run_concurrently
from campusmeter.sinks.exports import ExportWriter
from campusmeter.sinks.folders import Folder
from campusmeter.sinks.publications import Publication
from campusmeter.sinks.scratch import new_scratch_path
from campusmeter.sinks.tables import (
    HashPartitioning,
    DatePartitioning,
    StoredTable,
    UnknownTableError,
)

_LOG_PARTITIONS = 1024


class Store:
    """Holds tables in ``tables/``, user-facing files in ``exports/`` and ``charts/``, and offsets in ``streams/``.

    If ``root`` is omitted, the store uses a new, empty directory under the cluster's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)
        self.exports = ExportWriter(spark, f"{self.root}/exports")
        self.charts = Publication(spark, f"{self.root}/charts")

    def table(
        self,
        name: str,
        partitioning: DatePartitioning | HashPartitioning | None = None,
        compression: str | None = None,
    ) -> StoredTable:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise UnknownTableError(f"{name!r} is not the name of a table")
        return StoredTable(
            self.spark, f"{self.root}/tables/{name}", partitioning, compression
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back, so downstream steps do not recompute it."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """``save`` several independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )

    def log_changes(self, name: str, changes_df: DataFrame, table: StoredTable) -> None:
        """Write changes to a change log, tagged with the next ``version`` of ``table``.

        If a run fails before committing that version, the next run overwrites its log entries.
        """
        log_table = self.table(
            name, HashPartitioning(["version"], _LOG_PARTITIONS), compression="zstd"
        )
        log_table.replace_group(changes_df, "version", table.version + 1)

    def add_to_log(self, name: str, entries_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert entries into a log table, replacing any existing entries that match on ``keys``."""
        self.table(name, HashPartitioning(keys, _LOG_PARTITIONS)).upsert(
            entries_df, keys
        )

    def superseded_folders(self) -> list[str]:
        """List the directories a retention job may delete, provided no run is reading or writing the store."""
        table_names = Folder(self.spark, f"{self.root}/tables").names("*")
        return [
            folder
            for sink in (*map(self.table, table_names), self.charts)
            for folder in sink.superseded_folders()
        ]
