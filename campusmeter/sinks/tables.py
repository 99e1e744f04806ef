"""Versioned Parquet tables with atomic commits.

Overwriting partitions in place deletes the old files before the new ones are written. Instead, each
change is written to a new directory and committed with a small numbered manifest that lists the table's
data directories. Readers use the latest manifest. Only one writer per table is supported at a time.
A change to a few keys is written as a merge-on-read patch (see ``patches``), regardless of table size.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.operators.differences import RowFilter, every_row
from campusmeter.operators.joins import (
    disable_broadcast,
    null_safe_semi_join,
    null_safe_anti_join,
)
from campusmeter.operators.shaping import create_empty_df, union_all
from campusmeter.sinks.folders import Folder, generate_unique_name
from campusmeter.sinks.patches import (
    build_patch,
    merge_patches,
    build_patch_schema,
    apply_patches,
    count_writes_to_compact,
)

MAX_FOLDERS_PER_PART = 30
MAX_PATCHES = 16
# Patches up to this total size add little read overhead, however small the base table is.
_SMALL_PATCH_BYTES = 64 << 20

# Spark's directory name for a null partition value. Also the only partition of an unpartitioned table.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnknownTableError(LookupError):
    """Raised when the store has no table with the given name."""


class DatePartitioning(NamedTuple):
    """Partitions a large table by a date column, so a change rewrites only the affected partitions."""

    column: str
    grain: Grain

    def part(self) -> Column:
        return F.trunc(self.column, self.grain.name).alias("part")

    def parts_of(self, calendar: Calendar) -> list[str]:
        first = self.grain.number(calendar.start)
        last = self.grain.number(calendar.end - timedelta(1))
        return [
            self.grain.begins(period).isoformat() for period in range(first, last + 1)
        ]


class HashPartitioning(NamedTuple):
    """Partitions a large table into a fixed number of buckets by hashing its key."""

    keys: Sequence[str]
    buckets: int

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).alias("part")


class StagedWrite(NamedTuple):
    """A table version that has been written but is not visible to readers until ``publish`` commits it."""

    read: Callable[[RowFilter], DataFrame]
    publish: Callable[[], None]

    @property
    def rows(self) -> DataFrame:
        return self.read(every_row)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    # Data directories by partition.
    parts: dict[str, list[str]] = field(default_factory=dict)
    # ID of the last committed streaming batch.
    batch: int = -1
    # The partitioning scheme the data was written with.
    layout: str | None = None
    # Each patch's data directories by partition, oldest first, and the merge keys used to apply them.
    patches: list[dict[str, str]] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    @property
    def patched_parts(self) -> set[str]:
        return {partition for patch in self.patches for partition in patch}

    def includes(self, batch: int | None) -> bool:
        if batch is not None and batch < self.batch:
            # Only the last batch is ever replayed. Skipping older batch IDs would silently lose new rows.
            raise ValueError(
                f"batch {batch} follows batch {self.batch}: the stream's progress was reset"
            )
        return batch == self.batch


class StoredTable:
    """A versioned Parquet table in the store.

    Writes that pass a streaming ``batch`` ID are idempotent: an already committed batch is
    skipped, so a batch replayed after a failure is applied exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split: DatePartitioning | HashPartitioning | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.split = split
        self.compression = compression
        self._versions = Folder(spark, f"{path}/versions")

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table does not exist."""
        return self._current().number

    def read(self, row_filter: RowFilter = every_row) -> DataFrame:
        """Read the current snapshot, optionally filtered by key. Later commits do not affect the result."""
        current = self._existing()
        return self._rows(current, current.parts, row_filter)

    def read_periods(self, column: str, calendar: Calendar) -> DataFrame:
        """Read the rows in the calendar's date range, pruning partitions outside it."""
        current = self._existing()
        df = self._rows(current, self._parts_within(calendar, current))
        return df.filter(
            (F.col(column) >= calendar.start) & (F.col(column) < calendar.end)
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to. The result is empty if the table does not exist."""
        current = self._current()
        return (
            self._rows(current, self._parts_holding(df, current))
            if current.number
            else df.limit(0)
        )

    def greatest(self, column: str) -> date | None:
        """Return the maximum value of a date column, or None if the table is empty or missing."""
        current = self._current()
        partition_groups = [current.parts] if current.parts else []
        if isinstance(self.split, DatePartitioning) and self.split.column == column:
            # Search from newest to oldest, since patches may have emptied the latest partitions.
            partition_groups = [
                [partition]
                for partition in sorted(current.parts, reverse=True)
                if partition != _NULL_PARTITION
            ]
        max_rows = (
            self._rows(current, partitions)
            .select(column)
            .orderBy(F.desc(column))
            .first()
            for partitions in partition_groups
        )
        return next((row[column] for row in max_rows if row), None)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        current = self._current()
        self._publish(current, df, current.parts)

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage a full overwrite, so the written data can be validated before it is committed."""
        current = self._current()
        return self._as_draft(self._next_version(current, df, current.parts))

    def patch(
        self,
        keys: Sequence[str],
        df: DataFrame,
        removed: DataFrame | None = None,
        batch: int | None = None,
    ) -> StagedWrite:
        """Stage a patch that upserts ``df`` and deletes the ``removed`` keys.

        Only the changes are written. Keys must be unique and must determine each row's partition.
        """
        current = self._existing()
        patch_df = build_patch(df, removed, current.number + 1)
        if current.layout != repr(self.split) or (
            current.patches and current.keys != list(keys)
        ):
            return self._as_draft(
                self._next_version(
                    current,
                    apply_patches(self.read(), patch_df, keys),
                    current.parts,
                    batch,
                )
            )
        folders = self._write(
            patch_df.to(build_patch_schema(StructType.fromJson(current.schema)))
        )
        partitions = dict.fromkeys(folders, []) | current.parts
        patches = [*current.patches, folders]
        version = replace(
            current,
            number=current.number + 1,
            parts=partitions,
            patches=patches,
            keys=list(keys),
        )
        return self._as_draft(
            version if batch is None else replace(version, batch=batch)
        )

    def compact(self) -> None:
        """Merge large patches into the base data, or combine the newest if there are too many. Rows are unchanged."""
        current = self._current()
        table_folder = Folder(self.spark, self.path)
        patch_sizes = [
            sum(map(table_folder.size, patch.values())) for patch in current.patches
        ]
        if len(patch_sizes) <= MAX_PATCHES and sum(patch_sizes) <= _SMALL_PATCH_BYTES:
            return
        partitions = current.patched_parts
        if 2 * sum(patch_sizes) > sum(
            table_folder.size(folder)
            for partition in partitions
            for folder in current.parts[partition]
        ):
            self._publish(current, self._rows(current, partitions), partitions)
        elif len(patch_sizes) > MAX_PATCHES:
            merge_count = count_writes_to_compact(patch_sizes)
            merged_df = merge_patches(
                self._patches(
                    replace(current, patches=current.patches[-merge_count:]), partitions
                ),
                current.keys,
            )
            patches = [*current.patches[:-merge_count], self._write(merged_df)]
            self._record(replace(current, number=current.number + 1, patches=patches))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, compacting the newest data directories of any partition that has too many."""
        current = self._current()
        table_folder = Folder(self.spark, self.path)
        if current.includes(batch):
            return
        # Rewrite patched partitions, since a patch would mask appended rows with matching keys.
        patched_partitions = current.patched_parts
        retained_folders = dict(current.parts)
        folders_to_compact = {}
        for partition, folders in current.parts.items():
            if partition in patched_partitions:
                folders_to_compact[partition] = folders
            elif len(folders) >= MAX_FOLDERS_PER_PART:
                merge_count = count_writes_to_compact(
                    [table_folder.size(folder) for folder in folders]
                )
                retained_folders[partition], folders_to_compact[partition] = (
                    folders[:-merge_count],
                    folders[-merge_count:],
                )
        if folders_to_compact:
            df = union_all(
                [
                    df,
                    self._rows(
                        replace(current, parts=folders_to_compact), folders_to_compact
                    ),
                ]
            )
        self._publish(
            replace(current, parts=retained_folders), df, patched_partitions, batch
        )

    def insert_absent(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table. Existing rows are never updated."""
        self.append(
            null_safe_anti_join(df, disable_broadcast(self.read()), keys)
            if self.version
            else df
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that have the same key."""
        self.merge(
            df,
            lambda existing_df, new_df: union_all(
                [new_df, null_safe_anti_join(existing_df, new_df, keys)]
            ),
        )

    def replace_group(self, df: DataFrame, column: str, value: int) -> None:
        """Write ``df`` with the partition key ``column`` set to ``value``, replacing existing rows with that value.

        All rows map to one partition, so no shuffle is needed. If ``df`` is empty, nothing is replaced.
        """
        current = self._current()
        df = df.withColumn(column, F.lit(value))
        affected_partitions = self._parts_holding(df.limit(1), current)
        if affected_partitions:
            df = union_all(
                [
                    df,
                    self._rows(current, affected_partitions).filter(
                        ~F.col(column).eqNullSafe(value)
                    ),
                ]
            )
        needs_rebalance = bool(affected_partitions) and current.layout != repr(
            self.split
        )
        self._record(
            self._next_version(current, df, affected_partitions, gather=needs_rebalance)
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions ``df`` maps to with ``merge_fn(existing_df, df)``, or create the table from ``df``.

        A partitioned table evaluates ``df`` twice, first to find those partitions, so materialise expensive inputs.
        """
        current = self._current()
        if current.includes(batch):
            return
        if not current.number:
            self._publish(current, df, (), batch)
            return
        affected_partitions = self._parts_holding(df, current)
        self._publish(
            current,
            merge_fn(self._rows(current, affected_partitions), df),
            affected_partitions,
            batch,
        )

    def merge_keys(
        self,
        df: DataFrame,
        keys: Sequence[str],
        resolve_conflicts: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Union ``df`` with existing rows that match on ``keys``, apply ``resolve_conflicts`` and upsert the result.

        ``resolve_conflicts`` must return one row per changed key. ``df`` is evaluated several times, so
        materialise expensive inputs. If the table does not exist, ``df`` is written as is.
        """
        current = self._current()
        if current.includes(batch):
            return
        if not current.number:
            self._publish(current, df, (), batch)
            return
        partitions = self._parts_holding(df, current)
        matched_df = self._rows(
            current,
            partitions,
            lambda existing_df: null_safe_semi_join(existing_df, df, keys),
        )
        self.patch(
            keys, resolve_conflicts(matched_df.unionByName(df)), batch=batch
        ).publish()
        self.compact()

    def replace_periods(self, df: DataFrame, column: str, calendar: Calendar) -> None:
        """Overwrite the calendar's entire date range with ``df``, leaving no stale rows in those periods."""
        current = self._current()
        affected_partitions = self._parts_within(calendar, current)
        if affected_partitions:
            is_out_of_range = (F.col(column) < calendar.start) | (
                F.col(column) >= calendar.end
            )
            df = union_all(
                [df, self._rows(current, affected_partitions).filter(is_out_of_range)]
            )
        self._publish(current, df, affected_partitions)

    def superseded_folders(self) -> list[str]:
        """List the data directories the current version does not reference, including uncommitted writes."""
        current = self._current()
        folder_groups = [
            *current.parts.values(),
            *(patch.values() for patch in current.patches),
        ]
        referenced_names = {
            folder.split("/")[1] for folders in folder_groups for folder in folders
        }
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names("*")
            if name not in referenced_names
        ]

    def _current(self) -> _Version:
        path = self._versions.last_path("*.json")
        return (
            _Version(**json.loads(self._versions.read_text(path.rsplit("/", 1)[1])))
            if path
            else _Version()
        )

    def _existing(self) -> _Version:
        current = self._current()
        if not current.number:
            raise UnknownTableError(f"no table is stored at {self.path}")
        return current

    def _parts_within(self, calendar: Calendar, current: _Version) -> Collection[str]:
        is_date_partitioned = isinstance(self.split, DatePartitioning)
        return set(current.parts).intersection(
            self.split.parts_of(calendar) if is_date_partitioned else current.parts
        )

    def _parts_holding(self, df: DataFrame, current: _Version) -> Collection[str]:
        """Return the partitions ``df`` maps to, or all of them if the table was written with different partitioning."""
        if not self.split or current.layout != repr(self.split):
            return current.parts
        partitions_df = (
            df.select(self.split.part()).distinct().selectExpr("string(part)")
        )
        return {name or _NULL_PARTITION for (name,) in partitions_df.collect()}

    def _rows(
        self,
        version: _Version,
        partitions: Collection[str],
        row_filter: RowFilter = every_row,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        base_df = row_filter(
            self._scan(
                [
                    folder
                    for partition in partitions
                    for folder in version.parts.get(partition, ())
                ],
                schema,
            )
        )
        if version.patched_parts.isdisjoint(partitions):
            return base_df
        return apply_patches(
            base_df, row_filter(self._patches(version, partitions)), version.keys
        )

    def _patches(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        folders = [
            folder
            for patch in version.patches
            for partition, folder in patch.items()
            if partition in partitions
        ]
        return self._scan(
            folders, build_patch_schema(StructType.fromJson(version.schema))
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _as_draft(self, version: _Version) -> StagedWrite:
        return StagedWrite(
            partial(self._rows, version, version.parts), partial(self._record, version)
        )

    def _publish(
        self,
        current: _Version,
        df: DataFrame,
        replaced_partitions: Collection[str],
        batch: int | None = None,
    ) -> None:
        self._record(self._next_version(current, df, replaced_partitions, batch))

    def _next_version(
        self,
        current: _Version,
        df: DataFrame,
        replaced_partitions: Collection[str],
        batch: int | None = None,
        gather: bool = True,
    ) -> _Version:
        partitions = {
            partition: list(folders)
            for partition, folders in current.parts.items()
            if partition not in replaced_partitions
        }
        layout = current.layout if partitions else repr(self.split)
        for partition, folder in self._write(df, gather).items():
            partitions.setdefault(partition, []).append(folder)
        last_batch = current.batch if batch is None else batch
        remaining_patches = (
            {
                partition: patch[partition]
                for partition in patch
                if partition not in replaced_partitions
            }
            for patch in current.patches
        )
        patches = [patch for patch in remaining_patches if patch]
        return _Version(
            current.number + 1,
            df.schema.jsonValue(),
            partitions,
            last_batch,
            layout,
            patches,
            current.keys,
        )

    def _record(self, version: _Version) -> None:
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )

    def _write(self, df: DataFrame, gather: bool = True) -> dict[str, str]:
        """Write ``df`` to a new data directory and return the relative path of each partition."""
        folder = f"data/{generate_unique_name()}"
        if not self.split:
            df.write.parquet(f"{self.path}/{folder}", compression=self.compression)
            return {_NULL_PARTITION: folder}
        with_partition_df = df.select("*", self.split.part())
        # Rebalancing avoids one small file per task in each partition, while still splitting skewed partitions.
        output_df = (
            with_partition_df.hint("rebalance", "part") if gather else with_partition_df
        )
        output_df.write.partitionBy("part").parquet(
            f"{self.path}/{folder}", compression=self.compression
        )
        partition_folders = Folder(self.spark, f"{self.path}/{folder}").names("part=*")
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_folders
        }
