"""Spark utilities shared by the operators: size-bounded batches, row keys and input column aliasing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campusmeter.llm.arrays import run_start_mask, chunk_slices

# Vectorised operations use tens of bytes of memory per byte of text, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 20

# Spark config key for the size of the Arrow batches sent to Python workers.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The columns returned by ``row_key``.
ROW_KEY = ["id", "mark"]

Columns = Mapping[str, Any]


class AliasedTable:
    """An input DataFrame with its columns aliased to avoid name collisions with an operator's internal columns."""

    def __init__(self, table: DataFrame):
        self._names = {
            f"_carried{position}": name for position, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def __getitem__(self, name: str) -> str:
        """Return the alias of the first column with this exact name, falling back to a case-insensitive match."""
        matches = [
            (original != name, alias)
            for alias, original in self._names.items()
            if original.lower() == name.lower()
        ]
        if not matches:
            raise ValueError(f"no column {name!r} among {list(self._names.values())}")
        return min(matches, key=lambda match: match[0])[1]

    def pick(self, **columns: str) -> DataFrame:
        """Select and rename input columns, given as ``new_name=input_name``."""
        return self.rows.select(
            *(
                F.col(self[input_name]).alias(new_name)
                for new_name, input_name in columns.items()
            )
        )

    def restore(self, result: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the input column names in ``result`` and append ``added_columns``, replacing same-named columns."""
        result_columns = set(result.columns)
        remaining = [
            (alias, original)
            for alias, original in self._names.items()
            if alias in result_columns
        ]
        return result.select(
            *(
                F.col(alias).alias(original)
                for alias, original in remaining
                if original.lower() not in added_columns
            ),
            *added_columns,
        )


def row_key(doc_id: str, text: str) -> dict[str, Column]:
    """Build a non-null composite key for joining results back to documents, even with null or duplicate ids."""
    return {
        "id": F.coalesce(F.col(doc_id).try_cast("long"), F.xxhash64(text)),
        "mark": F.hash(text),
    }


def schema_ddl(rows: DataFrame, *columns: str) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(
        f"{name} {rows.schema[name].dataType.simpleString()}" for name in columns
    )


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``target_bytes`` in the ``text`` column. A row is never split, however long."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[text]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def bounded_sample(rows: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows, selected and ordered by content hash."""
    row_hash = F.xxhash64(*rows.columns)
    return (
        rows.where(row_hash % max(total_rows // max_rows, 1) == 0)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_by_address(addresses: np.ndarray, **columns: np.ndarray | pa.Array) -> Columns:
    """Group values into lists, one row per ``address``. Spark shuffles these far faster than one row per value."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(addresses[order]))
    list_columns = {
        name: to_list_array(values.take(order), np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return {"address": addresses[order[starts]], **list_columns}


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a ``schema`` batch from named columns. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        return pa.record_batch(
            [
                to_arrow_array(columns.get(field.name, nulls), field.type)
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    return build_batch


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields named columns."""
    build_batch = batch_builder(schema)
    return _map_in_arrow(rows, lambda batches: map(build_batch, work(batches)), schema)


def with_computed_columns(
    rows: DataFrame,
    text: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Append columns computed from one chunk of ``text`` at a time, without a shuffle."""
    build_batch = batch_builder(schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, text):
            computed = build_batch(compute(chunk))
            yield pa.record_batch(
                [*chunk.columns, *computed.columns],
                names=[*chunk.schema.names, *computed.schema.names],
            )

    return _map_in_arrow(
        rows, append_columns, StructType([*rows.schema, *StructType.fromDDL(schema)])
    )


def map_cells(
    rows: DataFrame,
    work: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``work(build_table, probe_batches)`` for each ``cell`` id with build-side rows (``visitor`` is false).

    Only the build side is held in memory, so only its size must be bounded. The probe side is streamed in batches.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_start_mask(batch["cell"].to_numpy()) | run_start_mask(
                batch["visitor"].to_numpy(zero_copy_only=False)
            )
            offsets = [*np.flatnonzero(starts).tolist(), len(batch)]
            yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))

    def process_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, cell_batches in groupby(
            split_batches(batches), lambda batch: batch["cell"][0].as_py()
        ):
            sides = groupby(cell_batches, lambda batch: batch["visitor"][0].as_py())
            is_probe_only, build_batches = next(sides)
            if not is_probe_only:
                build_table = pa.Table.from_batches(list(build_batches))
                yield from work(
                    build_table,
                    chain.from_iterable(probe_batches for _, probe_batches in sides),
                )

    return map_batches(
        rows.repartition("cell").sortWithinPartitions("cell", "visitor"),
        process_cells,
        schema,
    )


def _map_in_arrow(
    rows: DataFrame, work: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's Arrow batch size to two chunks unless it is already configured.

    Spark's default is 64 MB, and every task keeps several copies of a batch off-heap.
    Python workers are reused, so unused Arrow and NumPy allocator memory is released after each task.
    """

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)
    return rows.mapInArrow(apply_and_release, schema)


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
