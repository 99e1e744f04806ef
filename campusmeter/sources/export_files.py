"""List a directory of export files as a DataFrame and read the contents of selected files.

Spark's file sources list every file on the driver, skip empty and hidden files, and cannot take
their paths from a DataFrame. This module lists and reads on the executors instead, using PyArrow
filesystems, so the directory must be on HDFS, in an object store, or mounted on every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from campusmeter.operators.shaping import union_all
from campusmeter.sinks.folders import Folder
from campusmeter.sinks.scratch import materialise

# Capture groups: kind, quarter, file ID, and the save time's year, month, day, hour, minute and second.
_EXPORT_PATH_PATTERN = (
    r"(?:\A|/)kind=([^/]*)/quarter=([^/]*)/(-?[0-9]+)_"
    r"([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]{1,6})?)(?:\.[A-Za-z]\w*)?\z"
)

# Target bytes read per task, bytes buffered per batch, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_OPENING_BYTES = 256 << 10


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` with their relative ``path``, ``size`` and ``modified_ns``.

    The tree is traversed breadth-first, with each level's directories distributed across tasks.
    """
    fs, root = _file_system(spark, folder)
    schema = pa.schema(
        {
            "path": pa.string(),
            "is_folder": pa.bool_(),
            "size": pa.int64(),
            "modified_ns": pa.int64(),
        }
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = fs.get_file_info(
                FileSelector(path, allow_not_found=path != root)
            )
            rows = [
                (info.path, info.type == FileType.Directory, info.size, info.mtime_ns)
                for info in file_infos
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    file_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    folder_count = 1
    while folder_count:
        repartitioned_df = folders_df.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df = materialise(
            repartitioned_df.mapInArrow(list_entries, from_arrow_schema(schema))
        )
        file_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        folders_df = entries_df.where("is_folder").select("path")
        folder_count = folders_df.count()
    return union_all(file_dfs).withColumn(
        "path", F.substr("path", F.lit(len(root) + 2))
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Extend ``list_files`` with metadata parsed from each path, and a ``reason`` if the file cannot be loaded.

    Paths end like ``kind=usage/quarter=2018Q1/1042_20180401T093000.txt``, where the name holds the file ID
    and wall-clock save time. Special characters in the kind and quarter are percent-encoded.
    """
    kind, quarter, file_id, *timestamp_parts = (
        F.regexp_extract("path", _EXPORT_PATH_PATTERN, group) for group in range(1, 10)
    )
    metadata_columns = {
        "file_id": file_id.try_cast("long"),
        "kind": _url_decode(kind),
        "quarter_label": _url_decode(quarter),
        "saved_at": F.format_string("%s-%s-%s %s:%s:%s", *timestamp_parts).try_cast(
            "timestamp_ntz"
        ),
    }
    is_invalid_path = F.expr(
        " OR ".join(f"{name} IS NULL" for name in metadata_columns)
    )
    reason = F.when(
        F.col("path").rlike(r"(\A|/)[._]"), "the file or its folder is hidden"
    ).when(
        is_invalid_path,
        "the path does not end in kind=KIND/quarter=QUARTER/ID_yyyyMMddTHHmmss.EXTENSION",
    )
    return (
        list_files(spark, folder)
        .withColumns(metadata_columns)
        .withColumn("reason", reason)
    )


def with_file_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's contents as ``body``, or null if it is missing or access is denied. Only listed files are opened.

    Invalid UTF-8 bytes are replaced with U+FFFD and the file is flagged as ``repaired``.
    """
    fs, root = _file_system(files_df.sparkSession, folder)
    batch_bytes = _BATCH_BYTES

    def read_file(path: str) -> bytes | None:
        try:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                buffer.append(read_file(path))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes >= batch_bytes or end == len(batch):
                    yield batch[end - len(buffer) : end].append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    files_df = materialise(files_df)
    (estimated_bytes,) = files_df.selectExpr(
        f"coalesce(sum(size), 0) + count(*) * {_OPENING_BYTES}"
    ).first()
    # Sort by kind so that reports can use data skipping on the stored output to read only the kinds they need.
    repartitioned_df = files_df.repartition(
        estimated_bytes // _TASK_BYTES + 1, "path"
    ).sortWithinPartitions("kind")
    contents_df = repartitioned_df.mapInArrow(
        read_batches, files_df.withColumn("content", F.lit(None).cast("binary")).schema
    )
    text = F.col("content").cast("string")
    return contents_df.withColumns(
        {"body": F.make_valid_utf8(text), "repaired": ~F.is_valid_utf8(text)}
    ).drop("content")


def _file_system(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and root path."""
    fs, root = FileSystem.from_uri(
        re.sub(r"\As3[an]:", "s3:", Folder(spark, folder).uri)
    )
    return fs, root.rstrip("/")


def _url_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
