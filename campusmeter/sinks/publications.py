"""Publish static files for a web server through an index at a stable path.

The index is a small JSON manifest of the data files. Data files are immutable and written to new
folders, and the index is replaced last, atomically. Readers therefore always see one complete
version, even during a publish or after a failed run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmeter.operators.shaping import create_empty_df
from campusmeter.sinks.folders import Folder, generate_unique_name

_INDEX_FILE = "index.json"


class Publication:
    """A folder with an ``index.json`` whose ``tables`` each list their ``files`` by partition, as relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.address = f"{path}/{_INDEX_FILE}"

    def index(self) -> dict | None:
        """Return the current index, or None if nothing has been published yet."""
        folder = Folder(self.spark, self.path)
        return (
            json.loads(folder.read_text(_INDEX_FILE))
            if folder.has(_INDEX_FILE)
            else None
        )

    def write(self, table: str, df: DataFrame, by: str) -> dict[str, list[str]]:
        """Stage a table as JSON Lines without updating the index, and return the file paths by partition value."""
        folder = f"data/{generate_unique_name()}/table_name={table}"
        files = {}
        df.repartition(by).write.partitionBy(by).json(f"{self.path}/{folder}")
        for path in Folder(self.spark, f"{self.path}/{folder}").names(f"{by}=*/part-*"):
            files.setdefault(
                unquote(path.split("/")[0].removeprefix(f"{by}=")), []
            ).append(f"{folder}/{path}")
        return files

    def switch(self, index: Mapping) -> None:
        """Replace the current index atomically. A copy of every index is archived under ``editions/``."""
        text = json.dumps(index, indent=1)
        Folder(self.spark, f"{self.path}/editions").publish_text(
            f"{generate_unique_name()}.json", text
        )
        Folder(self.spark, self.path).update_text(_INDEX_FILE, text)

    def read(self, schema: str, by: str) -> DataFrame:
        """Read all files in the current index, adding ``table_name`` and the partition column to each row."""
        files = [f"{self.path}/{path}" for path in self._files()]
        if not files:
            return create_empty_df(
                self.spark,
                StructType.fromDDL(f"table_name string, {by} string, {schema}"),
            )
        path_pattern = f"/table_name=([^/]*)/{by}=([^/]*)/[^/]*$"
        table, partition_value = (
            F.regexp_extract("_metadata.file_path", path_pattern, group)
            for group in (1, 2)
        )
        return self.spark.read.json(files, schema, mode="FAILFAST").select(
            table.alias("table_name"),
            F.url_decode(F.url_decode(partition_value)).alias(by),
            "*",
        )

    def superseded_folders(self) -> list[str]:
        """Return the data folders that the current index does not reference."""
        referenced = {path.split("/")[1] for path in self._files()}
        data_folder = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names("*")
            if name not in referenced
        ]

    def _files(self) -> Sequence[str]:
        tables = (self.index() or {}).get("tables", {})
        return [
            path
            for table in tables.values()
            for paths in table["files"].values()
            for path in paths
        ]
