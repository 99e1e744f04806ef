"""User-facing file exports: sorted CSV and TSV, and JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from campusmeter.sinks.folders import Folder, generate_unique_name

# Use standard CSV quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


class ExportWriter:
    """Writes each export to a new ``NAME/TIME/`` folder and returns its path. Earlier exports are kept.

    ``by`` lists the partition columns, with one subfolder per partition. Sorting uses range
    partitioning rather than a single task: a small output partition is one file, and a large one
    spans several files that preserve the sort order when read in filename order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str],
        by: Sequence[str] = (),
        *,
        header: bool = True,
        separator: str = ",",
    ) -> str:
        folder = self._new_folder(name)
        df.orderBy(*by, *order_by).write.partitionBy(*by).options(**_CSV_OPTIONS).csv(
            folder, sep=separator, header=header
        )
        return folder

    def tsv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str],
        by: Sequence[str] = (),
    ) -> str:
        return self.csv(name, df, order_by, by, separator="\t")

    def json(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> str:
        folder = self._new_folder(name)
        df.write.partitionBy(*by).json(folder)
        return folder

    def latest(self, name: str) -> str:
        """Return the folder of the latest successful export with this name."""
        success_marker = Folder(self.spark, f"{self.path}/{name}").last_path(
            "*/_SUCCESS"
        )
        if not success_marker:
            raise FileNotFoundError(f"nothing has been exported as {name}")
        return success_marker.removesuffix("/_SUCCESS")

    def read_csv(self, folder: str, schema: StructType) -> DataFrame:
        """Read a CSV export that has a header, restoring its partition columns."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, header=True, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(folder).select(*schema.names)

    def _new_folder(self, name: str) -> str:
        return f"{self.path}/{name}/{generate_unique_name()}"
