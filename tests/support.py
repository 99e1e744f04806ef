"""Test helpers for building small tables and comparing Spark results with reference SQL."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campusmeter.session import build_session
from campusmeter.sinks.tables import StoredTable
from campusmeter.sources.schemas import SCHEMAS


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time-zone-dependent results."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", options)


def get_sample_source(name: str) -> str:
    """Return the path of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def _to_arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table. Missing fields are null; dates, timestamps and decimals may be given as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of a source table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        _to_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_table(
    path: Path, table_name: str, records: Iterable[Mapping | tuple]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], records), path)


def write_source(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def build_saved_file_rows(
    kind: str, *bodies: str | None, quarter: str = "2018Q1", first_id: int = 1
) -> list[tuple]:
    """Build one ``saved_files`` row per body, with sequential IDs."""
    return [
        (file_id, kind, quarter, "2018-04-01", body)
        for file_id, body in enumerate(bodies, first_id)
    ]


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{source}/{table_name}.parquet'"
        )
    return connection


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, using floating-point columns as the last sort keys."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting columns or SQL expressions first."""
    return _to_sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, with a tolerance for floating-point values only."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert actual.num_rows == expected.num_rows


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def assert_matches_sql(df: DataFrame, source: str, query: str) -> None:
    assert_same_table(df.toArrow(), connect_duckdb(source).sql(query).to_arrow_table())


def list_data_files(table: StoredTable) -> set[Path]:
    """Return every data file written for a table, including superseded ones."""
    return set(Path(table.path.removeprefix("file:")).glob("data/**/*.parquet"))


def count_rows_written(table: StoredTable) -> int:
    return sum(pq.read_metadata(path).num_rows for path in list_data_files(table))


def read_exported_rows(
    folder: str, section: str = "", separator: str = ","
) -> list[list[str]]:
    """Read the rows of an export's part files in filename order, including headers."""
    rows = []
    for path in sorted(Path(folder.removeprefix("file:"), section).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file, delimiter=separator)
    return rows
