"""Readers for source tables.

A source is a directory of ``NAME.parquet`` tables, a ``jdbc:`` URL, or ``landed:`` followed by the
store into which ``scan_sources`` has copied another source. ``files:STORE|SOURCE`` is ``SOURCE``
with the saved files that ``harvest_exports`` has loaded into ``STORE``, and ``replica:SOURCE`` is
``SOURCE`` with its reporting replica in place of the ``instances`` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from campusmeter.session import run_concurrently
from campusmeter.sinks.store import Store
from campusmeter.sources.schemas import REPLICA_TABLE, check_schema, declared_schema

# More parallel reads than this would overload a source database rather than speed up the scan.
DATABASE_CONNECTIONS = 16

# Range partition column for each table's parallel JDBC read. None of these can be skewed by a
# single project, user or collection. Project IDs are hexadecimal strings.
_PARTITION_COLUMNS = {
    "instances": "created",
    "instances_replica": "created",
    "projects": "id",
    "allocation_requests": "id",
    "user_accounts": "id",
    "directory_entries": "entry_id",
    "storage_collections": "id",
    "storage_requests": "id",
    "storage_ledger": "id",
    "storage_readings": "extraction_date",
    "hpc_jobs": "job_id",
    "saved_files": "file_id",
    "site_lookups": "lookup_id",
}


def get_landing_table_name(name: str) -> str:
    """Return the name of the landing table that holds a copy of a source table."""
    return f"landed_{name}"


def with_stored_files(source: str, store: Store) -> str:
    """Return a source string that reads ``saved_files`` from ``store`` and all other tables from ``source``."""
    return f"files:{store.root}|{source}"


def read_table(
    spark: SparkSession, source: str, name: str, *, allow_extra: bool = True
) -> DataFrame:
    """Read a source table's declared columns. An invalid schema raises ``SchemaMismatch`` before any row is read."""
    if source.startswith("files:"):
        store_root, _, base_source = source.removeprefix("files:").partition("|")
        if name != "saved_files":
            return read_table(spark, base_source, name, allow_extra=allow_extra)
        df = Store(spark, store_root).read(name).drop("origin", "run")
    elif source.startswith("replica:"):
        resolved_name = REPLICA_TABLE if name == "instances" else name
        return read_table(
            spark,
            source.removeprefix("replica:"),
            resolved_name,
            allow_extra=allow_extra,
        )
    elif source.startswith("jdbc:"):
        df = _parse_array_columns(_read_database(spark, source, name), name)
    elif source.startswith("landed:"):
        df = Store(spark, source.removeprefix("landed:")).read(
            get_landing_table_name(name)
        )
    else:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    check_schema(name, df.schema, allow_extra=allow_extra)
    return df.select(*declared_schema(name).names)


def read_tables(
    spark: SparkSession, source: str, *names: str, allow_extra: bool = True
) -> list[DataFrame]:
    """Read several source tables, validating their schemas concurrently."""
    return run_concurrently(
        spark,
        *(
            partial(read_table, spark, source, name, allow_extra=allow_extra)
            for name in names
        ),
    )


def _read_database(spark: SparkSession, jdbc_url: str, name: str) -> DataFrame:
    """Read a table over parallel JDBC connections, one per range of its partition column."""

    def build_reader(**options: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=jdbc_url, preferTimestampNTZ="true", fetchsize=10_000, **options
        )

    unpartitioned_df = build_reader(dbtable=name).load()
    check_schema(name, _parse_array_columns(unpartitioned_df, name).schema)
    partition_field = next(
        field
        for field in unpartitioned_df.schema
        if field.name.lower() == _PARTITION_COLUMNS[name]
    )
    quote = "`" if jdbc_url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    column = f"{quote}{partition_field.name}{quote}"
    if isinstance(partition_field.dataType, StringType):
        return build_reader().jdbc(
            jdbc_url,
            name,
            predicates=_build_partition_predicates(
                column, [f"'{digit}'" for digit in "123456789abcdef"]
            ),
        )

    low, high = (
        build_reader(
            query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
        )
        .load()
        .first()
    )
    if low is None:
        return unpartitioned_df
    bounds = sorted(
        {
            low + (high - low) * step // DATABASE_CONNECTIONS
            for step in range(1, DATABASE_CONNECTIONS)
        }
    )
    literals = [
        str(bound) if isinstance(bound, int) else f"'{bound}'" for bound in bounds
    ]
    return build_reader().jdbc(
        jdbc_url, name, predicates=_build_partition_predicates(column, literals)
    )


def _parse_array_columns(df: DataFrame, name: str) -> DataFrame:
    """Parse declared array columns that are stored as JSON strings, since most databases have no array type."""
    string_columns = {
        column.lower() for column, dtype in df.dtypes if dtype == "string"
    }
    array_fields = [
        field
        for field in declared_schema(name)
        if isinstance(field.dataType, ArrayType) and field.name in string_columns
    ]
    parsed_columns = {
        field.name: F.from_json(field.name, field.dataType, {"mode": "FAILFAST"})
        for field in array_fields
    }
    return df.withColumns(parsed_columns)


def _build_partition_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build non-overlapping range predicates that cover every row, including nulls."""
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]
