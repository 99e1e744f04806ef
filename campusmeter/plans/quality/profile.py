"""Column-level data profiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from campusmeter.functions.numbers import AMOUNT_TYPE, zero_if_null, total
from campusmeter.operators.shaping import union_all, with_percent
from campusmeter.sources.schemas import QUOTA_COLUMNS
from campusmeter.sources.tables import read_tables

PROFILED_TABLES = (
    "instances",
    "projects",
    "user_accounts",
    "storage_ledger",
    "storage_readings",
)

# Columns that reports filter or group on, profiled to check their spellings and frequencies.
CATEGORICAL_COLUMNS = {
    "instances": ("cell_name", "availability_zone", "active"),
    "projects": ("organisation", "personal", "enabled"),
    "storage_requests": ("institution_code", "faculty_code"),
    "storage_ledger": ("product_code",),
    "storage_readings": ("product_code",),
}

# Additive numeric columns, for which a sum is meaningful.
QUANTITY_COLUMNS = (
    "vcpus",
    "size_gb",
    "allocated_capacity",
    "used_capacity",
    *QUOTA_COLUMNS,
)


def compute_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` for each ``value`` of each column. Numeric values are also returned as ``number``.

    Each column is scanned once. Columns of the same type share one shuffle, keyed by column index and
    uncast value. Partial aggregation reduces even a heavily skewed value to one row per task.
    """
    all_columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    unpivoted_by_type = defaultdict(list)
    for name, table in tables.items():
        for data_type in dict.fromkeys(field.dataType for field in table.schema):
            columns = [
                field.name for field in table.schema if field.dataType == data_type
            ]
            stack_args = ", ".join(
                f"{all_columns.index((name, column))}, `{column}`" for column in columns
            )
            unpivoted_by_type[data_type].append(
                table.selectExpr(
                    f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
                )
            )

    def count_values(data_type: DataType) -> DataFrame:
        counts = (
            union_all(unpivoted_by_type[data_type])
            .groupBy("column_no", "value")
            .agg(F.count("*").alias("rows"), F.isnotnull("value").alias("filled"))
        )
        number = F.col("value") if isinstance(data_type, NumericType) else F.lit(None)
        return counts.withColumns(
            {
                "number": number.try_cast(AMOUNT_TYPE),
                "value": F.col("value").cast("string"),
            }
        )

    table_names, column_names = (
        F.get(F.lit(list(names)), "column_no") for names in zip(*all_columns)
    )
    return union_all(map(count_values, unpivoted_by_type)).withColumns(
        {"table_name": table_names, "column_name": column_names}
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null, distinct and most frequent value counts, plus the sum of quantity columns."""
    # An empty table has no value counts, so add placeholder rows to report its columns anyway.
    placeholders = (
        table.sparkSession.range(1, numPartitions=1).select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(table.columns)).alias("column_name"),
        )
        for name, table in tables.items()
    )
    row_count = F.col("rows")
    is_not_null = F.col("filled")
    return (
        union_all([compute_value_counts(tables), *placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(~is_not_null, row_count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            zero_if_null(F.max(F.when(is_not_null, row_count))).alias("top_count"),
            F.sum(
                F.when(
                    F.col("column_name").isin(*QUANTITY_COLUMNS),
                    F.col("number") * row_count,
                )
            )
            .cast(AMOUNT_TYPE)
            .alias("total"),
        )
    )


def profile_tables(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the main source tables."""
    return profile(
        dict(zip(PROFILED_TABLES, read_tables(spark, source, *PROFILED_TABLES)))
    )


def profile_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and percentage for each value of the categorical columns, including null."""
    tables = zip(CATEGORICAL_COLUMNS, read_tables(spark, source, *CATEGORICAL_COLUMNS))
    counts = compute_value_counts(
        {name: table.select(*CATEGORICAL_COLUMNS[name]) for name, table in tables}
    )
    frequencies = counts.select(
        "table_name", "column_name", "value", F.col("rows").alias("row_count")
    )
    return with_percent(frequencies, ["table_name", "column_name"], "row_count")
