"""Reshape aggregates for reports: zero-filling, pivoting and percentages of totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmeter.functions.numbers import percent_of
from campusmeter.functions.text import map_code_to_label
from campusmeter.operators.calendars import Calendar


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def pad_with_null_rows(
    df: DataFrame, calendar: Calendar, **domains: Sequence
) -> DataFrame:
    """Filter to the calendar's range and append a null row for every period and combination of domain values."""
    padding_df = calendar.periods(df.sparkSession)
    for name, values in domains.items():
        padding_df = padding_df.withColumn(name, F.explode(F.lit(list(values))))
    return union_all([calendar.covering(df), padding_df])


def sum_with_zero_fill(
    df: DataFrame, calendar: Calendar, measures: Sequence[str], **domains: Sequence
) -> DataFrame:
    """Sum each measure for every period and combination of domain values, filling gaps with 0."""
    dtypes = dict(df.dtypes)
    sums = (
        F.expr(f"CAST(coalesce(sum(`{name}`), 0) AS {dtypes[name]}) AS `{name}`")
        for name in measures
    )
    return (
        pad_with_null_rows(df, calendar, **domains)
        .groupBy("period", *domains)
        .agg(*sums)
    )


def build_pivot_columns(
    category_col: str, labels: Sequence[str], measure: str
) -> dict[str, Column]:
    """Build one column per label, named in lower case, holding the measure on that label's rows and null elsewhere."""
    category = F.col(category_col)
    value = F.col(measure)
    return {label.lower(): F.when(category == label, value) for label in labels}


def pivot_totals(
    df: DataFrame,
    calendar: Calendar,
    category_col: str,
    labels: Sequence[str],
    measure: str,
    **domains: Sequence,
) -> DataFrame:
    """Pivot the measure into one column per label and aggregate with ``sum_with_zero_fill``."""
    pivot_cols = build_pivot_columns(category_col, labels, measure)
    return sum_with_zero_fill(
        df.withColumns(pivot_cols), calendar, list(pivot_cols), **domains
    )


def unpivot_labels(
    wide_df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    category_col: str,
    measure: str,
) -> DataFrame:
    """Unpivot the output of ``pivot_totals`` to one row per key and label."""
    label_by_column = {label.lower(): label for label in labels}
    long_df = wide_df.unpivot(list(keys), list(label_by_column), category_col, measure)
    return long_df.withColumn(
        category_col, map_code_to_label(category_col, label_by_column)
    )


def with_percent(df: DataFrame, group_cols: Sequence[str], measure: str) -> DataFrame:
    """Add each row's ``percent`` of its group's total. Intended for small groups of aggregated rows."""
    return df.withColumn(
        "percent",
        percent_of(
            F.col(measure), F.sum(measure).over(Window.partitionBy(*group_cols))
        ),
    )
