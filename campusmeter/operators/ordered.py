"""Order-dependent aggregations over groups too large for one task.

These operators split each group into slices of consecutive rows, process the slices in parallel, and
then combine one partial result per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.functions.numbers import zero_if_null

# Computing finer quantiles would cost more than the extra slices save.
_MAX_SLICES = 4_096


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    measures: Mapping[str, Column],
    num_slices: int | None = None,
) -> DataFrame:
    """Add each measure's running total per key, including the current row. Null values count as zero.

    ``order_col`` must be numeric, non-null and unique within a key; null keys form their own group.
    ``num_slices`` defaults to a few slices per shuffle partition.
    """
    num_slices = num_slices or min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES
    )
    sliced_df = _with_slice(df, order_col, num_slices).withColumns(
        {
            "group": F.struct(*keys),
            **{name: zero_if_null(expr) for name, expr in measures.items()},
        }
    )
    offset_window = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {
                f"{name}_before": zero_if_null(F.sum(name).over(offset_window))
                for name in measures
            }
        )
        .drop(*measures)
    )
    running_window = (
        Window.partitionBy("group", "slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (F.col(f"{name}_before") + F.sum(name).over(running_window)).alias(name)
        for name in measures
    )
    return sliced_df.join(offsets_df, ["group", "slice"]).select(*df.columns, *totals)


def _with_slice(df: DataFrame, order_col: str, num_slices: int) -> DataFrame:
    """Add a ``slice`` index that increases with ``order_col``. Quantiles keep slices balanced for any distribution."""
    quantiles = df.approxQuantile(
        order_col, [i / num_slices for i in range(1, num_slices + 1)], 0.25 / num_slices
    )
    splits = [-inf, *sorted(set(quantiles) or {0.0}), inf]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="slice").transform(
        df
    )


def build_ordered_pages(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    order_by: Sequence[str],
    separator: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Concatenate each key's texts in order into pages, with an ascending ``page``, an ``items`` count and ``text``.

    Rows are range-partitioned by key and sort order, so a page never exceeds one partition, however
    skewed the data is. By default, Spark chooses the number of partitions to suit the data.
    """
    repartition_args = (
        [num_partitions, *keys, *order_by] if num_partitions else [*keys, *order_by]
    )
    partitioned_df = df.select(
        *keys, *order_by, text.alias("piece")
    ).repartitionByRange(*repartition_args)
    grouped = partitioned_df.withColumn("page", F.spark_partition_id()).groupBy(
        *keys, "page"
    )
    return grouped.agg(
        F.count("*").alias("items"), _concat_ordered("piece", order_by, separator)
    )


def concat_pages(pages_df: DataFrame, keys: Sequence[str], separator: str) -> DataFrame:
    """Combine the output of ``build_ordered_pages`` into each key's total ``items`` and untruncated ``text``."""
    return pages_df.groupBy(*keys).agg(
        F.sum("items").alias("items"), _concat_ordered("text", ["page"], separator)
    )


def _concat_ordered(text_col: str, order_by: Sequence[str], separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text_col)))[text_col], separator
    ).alias("text")
