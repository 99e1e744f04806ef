"""Joins between potentially skewed data and dimensions that may be too large to broadcast."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.sinks.scratch import materialise

# Hot keys are salted into slices this many times smaller than an average partition, so they distribute evenly.
_SLICES_PER_TASK = 8
# Broadcast data can be this many times the planner's estimate, which is the columns' share of the compressed files.
_ESTIMATE_MARGIN = 32


def skew_join(
    df: DataFrame,
    dim_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    grows: bool = False,
    presort: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed keys in ``df``, including null.

    A dimension within the session's broadcast threshold is broadcast, and ``df`` is not shuffled.
    Otherwise, the keys of ``df`` are counted eagerly. Each hot key is salted in proportion to its
    share of the rows, and only the dimension rows of hot keys are replicated for each salt.
    This computes the keys twice, so materialise ``df`` if it is expensive. When the key makes up most
    of a row, use ``presort`` to sort each partition by key so that the shuffle data compresses well.
    A dimension that ``grows`` with the site is broadcast only when ``disable_broadcast`` would allow it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _fits_broadcast_with_margin(dim_df) if grows else fits_broadcast(dim_df, keys):
        return df.join(dim_df, keys, how)

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_keys_df = F.broadcast(
        materialise(_find_hot_keys(df.select(key_hash.alias("_key"))))
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(hot_keys_df, key_hash == F.col("_key"), "left").drop("_key")

    # The partition ID spreads duplicate rows across salts; unlike a random number, it is stable across retries.
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col("_salts"))
    left_df = (
        with_salt_count(df).sortWithinPartitions(*keys)
        if presort
        else with_salt_count(df)
    )
    salted_df = left_df.withColumn(
        "_salt", F.when(F.col("_salts").isNull(), 0).otherwise(salt)
    )
    replicated_df = with_salt_count(dim_df).withColumn(
        "_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    if grows:
        replicated_df = replicated_df.hint("shuffle_hash")
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def disable_broadcast(dim_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a dimension that grows with the site (e.g. projects), so neither side is broadcast.

    Without the hint, the planner would collect millions of such rows on the driver for every report.
    A dimension that is small even after allowing for estimation error is returned unchanged.
    """
    return (
        dim_df if _fits_broadcast_with_margin(dim_df) else dim_df.hint("shuffle_hash")
    )


def _fits_broadcast_with_margin(dim_df: DataFrame) -> bool:
    # The planner estimates a cross join as the product of its input sizes, and a range at eight bytes per row.
    margin_df = dim_df.sparkSession.range(_ESTIMATE_MARGIN // 8).toDF("_margin")
    return fits_broadcast(dim_df.crossJoin(margin_df), ["_margin"])


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is in ``right_df``, treating nulls as equal."""
    return _null_safe_join(left_df, right_df, keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, treating nulls as equal."""
    return _null_safe_join(left_df, right_df, keys, "left_anti")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(F.struct(*keys).alias("taken_key"))
    return left_df.join(right_keys_df, F.struct(*keys) == F.col("taken_key"), how)


def fits_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the planner would broadcast ``df``, based on its size estimate and any hints.

    Runs EXPLAIN on a left join in which only ``df`` can be broadcast. No data is read.
    """
    spark = df.sparkSession
    trial_df = (
        spark.range(2)
        .toDF("_trial")
        .join(df, F.col("_trial") == F.xxhash64(*keys), "left")
    )
    (plan,) = spark.sql("EXPLAIN SELECT * FROM {trial}", trial=trial_df).collect()[0]
    outermost_join = re.search(r"\w+Join\b", plan)
    return not outermost_join or outermost_join[0].startswith("Broadcast")


def _find_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return each ``_key`` that would fill over half an average partition, with its salt count as ``_salts``.

    There are at most two such keys per shuffle partition.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = keys_df.groupBy("_key").count()
    skew_factor = (
        F.col("count") / counts_df.agg(F.sum("count")).scalar() * num_partitions
    )
    return counts_df.filter(skew_factor > 0.5).select(
        "_key", F.ceil(skew_factor * _SLICES_PER_TASK).alias("_salts")
    )
