"""Select the latest records for each key.

Each operator reduces rows map-side before the shuffle, so neither a key with a long history nor a
heavily duplicated row overloads a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.sinks.scratch import materialise

_NUM_SALTS = 256


def prefer_lowest(int_col: str) -> Column:
    """Build an overflow-safe tie-breaker for ``get_last_per_key`` that prefers the lowest integer."""
    return F.bitwise_not(int_col)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row that sorts last for each key. Nulls sort first; ``order_by`` must break every tie."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(last_row).select(*keys, "winner.*")


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows at each key's latest time, including ties and duplicates. Null keys and times are dropped.

    The latest rows per salt are candidates. Only their times are compared, so tied rows stay distributed.
    """
    salted_keys = [*keys, "salt"]
    candidates_df = materialise(
        _filter_to_latest(
            _with_salt(df.dropna(subset=[*keys, time_col])), salted_keys, time_col
        )
    )
    latest_salts_df = _filter_to_latest(
        candidates_df.select(*salted_keys, time_col).distinct(), keys, time_col
    )
    return candidates_df.join(latest_salts_df, salted_keys, "left_semi").select(
        *df.columns
    )


def sum_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Column],
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest time and the sum of each measure over all rows at that time.

    ``subgroup_cols`` splits each key into a bounded number of groups, such as periods. If all the latest
    values are null, the sum is null; it does not fall back to an earlier value.

    Each salt is aggregated separately. A key's few partial sums are then shuffled to one partition,
    and later windows over the key reuse that partitioning.
    """
    group_cols = [*keys, *subgroup_cols]

    def sum_latest(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        latest_df = _filter_to_latest(candidates_df, partition_cols, time_col)
        return latest_df.groupBy(*partition_cols, time_col).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    measures_df = df.select(
        *group_cols, time_col, *(expr.alias(name) for name, expr in measures.items())
    )
    return sum_latest(
        sum_latest(_with_salt(measures_df), [*group_cols, "salt"]).repartition(*keys),
        group_cols,
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Salt by input partition ID. Unlike a row hash, this spreads exact duplicates, yet is stable across retries."""
    return df.withColumn("salt", F.spark_partition_id() % _NUM_SALTS)


def _filter_to_latest(
    df: DataFrame, partition_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Keep the rows at each group's latest time. Spark discards each task's older rows before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(time_col)))
    return df.withColumn("place", rank).filter("place = 1").drop("place")
