"""Select the top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.operators.calendars import explode_periods

_BLOCK_PERIODS = 32


def get_top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Each task keeps only its local top ``k`` before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")


def get_top_k_per_period(
    spans_df: DataFrame, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` spans covering each ``period``.

    A span outranked by ``k`` others with the same bounds cannot be in any period's top ``k``. Splitting spans into
    blocks leaves few distinct bounds, so the number left to explode is limited by the calendar, not the data size.
    """
    blocks = F.expr(
        f"explode(sequence(first_period - first_period % {_BLOCK_PERIODS}, last_period, {_BLOCK_PERIODS}))"
    )
    bounds = {
        "first_period": F.greatest("first_period", "block"),
        "last_period": F.least("last_period", F.col("block") + _BLOCK_PERIODS - 1),
    }
    block_spans_df = (
        spans_df.withColumn("block", blocks).withColumns(bounds).drop("block")
    )
    return get_top_k(
        explode_periods(get_top_k(block_spans_df, list(bounds), order_by, k)),
        ["period"],
        order_by,
        k,
    )
