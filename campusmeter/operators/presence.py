"""Exact distinct counts per period, using bitmasks.

The periods in which a member is present are packed 64 per ``mask``; ``block`` is the period of bit
0. Masks are merged with ``bit_or``, which is partially aggregated before the shuffle, so a member costs one row
per 64 periods whether it owns one instance or a third of them. Set operations on periods are ``&``, ``|``, ``~``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.operators.calendars import Calendar


def spans_to_masks(spans_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert each span to one ``mask`` per ``block`` that it overlaps."""
    blocks_sql = f"explode(sequence(first_period - (first_period - {calendar.first}) % 64, last_period, 64))"
    start_mask_sql = "shiftleft(-1L, greatest(first_period - block, 0))"
    end_mask_sql = "shiftrightunsigned(-1L, greatest(block + 63 - last_period, 0))"
    return (
        spans_df.withColumn("block", F.expr(blocks_sql))
        .withColumn("mask", F.expr(f"{start_mask_sql} & {end_mask_sql}"))
        .drop("first_period", "last_period")
    )


def mask_where(condition: Column, mask_col: str = "mask") -> Column:
    """Return the mask where ``condition`` is true, and an empty mask otherwise."""
    return F.when(condition, F.col(mask_col)).otherwise(0)


def mask_difference(mask: Column, other: Column) -> Column:
    """Return a mask of the periods set in ``mask`` but not in ``other``."""
    return mask.bitwiseAND(F.bitwise_not(other))


def merge_masks(df: DataFrame, keys: Sequence[str], /, **masks: Column) -> DataFrame:
    """Merge each named mask per key and block with bitwise OR. Defaults to the ``mask`` column."""
    agg_exprs = (
        F.bit_or(mask).alias(name)
        for name, mask in (masks or {"mask": F.col("mask")}).items()
    )
    return df.groupBy(*keys, "block").agg(*agg_exprs)


def explode_masks(df: DataFrame, mask_cols: Sequence[str]) -> DataFrame:
    """Explode to one row per ``period`` set in any of a member's masks, replacing each mask with a boolean flag."""
    other_cols = [name for name in df.columns if name not in ("block", *mask_cols)]
    bits_df = df.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        f"getbit({' | '.join(mask_cols)}, bit) = 1"
    )
    return bits_df.selectExpr(
        "block + bit AS period",
        *other_cols,
        *(f"getbit({name}, bit) = 1 AS {name}" for name in mask_cols),
    )


def count_present(df: DataFrame, keys: Sequence[str], /, **masks: Column) -> DataFrame:
    """Count the rows present in each named mask per key and ``period``. Periods with no activity may be omitted.

    Only bit transitions (0 to 1 or 1 to 0) are aggregated, so a long run costs no more than a short one.
    """
    transitions_sql = " | ".join(f"({name} ^ shiftleft({name}, 1))" for name in masks)
    max_bit_sql = "if(switches < 0, 63, least(int(log2(switches | 1)) + 1, 63))"
    deltas_df = (
        df.select(*keys, "block", *(mask.alias(name) for name, mask in masks.items()))
        .selectExpr("*", f"{transitions_sql} AS switches")
        .selectExpr("*", f"explode(sequence(0, {max_bit_sql})) AS bit")
        .filter("getbit(switches, bit) = 1")
        .groupBy(*keys, "block", "bit")
        .agg(
            *(
                F.expr(
                    f"sum(getbit({name}, bit) - getbit(shiftleft({name}, 1), bit)) AS {name}"
                )
                for name in masks
            )
        )
    )
    exploded_df = deltas_df.selectExpr(
        "*", "explode(sequence(block + bit, block + 63)) AS period"
    )
    return exploded_df.groupBy(*keys, "period").agg(
        *(F.sum(name).alias(name) for name in masks)
    )
