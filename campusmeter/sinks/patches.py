"""Merge-on-read updates that write only the changed rows of a large table.

A *patch* holds upserted rows and a tombstone for each deleted key. Readers merge the patches
with the base table, keeping the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmeter.operators.joins import null_safe_anti_join
from campusmeter.operators.latest import get_last_per_key
from campusmeter.operators.shaping import union_all

_PATCH_METADATA_DDL = "_removed boolean, _version int"


def build_patch(
    upserts: DataFrame, deletes: DataFrame | None, version: int
) -> DataFrame:
    tombstones = (
        [] if deletes is None else [deletes.withColumn("_removed", F.lit(True))]
    )
    return union_all(
        [upserts.withColumn("_removed", F.lit(False)), *tombstones]
    ).withColumn("_version", F.lit(version))


def build_patch_schema(schema: StructType) -> StructType:
    return StructType([*schema, *StructType.fromDDL(_PATCH_METADATA_DDL)]).toNullable()


def merge_patches(patches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge patches into one, keeping the latest version of each key."""
    return get_last_per_key(patches, keys, ["_version"])


def apply_patches(
    base_df: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply patches to ``base_df``, which is not shuffled as long as the patches are small enough to broadcast."""
    upserts = (
        merge_patches(patches, keys).filter("NOT _removed").select(*base_df.columns)
    )
    return null_safe_anti_join(base_df, patches, keys).unionByName(upserts)


def count_writes_to_compact(sizes: Sequence[int]) -> int:
    """Count the recent writes to compact: the last two, plus each preceding one while under twice the running total.

    Sizes then at least double from newest to oldest, so each row is rewritten about log(n) times in total.
    """
    count = 2
    while count < len(sizes) and sizes[-count - 1] < 2 * sum(sizes[-count:]):
        count += 1
    return count
