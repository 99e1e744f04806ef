"""Diff two large tables without joining all their rows.

The *digest* of a set of rows is its row count and the sum of its 64-bit row hashes. It is independent of
row order and is partially aggregated in each task, so comparing digests never shuffles the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.sinks.scratch import materialise

# Filters a table's rows by key.
RowFilter = Callable[[DataFrame], DataFrame]

# Hashes are summed in chunks of this many bits, so the sums cannot overflow for up to two trillion rows.
_HASH_CHUNK_BITS = 22
_DIGEST_COLUMNS = ["row_count", "sum0", "sum1", "sum2"]
# Number of rows from each side of a join that a task can sort without spilling.
_ROWS_PER_TASK = 500_000


def digests(rows: DataFrame, group: Column) -> DataFrame:
    """Compute the digest of each ``group``. Duplicate rows and the positions of nulls both affect the digest."""
    hash_inputs = (
        expr for name in sorted(rows.columns) for expr in (F.isnull(name), F.col(name))
    )
    hashed_df = rows.select(
        group.alias("group"), F.xxhash64(*hash_inputs).alias("hash")
    )
    chunks = (
        F.shiftrightunsigned("hash", shift) % (1 << _HASH_CHUNK_BITS)
        for shift in range(0, 64, _HASH_CHUNK_BITS)
    )
    return (
        hashed_df.groupBy("group")
        .agg(F.count("*"), *map(F.sum, chunks))
        .toDF("group", *_DIGEST_COLUMNS)
    )


class Original:
    """A source table that copies are compared against, using one digest per hash bucket of keys.

    Comparison starts with ``buckets`` buckets. While the mismatched buckets average more than ``leaf_rows``
    rows, only those are subdivided, so a few changes are cheap to find in a table of any size.
    If every bucket differs, filtering is skipped, because filtering by finer buckets would need its own shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        buckets: int = 1 << 14,
        leaf_rows: int = 256,
    ):
        self.rows, self._keys = rows, keys
        self._buckets = buckets
        self._leaf_rows = leaf_rows
        self._digests = materialise(digests(rows, self._bucket(buckets)))

    def suspects(self, read_copy: Callable[[RowFilter], DataFrame]) -> RowFilter | None:
        """Return a filter for the buckets where a copy differs: None if none do, ``every_row`` if all do.

        ``read_copy`` takes a row filter and returns the copy with that filter applied.
        """
        buckets = self._buckets
        expected_df = self._digests
        row_filter = every_row
        while True:
            mismatched_df = materialise(
                _find_mismatched_groups(
                    expected_df, digests(read_copy(row_filter), self._bucket(buckets))
                )
            )
            num_mismatched, row_count = mismatched_df.selectExpr(
                "count(*)", "sum(row_count)"
            ).first()
            if not num_mismatched:
                return None
            if num_mismatched == buckets:
                return every_row
            row_filter = _build_group_filter(mismatched_df, self._bucket(buckets))
            if (
                row_count <= num_mismatched * self._leaf_rows
                or buckets * self._buckets >= 1 << 63
            ):
                return row_filter
            buckets *= self._buckets
            expected_df = digests(row_filter(self.rows), self._bucket(buckets))

    def paired_with(self, copy_df: DataFrame) -> DataFrame:
        """Apply ``pair_rows_by_key`` to the whole table and a copy, scaling the partition count to the table size."""
        (row_count,) = self._digests.selectExpr("coalesce(sum(row_count), 0)").first()
        dfs, num_partitions = [self.rows, copy_df], row_count // _ROWS_PER_TASK
        if num_partitions > int(
            copy_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            dfs = [df.repartition(num_partitions, *self._keys) for df in dfs]
        return pair_rows_by_key(*dfs, self._keys)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(buckets))


def every_row(rows: DataFrame) -> DataFrame:
    return rows


def _find_mismatched_groups(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each ``group`` whose digests differ or that is missing from one side, with the larger ``row_count``."""
    column_matches = [F.min(name) == F.max(name) for name in _DIGEST_COLUMNS]
    is_equal = F.array_min(F.array(F.count("*") == 2, *column_matches)).alias("equal")
    compared_df = (
        left_df.unionByName(right_df)
        .groupBy("group")
        .agg(F.max("row_count").alias("row_count"), is_equal)
    )
    return compared_df.filter("NOT equal").drop("equal")


def _build_group_filter(groups_df: DataFrame, group: Column) -> RowFilter:
    group_ids_df = groups_df.select(F.col("group").alias("_wanted"))
    return lambda rows: rows.join(group_ids_df, group == F.col("_wanted"), "left_semi")


def row_changes(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each changed key with its ``old`` and ``new`` values and the ``action`` that syncs the copy."""
    return pairs_to_changes(pair_rows_by_key(source_df, copy_df, keys), keys)


def pair_rows_by_key(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the source (``new``) and the copy (``old``) on the keys. A missing side is null."""
    new_df, old_df = _pack_value_structs(source_df, copy_df, keys)
    return new_df.join(old_df, list(keys), "full")


def pair_rows_by_series(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str], series_key: str
) -> DataFrame:
    """Pair rows like ``pair_rows_by_key``, for tables with one row per ``series_key`` and period.

    ``series_key`` must be one of the keys, and the number of periods must be bounded. Rows in a series are
    very similar, so partitioning by series compresses the shuffle data to a fraction of its size.
    """
    new_df, old_df = _pack_value_structs(source_df, copy_df, keys)
    combined_df = new_df.unionByName(old_df, allowMissingColumns=True).repartition(
        series_key
    )
    return combined_df.groupBy(*keys).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("new", "old"))
    )


def _pack_value_structs(
    source_df: DataFrame, copy_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    value_cols = [name for name in source_df.columns if name not in keys]
    return [
        df.select(*keys, F.struct(*value_cols).alias(name))
        for df, name in ((source_df, "new"), (copy_df, "old"))
    ]


def pairs_to_changes(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of ``pair_rows_by_key`` to the ``row_changes`` format."""
    value_cols = pairs_df.schema["new"].dataType.names
    changed_names = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in sorted(value_cols)
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "removed")
        .otherwise("updated")
    )
    changed_columns = F.when(action == "updated", F.concat_ws(",", *changed_names))
    changed_df = pairs_df.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_df.select(
        *keys,
        action.alias("action"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )


def split_unchanged_and_changed(
    pairs_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split row pairs into the copy's unchanged rows and the ``row_changes`` of the rest, computing the pairs once."""
    is_equal = F.col("old").eqNullSafe(F.col("new"))
    flagged_df = materialise(
        pairs_df.withColumns(
            {"_kept": is_equal, "new": F.when(~is_equal, F.col("new"))}
        ),
        compression="zstd",
    )
    return flagged_df.filter("_kept").select(*keys, "old.*"), pairs_to_changes(
        flagged_df.filter("NOT _kept"), keys
    )


def split_upserts_and_deletes(
    changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``row_changes`` into rows to upsert and keys to delete."""
    return changes_df.filter("new IS NOT NULL").select(
        *keys, "new.*"
    ), changes_df.filter("new IS NULL").select(*keys)
