"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.llm.frames import AliasedTable

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_BITS = 0xFFFFFFFF

# A key makes about ln(num_shards) jumps. Even with 2^31 shards, the probability of exceeding this is below 1e-50.
_MAX_JUMPS = 128

# Maximum number of hash slices across all shards. Bounds the size of the broadcast offset table.
_MAX_SLICES = 1 << 20


def jump_shard(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Adding a shard only moves keys to the new shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be between 1 and 2^31 - 1")

    def jump(state: Column, _: Column) -> Column:
        next_key = _next_state(state["key"])
        next_shard = F.floor(
            (state["landing"] + 1)
            * (F.lit(float(2**31)) / (F.shiftrightunsigned(next_key, 33) + 1))
        )
        new_state = F.struct(
            next_key.alias("key"),
            state["landing"].alias("shard"),
            next_shard.alias("landing"),
        )
        return F.when(state["landing"] < num_shards, new_state).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = F.struct(
        key.cast("long").alias("key"), zero.alias("shard"), zero.alias("landing")
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def _next_state(key: Column) -> Column:
    """Compute ``key * _MULTIPLIER + 1`` modulo 2^64, using 32-bit halves to avoid overflow under ANSI mode."""
    high_factor = (_MULTIPLIER >> 32) + 1
    low_factor = (_MULTIPLIER & _LOW_BITS) - 2**32
    high = F.shiftrightunsigned(key, 32)
    low = key.bitwiseAND(_LOW_BITS)
    result_low = low * low_factor + 1
    result_high = (
        (high * low_factor).bitwiseAND(_LOW_BITS)
        + low * high_factor
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_BITS))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    doc_id: str = "doc_id",
    key: str | None = None,
    grow_by: int = 1,
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` within it, and its ``grown_shard`` after adding ``grow_by`` shards.

    The shard depends only on ``key`` (the id by default) and the number of shards; to co-locate
    identical texts, use the text column as the key. Slots are zero-based, contiguous and ordered by id
    hash, which also randomises the row order in each shard. Rows are ranked within slices of the hash
    range and offset by the row count of the preceding slices, so no task holds a whole shard or key.

    Null ids and keys are treated as ordinary values, and the text is ignored unless it is the key.
    Duplicate rows share a shard and get consecutive slots. Empty input gives empty output. Other
    columns are preserved, unless an added column has the same name.
    """
    aliased = AliasedTable(df)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (
        max(min(32 * shuffle_partitions, _MAX_SLICES) // num_shards, 2).bit_length() - 1
    )
    hash_cols = {
        "key": F.xxhash64(aliased[key or doc_id]),
        "ticket": F.xxhash64(aliased[doc_id]),
    }
    sharded = aliased.rows.withColumns(hash_cols).withColumns(
        {
            "shard": jump_shard(F.col("key"), num_shards),
            "slice": F.shiftright("ticket", 64 - slice_bits),
        }
    )
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", slice_offset.alias("earlier"))
    )
    ranked = sharded.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("shard", "slice").orderBy("ticket")),
    )
    can_broadcast = num_shards << slice_bits <= _MAX_SLICES
    with_slots = ranked.join(
        F.broadcast(offsets) if can_broadcast else offsets, ["shard", "slice"]
    ).withColumns(
        {
            "slot": F.col("earlier") + F.col("rank") - 1,
            "grown_shard": jump_shard(F.col("key"), num_shards + grow_by),
        }
    )
    return aliased.restore(with_slots, "shard", "slot", "grown_shard")


def write_shards(
    sharded: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by ``shard``, with consecutive slots per file."""
    file_number = F.floor(F.col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_number).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
