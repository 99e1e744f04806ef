"""Tests for sharding, verified against the published jump consistent hash algorithm."""

from collections import defaultdict
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campusmeter.llm.queries import shard_manifest
from campusmeter.llm.sharding import assign_shards, jump_shard, write_shards
from tests.llm.corpus import (
    SAMPLE,
    documents,
    sort_rows,
    build_edge_case_documents,
    load_sample_documents,
)
from tests.support import create_dataframe, collect_sorted_rows, get_sample_source


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("shards", [1, 40, 100_000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    keys_df = spark.range(500).selectExpr("xxhash64(id) AS key")
    keys_df = keys_df.union(
        create_dataframe(
            spark, "key long", [(0,), (-1,), (2**63 - 1,), (-(2**63),), (2**32 - 1,)]
        )
    )
    assignments = keys_df.select("key", jump_shard(F.col("key"), shards)).collect()
    assert all(shard == reference_jump_hash(key, shards) for key, shard in assignments)


def test_edge_case_rows_get_slots_and_resharding_moves_rows_only_to_new_shard(spark):
    rows = [(doc_id, "same") for doc_id in range(2000)] + build_edge_case_documents()
    sharded_df = assign_shards(
        documents(spark, rows, "shard", "Slot", "key", "rank"), 7
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_rows(rows)
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    target_shards = [
        new_shard
        for shard, new_shard in collect_sorted_rows(sharded_df, "shard", "grown_shard")
        if shard != new_shard
    ]
    assert set(target_shards) == {7} and 190 < len(target_shards) < 310


def test_sharding_by_text_colocates_identical_texts(spark):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "abc"[doc_id % 3]) for doc_id in range(90)]),
        9,
        key="text",
    )
    assert len(set(collect_sorted_rows(sharded_df, "text", "shard"))) == 3
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_output_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2),
        str(tmp_path / "out"),
        rows_per_file=8,
    )
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 100 and all(
        slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in slots_per_file
    )


def test_manifest_covers_all_documents_without_python_udfs(spark):
    manifest_df = shard_manifest(spark, get_sample_source(SAMPLE))
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "key")
        for doc_id, text in load_sample_documents()
    ]
    assert (
        collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert manifest_df.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
