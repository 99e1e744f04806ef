import numpy as np
import pytest
from pyspark.sql import functions as F

from campusmeter.llm import bloom


@pytest.fixture
def tables(spark):
    left_df = spark.range(3000).selectExpr(
        "nullif(id % 2000, 7) AS id", "string(id) AS text"
    )
    return left_df, spark.range(0, 4000, 10).selectExpr("id", "-id AS finding")


def test_bloom_filter_excludes_unmatched_rows_from_join(tables):
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(*tables, ["id"])
    assert (candidates_df.count(), unmatched_df.count()) == (300, 2700)


@pytest.mark.parametrize("words", [1, 16, 1 << 21])
def test_bloom_left_join_matches_left_join_at_any_filter_saturation(
    tables, monkeypatch, words
):
    monkeypatch.setattr(bloom, "_WORDS", words)
    left_df, right_df = tables
    expected = left_df.join(right_df, "id", "left").sort("text").collect()
    assert (
        bloom.bloom_left_join(left_df, right_df, ["id"]).sort("text").collect()
        == expected
    )


def test_probe_finds_all_inserted_hashes(spark):
    hashed_df = spark.range(2000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = bloom.build_bloom_filter(hashed_df.filter("id < 500"), F.col("hash"))
    hashes = np.array([row.hash for row in hashed_df.sort("id").collect()])
    assert bloom.probe_bloom_filter(bloom_filter, hashes).tolist() == list(range(500))
