"""Tests for digest-based table comparison."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusmeter.operators.differences import (
    Original,
    digests,
    every_row,
    row_changes,
    pair_rows_by_key,
    pair_rows_by_series,
)
from campusmeter.operators.shaping import union_all
from tests.support import create_dataframe, collect_sorted_rows


def test_digest_ignores_row_order_but_detects_duplicates_nulls_and_swaps(spark):
    tables = [
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
        [(None, "a"), ("b", "c")],
        [("a", ""), ("b", "c")],
        [("a", "c"), ("b", None)],
        [("a", None), ("bc", "")],
        [("a", None), ("a", None)],
        [("b", "c"), ("b", "c")],
    ]
    digest_dfs = [
        digests(create_dataframe(spark, "x string, y string", rows), F.lit(str(index)))
        for index, rows in enumerate(tables)
    ]
    baseline, reordered, *others = (
        row[1:] for row in collect_sorted_rows(union_all(digest_dfs))
    )
    assert baseline == reordered and len({baseline, *others}) == len(tables) - 1


@pytest.mark.parametrize("buckets", [32, 1 << 14])
def test_diff_candidates_are_limited_to_changed_buckets(spark, buckets):
    source_df = spark.range(100_000).withColumn("value", F.col("id") % 7)
    target_df = spark.range(1, 100_001).withColumn(
        "value", F.expr("if(id = 500, NULL, id % 7)")
    )
    original = Original(source_df, ["id"], buckets)
    assert (
        original.suspects(source_df.select("value", "id").repartition(3).transform)
        is None
    )
    filter_candidates = original.suspects(target_df.transform)
    changes_df = row_changes(
        filter_candidates(source_df), filter_candidates(target_df), ["id"]
    )
    assert collect_sorted_rows(changes_df, "id", "action") == [
        (0, "inserted"),
        (500, "updated"),
        (100_000, "removed"),
    ]
    assert filter_candidates(source_df).count() < 400


def test_buckets_are_not_split_when_all_differ(spark):
    source_df = spark.range(5_000).withColumn("value", F.col("id") % 7)
    assert (
        Original(source_df, ["id"], buckets=8).suspects(
            source_df.filter("value > 2").transform
        )
        is every_row
    )


def test_pairing_by_series_matches_pairing_by_key_with_one_shuffle_on_series_key(
    spark, capsys
):
    schema = "day int, project string, size int"
    keys = ["day", "project"]
    source_df = create_dataframe(
        spark, schema, [(1, "a", 1), (2, "a", None), (3, "a", None), (1, "b", 4)]
    )
    target_df = create_dataframe(
        spark, schema, [(1, "a", 1), (2, "a", 0), (1, "c", None)]
    )
    pairs_df = pair_rows_by_series(source_df, target_df, keys, "project")
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(project#") == 1
    )
    select_exprs = (*keys, "to_json(new) AS new", "to_json(old) AS old")
    assert collect_sorted_rows(pairs_df, *select_exprs) == collect_sorted_rows(
        pair_rows_by_key(source_df, target_df, keys), *select_exprs
    )
