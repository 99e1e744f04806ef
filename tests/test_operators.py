"""Tests comparing operators with brute-force results on skewed random data (a third of rows share one key)."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from campusmeter.operators import latest, ordered, presence, ranking, shaping, sweep
from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.sinks.scratch import materialise
from tests.support import create_dataframe, collect_sorted_rows

DAYS = Calendar(Grain.DAY, 17_003, 17_202)


def generate_skewed_key(rng: Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(30)


@pytest.fixture(scope="module")
def spans(spark):
    """Return a DataFrame of spans and its rows expanded to one ``(period, id, key, weight)`` tuple per period."""
    rng = Random(1)
    endpoints = [
        DAYS.first + offset
        for offset in (0, 1, 30, 62, 63, 64, 65, 100, 127, 128, 150, 199)
    ]
    bounds = [sorted(rng.choices(endpoints, k=2)) for _ in range(90)]
    rows = [
        (span_id, generate_skewed_key(rng), rng.randrange(5), *span)
        for span_id, span in enumerate(bounds)
    ]
    expanded_rows = [
        (period, *row[:3]) for row in rows for period in range(row[3], row[4] + 1)
    ]
    return (
        create_dataframe(
            spark,
            "id int, key int, weight int, first_period int, last_period int",
            rows,
        ),
        expanded_rows,
    )


def test_sweep_line_matches_per_period_sums(spans):
    spans_df, expanded_rows = spans
    expected = Counter()
    for period, _, key, weight in expanded_rows:
        expected[key, period] += weight
    load_df = sweep.deltas_to_levels(
        sweep.spans_to_deltas(spans_df, ["key"], {"load": F.col("weight")}),
        ["key"],
        ["load"],
        DAYS,
    )
    assert (
        Counter(
            {
                (key, period): load
                for key, period, load in collect_sorted_rows(
                    load_df, "key", "period", "load"
                )
            }
        )
        == expected
    )


def test_bitmasks_count_distinct_keys_per_period(spans):
    spans_df, expanded_rows = spans
    masks_df = presence.merge_masks(
        presence.spans_to_masks(spans_df, DAYS),
        ["key"],
        heavy=presence.mask_where(F.col("weight") > 2),
        light=presence.mask_where(F.col("weight") <= 2),
    )
    counts_df = presence.count_present(
        masks_df, [], keys=presence.mask_difference(F.col("heavy"), F.col("light"))
    )
    heavy_keys = {
        (period, key) for period, _, key, weight in expanded_rows if weight > 2
    }
    light_keys = {
        (period, key) for period, _, key, weight in expanded_rows if weight <= 2
    }
    assert Counter(dict(collect_sorted_rows(counts_df))) == Counter(
        period for period, _ in heavy_keys - light_keys
    )


def test_top_k_of_spans_matches_per_period_ranking(spans):
    spans_df, expanded_rows = spans
    candidates = defaultdict(list)
    for period, span_id, _, weight in expanded_rows:
        candidates[period].append((-weight, span_id))
    expected = sorted(
        (period, span_id)
        for period in candidates
        for _, span_id in sorted(candidates[period])[:3]
    )
    assert (
        collect_sorted_rows(
            ranking.get_top_k_per_period(spans_df, [F.desc("weight"), F.asc("id")], 3),
            "period",
            "id",
        )
        == expected
    )


def test_latest_rows_are_found_across_partitions(spark):
    rng = Random(2)
    rows = [
        (generate_skewed_key(rng), rng.randrange(4), rng.choice([1, 10, None]))
        for _ in range(200)
    ]
    latest_time_by_key = {
        key: max(time for other_key, time, _ in rows if other_key == key)
        for key, _, _ in rows
    }
    expected_rows = [row for row in rows if row[1] == latest_time_by_key[row[0]]]
    expected_sums = [
        (key, time, sum(row[2] or 0 for row in expected_rows if row[0] == key) or None)
        for key, time in latest_time_by_key.items()
    ]

    readings_df = create_dataframe(
        spark, "key int, time int, size int", rows
    ).repartition(7)
    assert Counter(
        collect_sorted_rows(latest.get_latest_rows(readings_df, ["key"], "time"))
    ) == Counter(expected_rows)
    assert collect_sorted_rows(
        latest.sum_latest_rows(readings_df, ["key"], "time", {"size": F.col("size")})
    ) == sorted(expected_sums)


def test_get_last_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        (1, None, 1, "undated"),
        (1, 5, 9, "higher id"),
        (1, 5, -(2**63), None),
        (2, None, 3, "only"),
    ]
    versions_df = create_dataframe(
        spark, "key int, time int, id long, note string", rows
    )
    latest_df = latest.get_last_per_key(
        versions_df, ["key"], ["time", latest.prefer_lowest("id")]
    )
    assert collect_sorted_rows(latest_df, "key", "note") == [(1, None), (2, "only")]


@pytest.mark.parametrize("slices", [1, 16])
def test_running_totals_are_independent_of_slice_count(spark, slices):
    rng = Random(3)
    ids = [-(2**62), *range(150), *range(2**62, 2**62 + 50)]
    rows = [
        (row_id, generate_skewed_key(rng) or None, rng.choice([5, -2, None]))
        for row_id in ids
    ]
    balances, expected = Counter(), []
    for row_id, key, size in rows:
        balances[key] += size or 0
        expected.append((row_id, balances[key]))
    entries_df = create_dataframe(
        spark, "id long, key int, size int", rows
    ).repartition(5)
    totals_df = ordered.with_running_totals(
        entries_df, ["key"], "id", {"balance": F.col("size")}, slices
    )
    assert collect_sorted_rows(totals_df, "id", "balance") == expected


def test_rows_with_same_timestamp_split_into_balanced_pages_and_concatenate_in_order(
    spark,
):
    events_df = spark.range(5_000, numPartitions=7).selectExpr(
        "int(NULL) AS key", "0 AS moment", "id"
    )
    pages_df = materialise(
        ordered.build_ordered_pages(
            events_df, ["key"], F.col("id").cast("string"), ["moment", "id"], "|", 12
        )
    )
    assert max(collect_sorted_rows(pages_df, "items")) < (1_000,)
    assert collect_sorted_rows(ordered.concat_pages(pages_df, ["key"], "|")) == [
        (None, 5_000, "|".join(map(str, range(5_000))))
    ]


def test_pivot_includes_every_period_and_label_and_can_be_unpivoted(spark):
    rows = [(1, "FoA", 2), (1, "FoA", 3), (1, "foa", 9), (7, "MSE", 1)]
    sizes_df = create_dataframe(spark, "period int, unit string, size long", rows)
    wide_df = shaping.pivot_totals(
        sizes_df, Calendar(Grain.DAY, 1, 2), "unit", ["FoA", "MSE"], "size"
    )
    assert wide_df.columns == ["period", "foa", "mse"]
    long_df = shaping.unpivot_labels(
        wide_df, ["period"], ["FoA", "MSE"], "unit", "size"
    )
    assert collect_sorted_rows(long_df) == [
        (1, "FoA", 5),
        (1, "MSE", 0),
        (2, "FoA", 0),
        (2, "MSE", 0),
    ]
