"""Tests that jobs with approximate results stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product

import numpy as np
import pytest

from campusmeter.operators.clustering import assign_clusters
from campusmeter.plans.attribution.suggestions import learn_project_faculty
from campusmeter.plans.cloud.forecast import (
    cloud_demand_forecast,
    compute_rolling_forecasts,
    with_prediction_intervals,
)
from campusmeter.plans.definitions import load_definition
from campusmeter.settings import DEFAULTS
from tests.support import (
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    get_sample_source,
    write_source,
)


@pytest.mark.parametrize("source", ["awkward", "sample"])
@pytest.mark.parametrize("job", ["approx_lifetime_quantiles"])
def test_lifetime_quantiles_are_observed_values_within_rank_tolerance(
    runs, job, source
):
    run = runs(job, source)
    exact_stats = connect_duckdb(run.source).sql(
        """SELECT coalesce(nullif(cell_name, ''), 'NULL'), year(created), count_if(created::DATE = deleted::DATE),
                  list_sort(list(date_sub('second', created, deleted)))
           FROM instances WHERE NOT active AND deleted >= created GROUP BY ALL"""
    )
    stats_by_group = {
        (cell, year): stats for cell, year, *stats in exact_stats.fetchall()
    }
    assert {(row["cell"], row["year"]) for row in run.rows} == stats_by_group.keys()
    for row in run.rows:
        same_day_count, lifetimes = stats_by_group[row["cell"], row["year"]]
        assert (row["instances"], row["same_day"]) == (len(lifetimes), same_day_count)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            ranks = range(
                bisect_left(lifetimes, estimate) + 1,
                bisect_right(lifetimes, estimate) + 1,
            )
            assert any(
                abs(rank - percentile / 100 * len(lifetimes))
                <= 1 + 0.005 * len(lifetimes)
                for rank in ranks
            )


@pytest.mark.parametrize("source", ["awkward", "sample"])
@pytest.mark.parametrize("job", ["project_usage_clusters"])
def test_usage_clusters_have_low_inertia_and_assign_projects_to_nearest_centroid(
    runs, job, source
):
    run = runs(job, source)
    expected_features = connect_duckdb(run.source).sql(
        """SELECT project_id, count(*), count(*) FILTER (deleted < created + INTERVAL 24 HOUR) / count(*),
                  count(*) FILTER (deleted IS NULL OR deleted >= created + INTERVAL 30 DAY) / count(*)
           FROM instances WHERE project_id IS NOT NULL AND (deleted >= created OR (deleted IS NULL AND active))
           GROUP BY ALL HAVING count(*) >= 5"""
    )
    assert sorted(tuple(row.values())[:4] for row in run.rows) == sorted(
        expected_features.fetchall()
    )

    centroid_rows = sorted(
        run.stored("project_usage_cluster_centres"),
        key=lambda centroid: centroid["cluster"],
    )
    assert [centroid["cluster"] for centroid in centroid_rows] == [0, 1, 2, 3]
    points = np.array([(row["short_share"], row["long_share"]) for row in run.rows])
    centroids = np.array(
        [
            (centroid["short_share"], centroid["long_share"])
            for centroid in centroid_rows
        ]
    )
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == [
        row["cluster"] for row in run.rows
    ]
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points_df = create_dataframe(
        spark, "x double, y double", [(1.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    )
    assert collect_sorted_rows(assign_clusters(points_df, "x", "y", 4)) == [
        (0.0, 1.0, 0),
        (1.0, 0.0, 1),
        (1.0, 0.0, 1),
    ]
    assert collect_sorted_rows(
        assign_clusters(points_df.filter("y = 1"), "x", "y", 4)
    ) == [(0.0, 1.0, 0)]
    assert collect_sorted_rows(assign_clusters(points_df.limit(0), "x", "y", 4)) == []


def test_four_close_points_form_four_clusters(spark):
    points_df = create_dataframe(
        spark,
        "x double, y double",
        [(0.5 + x, 0.5 + y) for x in (1e-4, 2e-4) for y in (1e-4, 2e-4)],
    )
    assert collect_sorted_rows(assign_clusters(points_df, "x", "y", 4), "cluster") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_prediction_uses_rarest_term_in_vocabulary_over_100_000(spark, tmp_path):
    filler = " ".join(map("".join, product("abcdefghijk", repeat=5)))
    examples = [
        ("a9", filler, "ABP"),
        ("b9", f"{filler} zymurgy", "VAS"),
        ("c9", "Zymurgy", None),
    ]
    projects = [
        {
            "id": project_id,
            "description": description,
            "assigned_faculty": faculty,
            "personal": False,
        }
        for project_id, description, faculty in examples
    ]
    predictions_df = learn_project_faculty(
        spark, write_source(tmp_path, projects=projects)
    ).filter("role = 'unlabelled'")
    assert collect_sorted_rows(predictions_df, "predicted_faculty", "confidence") == [
        ("VAS", pytest.approx(2 / 3, abs=1e-4))
    ]


def test_faculty_classifier_beats_baseline_and_saved_model_reproduces_predictions(
    spark, store
):
    source = get_sample_source("sf0.01")
    predictions = collect_sorted_rows(
        learn_project_faculty(spark, source, store=store.root)
    )
    true_labels = dict(
        connect_duckdb(source)
        .sql("SELECT id, assigned_faculty FROM projects")
        .fetchall()
    )
    is_correct = [
        faculty == true_labels[project_id]
        for project_id, role, faculty, _ in predictions
        if role == "test"
    ]
    metrics = store.read("project_faculty_accuracy").first()
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.15
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)
    assert (
        collect_sorted_rows(
            learn_project_faculty(spark, source, store=store.root, retrain=False)
        )
        == predictions
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    examples = [("a9", "Tumour", "MDHS"), ("b9", "Robot", "MSE"), ("c9", None, None)]
    examples += [(f"{index}0", "TUMOUR", "VAS") for index in range(9)]
    projects = [
        {
            "id": project_id,
            "description": description,
            "assigned_faculty": faculty,
            "personal": False,
        }
        for project_id, description, faculty in examples
    ]
    predictions_df = learn_project_faculty(
        spark, write_source(tmp_path / "some", projects=projects)
    )
    assert set(
        collect_sorted_rows(predictions_df.filter("role = 'test'"), "predicted_faculty")
    ) == {("MDHS",)}
    no_tokens_source = write_source(
        tmp_path / "wordless", projects=[projects[0] | {"description": "7"}]
    )
    assert collect_sorted_rows(learn_project_faculty(spark, no_tokens_source)) == [
        ("a9", "train", "MDHS", 1.0)
    ]
    untrained_df = learn_project_faculty(
        spark, write_source(tmp_path / "none", projects=projects[2:])
    )
    assert set(
        collect_sorted_rows(untrained_df, "predicted_faculty", "confidence")
    ) == {(None, None)}


def test_linear_trend_is_forecast_exactly_and_clipped_at_zero(spark):
    days_df = spark.range(400).selectExpr("int(id) AS period")
    load_df = days_df.selectExpr(
        "period", "stack(2, 'up', 2 * period, 'down', 400 - period) AS (faculty, vcpus)"
    )
    forecast_df = with_prediction_intervals(compute_rolling_forecasts(load_df, 2), 0.9)
    expected = [
        ("down", 0.0, 0.0),
        ("down", 0.0, 0.0),
        ("up", 800.0, 800.0),
        ("up", 802.0, 802.0),
    ]
    assert (
        collect_sorted_rows(forecast_df, "faculty", "low_vcpus", "high_vcpus")
        == expected
    )


def test_held_out_quarter_forecast_meets_error_and_interval_coverage_bounds(spark):
    source = get_sample_source("sf0.01")
    forecast = collect_sorted_rows(
        cloud_demand_forecast(spark, source, settings=DEFAULTS.on(date(2018, 4, 1)))
    )
    load_rows = connect_duckdb(source).sql(load_definition("faculty_load")).fetchall()
    actual = {
        (day, faculty): vcpus
        for day, faculty, _, vcpus in load_rows
        if day >= date(2018, 4, 1)
    }
    assert {row[:2] for row in forecast} == actual.keys()
    assert (
        np.mean(
            [
                low <= actual[day, faculty] <= high
                for day, faculty, _, low, high in forecast
            ]
        )
        >= 0.75
    )
    assert sum(abs(row[2] - actual[row[:2]]) for row in forecast) <= 0.2 * sum(
        actual.values()
    )


@pytest.mark.parametrize(("sample", "at_most"), [("sf0.1", 0.95), ("sf0.01", 1.03)])
def test_forecast_beats_naive_baseline_on_large_sample_and_matches_it_on_noisy_sample(
    spark, store, sample, at_most
):
    cloud_demand_forecast(spark, get_sample_source(sample), store=store.root)
    backtest_df = store.read("cloud_demand_backtest")
    assert (
        collect_sorted_rows(backtest_df, "sum(mean_error) / sum(no_change_mean_error)")[
            0
        ][0]
        <= at_most
    )
