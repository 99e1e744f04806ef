"""Tests for connected components and label propagation, using a brute-force adjacency list as the reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from campusmeter.operators.graph import (
    NeighbourLabelCounter,
    find_connected_groups,
    propagate_labels,
)
from campusmeter.settings import NAMED_FACULTIES
from tests.support import connect_duckdb, create_dataframe, collect_sorted_rows


def build_adjacency(edges: set[tuple]) -> dict[str, set[str]]:
    nodes_by_via = defaultdict(set)
    neighbours = defaultdict(set)
    for node, via in edges:
        nodes_by_via[via].add(node)
    for node, via in edges:
        neighbours[node] |= nodes_by_via[via]
    return neighbours


def reference_label_propagation(
    edges: set[tuple], seeds: dict[str, str], iterations: int
) -> dict[str, tuple[str, int]]:
    labels = {node: (label, 0) for node, label in seeds.items()}
    for iteration in range(1, iterations + 1):
        previous_labels = dict(labels)
        for node, neighbours in build_adjacency(edges).items():
            votes = Counter(
                previous_labels[neighbour][0]
                for neighbour in neighbours
                if neighbour in previous_labels
            )
            if votes and node not in previous_labels:
                labels[node] = (max(sorted(votes), key=votes.get), iteration)
    return labels


def test_finds_connected_components_for_chain_hub_and_isolated_nodes(spark):
    chain_edges = [
        (f"chain{step + offset:02}", step) for step in range(40) for offset in (0, 1)
    ]
    hub_edges = [(f"hub{index:03}", 100) for index in range(200)]
    edges_df = create_dataframe(
        spark,
        "node string, via long",
        [*chain_edges, *hub_edges, ("loner", 200), ("loner", 201), ("Loner", 202)],
    )
    components_df = find_connected_groups(edges_df)
    expected_sizes = {
        ("chain00", 41, 40): 41,
        ("hub000", 200, 1): 200,
        ("loner", 1, 2): 1,
        ("Loner", 1, 1): 1,
    }
    assert (
        Counter(collect_sorted_rows(components_df, "group_id", "nodes", "vias"))
        == expected_sizes
    )


def test_each_neighbour_is_counted_once_across_high_and_low_degree_vias(spark):
    rng = Random(4)
    nodes = [f"n{index:03}" for index in range(150)]
    hub_edges = {
        (node, via)
        for via, degree in enumerate([50, 40, 40, 12, 9])
        for node in rng.sample(nodes[:70], degree)
    }
    low_degree_edges = {
        (node, via)
        for via in range(10, 130)
        for node in rng.sample(nodes[via - 10 : via], 1 + via % 5)
    }
    seeds = {node: rng.choice("ABab") for node in rng.sample(nodes[:90], 40)}
    labels_df = propagate_labels(
        create_dataframe(spark, "node string, via long", hub_edges | low_degree_edges),
        create_dataframe(spark, "node string, label string", seeds.items()),
        waves=2,
    )
    assert {
        node: (label, iteration)
        for node, label, iteration in collect_sorted_rows(labels_df)
    } == reference_label_propagation(hub_edges | low_degree_edges, seeds, 2)


def count_joined_rows(edges_df) -> int:
    """Count the rows produced by one iteration's joins when every second node is labelled."""
    labelled_df = (
        edges_df.select("node")
        .distinct()
        .filter("node % 2 = 0")
        .selectExpr("node", "'A' AS label")
    )
    label_counter = NeighbourLabelCounter(edges_df)
    return (
        label_counter.meetings(labelled_df, labelled_df).count()
        + label_counter.corrections(labelled_df).count()
    )


def test_disjoint_high_degree_vias_produce_one_joined_row_each(spark):
    assert (
        count_joined_rows(
            spark.range(1_100 * 400).selectExpr("id AS node", "id div 400 AS via")
        )
        == 1_100
    )


@pytest.mark.parametrize("nodes", [2_000, 8_000])
def test_join_size_is_bounded_by_subset_count_with_five_high_degree_vias_per_node(
    spark, nodes
):
    rng = Random(nodes)
    edges = [
        (node, via) for node in range(nodes) for via in (-1, *rng.sample(range(100), 4))
    ]
    assert (
        count_joined_rows(create_dataframe(spark, "node long, via long", edges))
        <= 31 * nodes
    )


@pytest.mark.parametrize("source", ["awkward", "sample"])
@pytest.mark.parametrize("job", ["faculty_propagation"])
def test_faculty_labels_propagate_only_through_known_projects(runs, job, source):
    run = runs(job, source)
    connection = connect_duckdb(run.source)
    faculty_by_project = dict(
        connection.sql("SELECT id, assigned_faculty FROM projects").fetchall()
    )
    launches = connection.sql(
        "SELECT project_id, created_by FROM instances WHERE created_by IS NOT NULL"
    ).fetchall()
    seeds = {
        project_id: faculty
        for project_id, faculty in faculty_by_project.items()
        if faculty in NAMED_FACULTIES
    }
    propagated_labels = reference_label_propagation(
        {edge for edge in launches if edge[0] in faculty_by_project}, seeds, 5
    )
    expected = {
        project_id: propagated_labels.get(project_id, ("Unknown", None))
        for project_id in faculty_by_project
    }
    assert {
        row["project_id"]: (row["faculty"], row["labelled_in"]) for row in run.rows
    } == expected
