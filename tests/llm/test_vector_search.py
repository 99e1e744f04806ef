"""Tests for nearest neighbour search, verified against brute force on clustered, unclustered and edge-case vectors."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from campusmeter.llm import vector_search
from campusmeter.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    closure,
    unit,
)
from campusmeter.llm.queries import embedding_neighbours
from campusmeter.llm.vector_search import (
    EXHAUSTIVE,
    IndexConfig,
    ProbeConfig,
    build_index,
    nearest_neighbours,
    tune_probing,
)
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows, get_sample_source

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def to_vector_rows(vectors: np.ndarray) -> list[tuple]:
    return list(enumerate(vectors.astype(np.float32).tolist()))


def generate_clustered_vectors(
    count: int, width: int = 16, n_clusters: int = 40
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(n_clusters, width))
    return unit(
        centres[rng.integers(n_clusters, size=count)]
        + 0.3 * rng.normal(size=(count, width))
    )


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    )


def reference_knn_search(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    rows = sorted(
        (row for row in rows if is_valid_vector(row[1])),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    width = max(len(vector) for _, vector in rows)
    matrix = np.array([[*vector, *[0] * (width - len(vector))] for _, vector in rows])
    results = []
    for query_id, vector in {
        (query_id, tuple(vector))
        for query_id, vector in queries
        if is_valid_vector(vector)
    }:
        scores = np.cumsum(matrix[:, : len(vector)] * vector, axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")
        top_k = order[order != rows.index((query_id, list(vector)))][:k]
        results += [
            (query_id, rank, rows[row_index][0], scores[row_index])
            for rank, row_index in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    pairs = [
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_exhaustive_search_is_exact_on_edge_case_rows(spark):
    rows = to_vector_rows(np.random.default_rng(0).integers(-2, 3, (300, 5)))
    rows += [
        (400, None),
        (401, []),
        (402, [0.0] * 5),
        (403, [1.0, None]),
        (404, [math.nan, 1.0]),
        (405, [math.inf]),
    ]
    rows += [
        (406, [2.0]),
        (407, [1.0] * 40),
        (None, [2.0, 2.0, 1.0]),
        (5, [1.0, 2.0, 3.0]),
        rows[7],
        rows[7],
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, VECTORS_SCHEMA, rows).repartition(3),
        "vector",
        "lists",
        "row",
        "key",
        "cell",
    )
    index = build_index(vectors_df, IndexConfig(list_size=16, cell_numbers=2000))
    assert collect_sorted_rows(
        nearest_neighbours(index, vectors_df, 7, EXHAUSTIVE)
    ) == reference_knn_search(rows, rows, 7)


@pytest.mark.parametrize("shape", ["clustered", "shapeless", "uneven norms"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = (
        unit(rng.normal(size=(6000, 48)))
        if shape == "shapeless"
        else generate_clustered_vectors(6000)
    )
    rows = to_vector_rows(
        vectors * rng.lognormal(0, 0.7, (6000, 1))
        if shape == "uneven norms"
        else vectors
    )
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df, IndexConfig(list_size=40))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    probe_config = tune_probing(index, queries_df, sample_size=150)
    assert index.vectors.count() == len(rows) and probe_config.recall >= 0.96
    assert (
        compute_recall(
            collect_sorted_rows(
                nearest_neighbours(index, queries_df, 20, probe_config)
            ),
            reference_knn_search(rows, rows[::10], 20),
        )
        > 0.92
    )


def test_minimal_probing_returns_k_neighbours_per_query(spark):
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, to_vector_rows(generate_clustered_vectors(400))
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, IndexConfig(list_size=8)),
        vectors_df,
        30,
        ProbeConfig(1, 1),
    )
    assert set(
        Counter(
            query_id for (query_id,) in collect_sorted_rows(neighbours_df, "query_id")
        ).items()
    ) == {(n, 30) for n in range(400)}


def test_duplicate_vectors_are_distributed_across_cells_and_ranked_by_id(
    spark, monkeypatch
):
    vectors = generate_clustered_vectors(3000)
    cell_assignments = []
    vectors[::3] = vectors[0]
    rows = to_vector_rows(vectors)
    original_map_cells = vector_search.map_cells
    monkeypatch.setattr(
        vector_search,
        "map_cells",
        lambda *args: cell_assignments.append(args[0]) or original_map_cells(*args),
    )
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, rows)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, IndexConfig(cell_numbers=16 * 100)),
        vectors_df.filter("vec_id % 30 = 0"),
    )
    assert collect_sorted_rows(neighbours_df) == reference_knn_search(
        rows, rows[::30], 20
    )
    assert (
        max(
            collect_sorted_rows(
                cell_assignments[0].filter("NOT visitor").groupBy("cell").count(),
                "count",
            )
        )[0]
        < 150
    )


def test_handles_fewer_than_k_candidates_and_string_ids(spark):
    vectors_df = create_dataframe(
        spark,
        "name string, v array<double>",
        [("b", [1, 0]), ("a", [2, 1]), ("c", [-1, 0])],
    )
    index = build_index(vectors_df, vec_id="name", embedding="v")
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter("name = 'b'"), query_id="name", embedding="v"
    )
    assert collect_sorted_rows(neighbours_df) == [
        ("b", 1, "a", 2.0),
        ("b", 2, "c", -1.0),
    ]
    unindexed_query_df = create_dataframe(spark, VECTORS_SCHEMA, [(1, [1, 0, 9])])
    assert collect_sorted_rows(nearest_neighbours(index, unindexed_query_df, 2)) == [
        (1, 1, "a", 2.0),
        (1, 2, "b", 1.0),
    ]


def test_empty_inputs_return_no_neighbours(spark):
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, [(0, [1.0, 2.0])])
    assert (
        nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df).collect() == []
    )
    index = build_index(vectors_df)
    assert (
        nearest_neighbours(index, vectors_df.limit(0)).collect()
        == nearest_neighbours(index, vectors_df).collect()
        == []
    )


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    rng = np.random.default_rng(2)
    points = unit(
        np.vstack(
            [
                generate_clustered_vectors(3000),
                [1] * 16 + 0.2 * rng.normal(size=(1500, 16)),
            ]
        )
    ).astype(np.float32)
    centroids = fit_balanced_centroids(points, 45)
    assignments = closure(points, centroids, 4, 1.05)
    assert (assignments[:, 0] == (points @ centroids.T).argmax(axis=1)).all()
    assert np.bincount(assignments[:, 0]).max() < 250
    boundary_cases = unit(np.array([[1, 1, 0], [1, 0.1, 0]], np.float32))
    assert np.sort(
        closure(boundary_cases, np.eye(3, dtype=np.float32), 3, 1.05)
    ).tolist() == [[-1, 0, 1], [-1, -1, 0]]


def test_graph_search_selects_centroids_within_distance_ratio():
    centroids, queries = np.split(
        generate_clustered_vectors(2300).astype(np.float32), [2000]
    )
    graph = CentroidGraph.of(centroids, np.full(2000, 50))
    actual = {
        pair
        for matches in graph.search(queries, 20, 1.3)
        for pair in zip(matches.query, matches.centroid)
    }
    distances = np.linalg.norm(queries[:, None] - centroids, axis=2)
    expected = set(
        zip(*np.nonzero(distances <= 1.3 * distances.min(axis=1, keepdims=True)))
    )
    assert (
        len(actual & expected) > 0.98 * len(expected)
        and len(actual) < 0.01 * distances.size
    )


def test_sample_meets_recall_target(spark):
    table = pq.read_table(f"{get_sample_source('sf0.1')}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = reference_knn_search(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        compute_recall(
            collect_sorted_rows(
                embedding_neighbours(spark, get_sample_source("sf0.1"))
            ),
            expected,
        )
        >= 0.95
    )
