"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from campusmeter.llm import jaccard_join
from campusmeter.llm.definitions import NEAR_DUPLICATES_SQL
from campusmeter.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from campusmeter.llm.queries import near_duplicates
from campusmeter.llm.rtree import CountTree
from campusmeter.llm.shingles import Similarity
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    generate_text,
    connect_sample_tables,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, get_sample_source


def reference_jaccard_groups(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(lower(text or ""))
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label: int) -> int | None:
        return min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )

    return sort_rows(
        (row[0], len(shingles), get_min_doc_id(label), labels.count(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def families() -> list[tuple[int, str]]:
    """Generate clusters of successively edited copies with a shared heading and many pairs near the threshold."""
    rng, texts = Random(3), []
    for n_words, cluster_size in [
        (1, 3),
        (4, 4),
        (9, 8),
        (30, 20),
        (70, 120),
        (400, 25),
        (60, 1),
        (200, 1),
    ]:
        cluster = [generate_text(n_words, n_words).split()]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster[:12]))
            for _ in range(rng.randint(0, 1 + n_words // 30)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = [generate_text(rng.random(), 1)]
            cluster.append(words)
        texts += [
            f"{generate_text('heading', 9) if n_words > 9 else ''}\n{' '.join(words)}"
            for words in cluster
        ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (-1, "A  b\tC"),
        (-2, "a b c"),
        (-3, "a b c d e f g h"),
        (-4, "a b c d e f g h i"),
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"), [(Similarity(), 600), (Similarity(2, 90), 1 << 18)]
)
def test_groups_match_reference_regardless_of_tile_size(
    spark, similarity, tile_shingles
):
    rows = families() + build_edge_case_documents()
    groups_df = near_duplicate_groups(
        documents(spark, rows, "first", "digest"),
        similarity,
        tile_shingles=tile_shingles,
    )
    assert collect_sorted_rows(groups_df) == reference_jaccard_groups(rows, similarity)


def build_templated_documents(
    count: int, get_suffix_length=lambda doc_id: 24
) -> list[tuple[int, str]]:
    """Append a unique suffix to a shared template. With 24-word suffixes, pairwise similarity is 0.76."""
    template = generate_text("template", 160)
    return [
        (doc_id, f"{template} {generate_text(doc_id, get_suffix_length(doc_id))}")
        for doc_id in range(count)
    ]


def test_templated_documents_above_and_below_threshold_match_reference(spark):
    rows = build_templated_documents(
        150, lambda doc_id: 17 if doc_id < 2 else 20 + doc_id % 9
    )
    rows += [
        (1000 + doc_id, f"{text} {generate_text(-doc_id, 15)}")
        for doc_id, text in rows[::10]
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), tile_shingles=2000)
    assert collect_sorted_rows(groups_df) == reference_jaccard_groups(
        rows, Similarity()
    )


def test_join_scales_linearly_on_templated_documents(spark, monkeypatch):
    original_join_cells = jaccard_join._join_cells
    join_input_counts = []
    candidate_count = spark.sparkContext.accumulator(0)

    class CountTreeSpy(CountTree):
        def search(self, *args):
            candidates = super().search(*args)
            candidate_count.add(len(candidates))
            return candidates

    def measure_join_cost(rows: list[tuple], expected_groups: int) -> tuple[int, int]:
        join_input_counts.clear()
        candidate_count.value = 0
        groups_df = near_duplicate_groups(documents(spark, rows), tile_shingles=1 << 15)
        assert groups_df.select("component_id").distinct().count() == expected_groups
        return sum(join_input_counts), candidate_count.value

    monkeypatch.setattr(jaccard_join, "CountTree", CountTreeSpy)
    monkeypatch.setattr(
        jaccard_join,
        "_join_cells",
        lambda *args: join_input_counts.append(args[0].count())
        or original_join_cells(*args),
    )
    assert (
        sum(measure_join_cost(build_templated_documents(6000), expected_groups=6000))
        < 60
    )
    # The template-only document is similar to every other document, so none can be pruned.
    small_cost, large_cost = (
        measure_join_cost(
            build_templated_documents(count, lambda doc_id: 24 * bool(doc_id)),
            expected_groups=1,
        )
        for count in (1500, 6000)
    )
    assert (
        large_cost[0] < 4.5 * small_cost[0]
        and large_cost[1] < 4.5 * small_cost[1] < 20_000
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("kept", 200)
    other_text = generate_text("other", 50)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, ""),
        (10, ""),
        (11, None),
    ]
    docs_df = documents(spark, rows, "turn")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id")
        == [(3,), (8,), (9,), (10,), (11,)]
        and deduplicated_df.columns == docs_df.columns
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_tree_search_returns_exactly_points_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (20, 24))[rng.integers(0, 20, 700)] + rng.poisson(
        0.3, (700, 24)
    )
    tree = CountTree(points)
    eligible_mask = rng.random(700) < 0.9
    for point in points[:40]:
        meets_threshold = 100 * np.minimum(points, point).sum(
            axis=1
        ) >= 80 * np.maximum(points, point).sum(axis=1)
        assert (
            sorted(tree.search(point, 80, eligible_mask))
            == np.flatnonzero(meets_threshold & eligible_mask).tolist()
        )
    singleton_counts = rng.integers(0, 4, 700)
    meets_threshold = 100 * np.minimum(points, point).sum(axis=1) >= 70 * (
        np.maximum(points, point).sum(axis=1) + singleton_counts + 2
    )
    assert (
        sorted(CountTree(points, singleton_counts).search(point, 70, eligible_mask, 2))
        == np.flatnonzero(meets_threshold & eligible_mask).tolist()
    )


def test_sample_results_match_reference_sql(spark):
    expected = connect_sample_tables("sf0.01").sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(
        near_duplicates(spark, get_sample_source("sf0.01")).toArrow(), expected
    )
