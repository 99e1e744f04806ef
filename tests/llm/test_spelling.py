"""Tests for spelling variants, verified against a brute-force single-edit search. The misspellings are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest

from campusmeter.llm import spelling
from campusmeter.llm.kdtree import KdTree
from campusmeter.llm.spelling import count_words, group_spellings, near_words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    load_sample_documents,
)
from tests.support import create_dataframe, collect_sorted_rows

WORDS_SCHEMA = "word string, n long"


def find_neighbours(words) -> dict[str, set[str]]:
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        edits = (
            word[:i] + replacement + word[i + 1 :]
            for i in range(len(word))
            for replacement in ("", *alphabet)
        )
        for other in (neighbours.keys() & edits) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    return neighbours


def reference_spelling_groups(
    rows: list[tuple], min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> list[tuple]:
    counts = Counter(
        word for _, text in rows for word in re.findall("[a-zÀ-ÿ]+", lower(text or ""))
    )
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours, parents = find_neighbours(counts), {}
    for word, others in neighbours.items():
        most_frequent = min(
            others, key=lambda other: (-counts[other], other), default=None
        )
        parents[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= dominance * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return sort_rows(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )


def assert_unique_neighbour_pairs(pairs_df, words) -> None:
    expected = sorted(
        (word, other)
        for word, others in find_neighbours(words).items()
        for other in others
        if word < other
    )
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in collect_sorted_rows(pairs_df, "word", "other")
        )
        == expected
        and expected
    )


def test_groups_match_reference_on_edge_case_documents(spark):
    rows = [*load_sample_documents(), *build_edge_case_documents()]
    groups_df = group_spellings(
        documents(spark, rows, "form", "n"), min_length=4, min_count=2, dominance=2
    )
    assert collect_sorted_rows(groups_df) == reference_spelling_groups(rows, 4, 2, 2)


def test_grouping_handles_ties_dominance_threshold_and_long_chains(spark):
    counts = {
        "colour": 25,
        "coloÛr": 25,
        "colouré": 25,
        "coloar": 5,
        "colours": 6,
        "lonely": 4,
    }
    counts |= {"b" * step + "a" * (9 - step): 5 ** (step + 1) for step in range(7)}
    rows = [
        (None, f"{word.title()}-" * n) for word, n in counts.items() if word.isascii()
    ]
    rows += [(1, f"{word}Ā" * n) for word, n in counts.items() if not word.isascii()]
    actual = collect_sorted_rows(
        group_spellings(create_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert actual == reference_spelling_groups(rows)
    assert ("coloar", "colour", "colour", 5, 2, 25) in actual and (
        "colours",
        None,
        "colours",
        6,
        2,
        None,
    ) in actual
    assert ("a" * 9, "b" + "a" * 8, "b" * 6 + "aaa", 5, 1, 25) in actual


@pytest.mark.parametrize(
    ("cell_words", "sample_size"), [(1 << 15, 1 << 17), (60, 1 << 17), (100, 50)]
)
def test_pairs_are_independent_of_cell_partitioning(spark, cell_words, sample_size):
    rng = Random(3)
    # Several of these letters map to the same dimension of the character count vectors.
    words = {
        "".join(rng.choices("abcdAáб語", k=rng.randint(1, 6))) for _ in range(6000)
    }
    words_df = create_dataframe(spark, WORDS_SCHEMA, [(word, 1) for word in words])
    assert_unique_neighbour_pairs(
        near_words(words_df, cell_words=cell_words, sample_size=sample_size), words
    )


def test_anagrams_are_distributed_across_cells(spark, monkeypatch):
    words = {
        "".join(letters)
        for alphabet in ("abcdefg", "abcdefh", "abcdef")
        for letters in permutations(alphabet)
    }
    cell_assignments = []
    original_map_cells = spelling.map_cells
    monkeypatch.setattr(
        spelling,
        "map_cells",
        lambda *args: cell_assignments.append(args[0]) or original_map_cells(*args),
    )
    assert_unique_neighbour_pairs(
        near_words(
            create_dataframe(spark, WORDS_SCHEMA, [(word, 1) for word in words]),
            cell_words=1000,
        ),
        words,
    )
    assert (
        max(
            collect_sorted_rows(
                cell_assignments[0].filter("NOT visitor").groupBy("cell").count(),
                "count",
            )
        )[0]
        < 1100
    )


def test_finds_neighbours_of_very_long_words(spark):
    words = [
        "ab" * 100_000,
        "ab" * 100_000 + "c",
        "ba" * 100_000,
        "ab" * 99_999 + "ac",
        "ab" * 99_999 + "a",
    ]
    pairs_df = near_words(
        create_dataframe(
            spark, WORDS_SCHEMA, [(word, i) for i, word in enumerate(words)]
        )
    )
    actual = collect_sorted_rows(pairs_df, "least(n, other_n)", "greatest(n, other_n)")
    assert actual == [(0, 1), (0, 3), (0, 4), (1, 3), (2, 4), (3, 4)]


def test_invalid_utf8_terminates_word(spark):
    # Deliberately invalid UTF-8: a lead byte without its continuation byte.
    texts_df = create_dataframe(
        spark, "text binary", [(b"ab\xc3",), (b"\xa9cd\xc3ef\xc3\xa9",), (b"\xc3",)]
    )
    assert collect_sorted_rows(count_words(texts_df)) == [
        ("ab", 1),
        ("cd", 1),
        ("efé", 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(create_dataframe(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )


@pytest.mark.parametrize(("down", "up"), [(0, 0), (1, 0), (1, 1)])
def test_kdtree_prunes_most_leaves_without_missing_neighbours(down, up):
    points, queries = np.split(
        np.random.default_rng(4).poisson(0.7, (4300, 12)).astype(np.int8), [4000]
    )
    points[:3], queries[0] = [[127] * 12, [126] + [127] * 11, [0] * 12], 127
    tree = KdTree.of(points, 4)
    deltas = queries[:, None].astype(int) - points
    required_pairs = set(
        zip(
            *np.nonzero(
                (deltas.clip(min=0).sum(axis=2) <= down)
                & (deltas.clip(max=0).sum(axis=2) >= -up)
            )
        )
    )
    pairs_in_radius = set(zip(*np.nonzero(np.abs(deltas).sum(axis=2) <= down + up)))
    assert (
        required_pairs
        <= set(zip(*tree.points_near(points, queries, down, up)))
        <= pairs_in_radius
    )
    assert (
        tree.size[tree.leaves_near(queries, down, up)[1]].sum()
        < 0.05 * deltas[..., 0].size
    )
