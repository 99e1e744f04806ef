"""Map spelling variants to a much more frequent form at edit distance 1.

A substitution decrements one of a word's letter counts and increments another, and a deletion only
decrements one. Neighbouring words therefore have letter-count vectors within L1 distance 2, and are
found by range queries on one k-d tree per word length. The upper levels of each tree are fitted to a
bounded sample and partition the words into cells; the task that processes a cell builds its subtree.
A word queries only the cells of its own length, or one shorter, whose bounding boxes are in range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    chunk_slices,
    concat_ranges,
    mask_to_spans,
    mix64,
)
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    bounded_sample,
    coalesce_batches,
    map_batches,
    map_cells,
    iter_chunks,
)
from campusmeter.llm.kdtree import KdTree
from campusmeter.llm.texts import Texts, Words, byte_class, factorize
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

_ASCII_LETTER = byte_class(rb"[A-Za-z]")
# The UTF-8 lead byte of exactly the characters U+00C0 to U+00FF.
_LATIN_LEAD = 0xC3

# Dimensions of a count vector. A letter's axis is its code point modulo this; collisions only reduce distances.
_AXES = 32
_LEAF_POINTS = 4
# Batch sizes: words per tree query, and letters per comparison.
_SEARCH_WORDS, _COMPARED_LETTERS = 1024, 1 << 22
# Bytes of words that a task pre-aggregates before emitting partial counts.
_COUNT_BATCH_BYTES = 16 << 20


def group_spellings(
    docs: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    text: str = "text",
) -> DataFrame:
    """Return each ``word`` from ``count_words`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n_near`` counts the neighbours one insertion, deletion or substitution away. The most frequent
    neighbour is the form, if it is at least ``dominance`` times as frequent as the word; ties are broken
    by code-point order. The root is the end of the chain of forms, or the word itself if it has no form.

    Null and empty texts have no words, and long texts and words are not truncated. Duplicate rows are
    counted each time. Empty input gives empty output, and all other columns are ignored.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or forms could lead in a circle"
        )
    words = materialise(
        count_words(docs, min_length=min_length, text=text).filter(
            F.col("n") >= min_count
        )
    )
    symmetric_pairs = "inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))"
    top_neighbour = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias(
        "leader"
    )
    neighbours = (
        near_words(words)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbour)
    )
    is_dominant = -F.col("leader.rarity") >= dominance * F.col("n")
    with_forms = materialise(
        words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("leader.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, -F.col("leader.rarity")).alias("form_n"),
        )
    )
    with_roots = skew_join(with_forms, _resolve_roots(with_forms, dominance), "form")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(with_forms: DataFrame, dominance: int) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that has a form itself, using pointer doubling.

    Counts grow by a factor of at least ``dominance`` per hop, which bounds the length of any chain.
    """
    edges = with_forms.filter("form IS NOT NULL")
    pointers = edges.selectExpr("word AS form", "form AS root")
    pointers = materialise(
        pointers.join(edges.select("form").distinct(), "form", "left_semi")
    )
    (max_count_ratio,) = edges.selectExpr(
        "coalesce(max(form_n) DIV min(form_n), 1)"
    ).first()
    hops = 1
    while dominance ** (hops + 1) <= max_count_ratio:
        joined = skew_join(
            pointers, pointers.selectExpr("form AS root", "root AS further"), "root"
        )
        pointers = materialise(
            joined.selectExpr("form", "coalesce(further, root) AS root")
        )
        hops = 2 * hops
    return pointers


def extract_letter_runs(texts: Texts) -> Words:
    """Tokenise each text into maximal runs of A-Z, a-z and U+00C0 to U+00FF, lowercasing only A-Z."""
    data = texts.lower().data
    is_letter = texts.matches(_ASCII_LETTER).copy()
    continuation_idx = np.setdiff1d(
        np.flatnonzero(data == _LATIN_LEAD) + 1, texts.offsets, assume_unique=True
    )
    continuation_idx = continuation_idx[data[continuation_idx] >> 6 == 0b10]
    is_letter[continuation_idx - 1] = is_letter[continuation_idx] = True
    starts, ends = mask_to_spans(is_letter, texts.offsets)
    return Words(
        Texts(data[is_letter].tobytes(), lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, texts.offsets),
    )


def count_words(
    docs: DataFrame, *, min_length: int = 1, text: str = "text"
) -> DataFrame:
    """Return the count ``n`` of each ``word`` from ``extract_letter_runs`` with at least ``min_length`` letters."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = (
                extract_letter_runs(Texts.of(chunk["text"]))
                .spellings.arrow()
                .cast(pa.large_string())
            )
            yield pa.record_batch(
                {
                    "word": words.filter(
                        pc.greater_equal(pc.utf8_length(words), min_length)
                    )
                }
            )

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(extract_words(batches), _COUNT_BATCH_BYTES):
            yield dict(zip(("word", "n"), pc.value_counts(batch["word"]).flatten()))

    partial_counts = map_batches(
        AliasedTable(docs).pick(text=text),
        compute_partial_counts,
        "word string, n long",
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(
    words: DataFrame, *, cell_words: int = 1 << 15, sample_size: int = 1 << 17
) -> DataFrame:
    """Return each pair at edit distance 1 exactly once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` is a materialised table of distinct, non-empty words in any script and their ``n``. Cells hold
    about ``cell_words`` words, estimated from a sample of at most ``sample_size``; neither affects the result.
    """
    words = words.select("word", "n")
    fitted_trees = _fit_partition_trees(words.select("word"), cell_words, sample_size)
    broadcast_trees = words.sparkSession.sparkContext.broadcast(
        [
            (length, fitted.cells, *fitted.tree)
            for length, fitted in fitted_trees.items()
        ]
    )

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trees = {
            length: _PartitionTree(KdTree(*tree_fields), cells)
            for length, cells, *tree_fields in broadcast_trees.value
        }
        for batch in batches:
            lengths, counts = _letter_counts(batch["word"])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                for row_idx, cell_ids, is_query in _assign_cells(
                    trees, length, counts[rows], batch["lot"].to_numpy()[rows]
                ):
                    word_cols = {
                        name: batch[name].take(rows[row_idx]) for name in ("word", "n")
                    }
                    yield {
                        **word_cols,
                        "cell": cell_ids,
                        "visitor": np.full(len(cell_ids), is_query),
                    }

    def search_cell(
        indexed: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        index = _CellIndex(indexed["word"])

        def build_pairs(
            queries: pa.Table | pa.RecordBatch,
            query_idx: np.ndarray,
            match_idx: np.ndarray,
        ) -> Columns:
            match_cols = {
                "other": indexed["word"].take(match_idx),
                "other_n": indexed["n"].take(match_idx),
            }
            return {
                "word": queries["word"].take(query_idx),
                "n": queries["n"].take(query_idx),
                **match_cols,
            }

        for query_idx, match_idx in index.near(indexed["word"]):
            yield build_pairs(
                indexed,
                query_idx[query_idx < match_idx],
                match_idx[query_idx < match_idx],
            )
        for batch in query_batches:
            same_length = pc.equal(pc.utf8_length(batch["word"]), index.length)
            for queries in (
                batch.filter(same_length),
                batch.filter(pc.invert(same_length)),
            ):
                yield from (
                    build_pairs(queries, *matches)
                    for matches in index.near(queries["word"])
                )

    salted = words.withColumn("lot", F.xxhash64(F.lit("lot"), "word"))
    assignments = map_batches(
        salted, route_to_cells, "word string, n long, cell long, visitor boolean"
    )
    return map_cells(
        assignments, search_cell, "word string, n long, other string, other_n long"
    )


class _PartitionTree(NamedTuple):
    """Upper tree levels for one word length. Leaf ``i`` is salted across ``cells[i]`` cells (several only for anagrams)."""

    tree: KdTree
    cells: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, samples_per_cell: float) -> _PartitionTree:
        tree = KdTree.of(sample, max(math.floor(samples_per_cell), 1))
        return cls(
            tree,
            np.ceil(tree.size / samples_per_cell).astype(np.int64) * (tree.child == 0),
        )

    def homes(self, counts: np.ndarray, salts: np.ndarray) -> np.ndarray:
        row_idx, leaf_idx = self.tree.leaves_near(counts, 0, 0)
        leaf_idx = leaf_idx[np.argsort(row_idx)]
        return lengths_to_offsets(self.cells)[leaf_idx] + salts % self.cells[leaf_idx]

    def cells_near(
        self, counts: np.ndarray, max_decrease: int, max_increase: int
    ) -> tuple[np.ndarray, np.ndarray]:
        row_idx, leaf_idx = self.tree.leaves_near(counts, max_decrease, max_increase)
        return np.repeat(row_idx, self.cells[leaf_idx]), concat_ranges(
            lengths_to_offsets(self.cells)[leaf_idx], self.cells[leaf_idx]
        )


def _fit_partition_trees(
    words: DataFrame, cell_words: int, sample_size: int
) -> dict[int, _PartitionTree]:
    """Fit a partition tree for each word length in the sample. Only the sample's letter counts are collected."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths, counts = _letter_counts(batch["word"])
            yield {"length": lengths, "counts": _as_texts(counts).arrow()}

    total = words.count()
    sample = map_batches(
        bounded_sample(words, total, sample_size),
        vectorise,
        "length int, counts binary",
    ).toArrow()
    lengths = sample["length"].to_numpy()
    counts = Texts.of(sample["counts"]).data.view(np.int8).reshape(-1, _AXES)
    samples_per_cell = cell_words * len(sample) / max(total, 1)
    return {
        length: _PartitionTree.of(counts[lengths == length], samples_per_cell)
        for length in np.unique(lengths).tolist()
    }


def _assign_cells(
    trees: dict[int, _PartitionTree], length: int, counts: np.ndarray, salts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield row indices, cell ids and a query-only flag. Within one length, words query only higher-numbered cells."""
    single_cell_tree = _PartitionTree.of(counts[:1], 1)
    same_length_tree = trees.get(length, single_cell_tree)
    shorter_tree = trees.get(length - 1, single_cell_tree)
    primary_cells = same_length_tree.homes(counts, salts)
    yield np.arange(len(counts)), length << 32 | primary_cells, False
    row_idx, cell_ids = same_length_tree.cells_near(counts, 1, 1)
    yield row_idx[cell_ids > primary_cells[row_idx]], length << 32 | cell_ids[
        cell_ids > primary_cells[row_idx]
    ], True
    row_idx, cell_ids = shorter_tree.cells_near(counts, 1, 0)
    yield row_idx, (length - 1) << 32 | cell_ids, True


class _CellIndex:
    """An index of equal-length words, backed by a k-d tree of their distinct letter-count vectors.

    A single edit leaves either the first or the second half of a word unchanged. Of the anagrams at a
    point, only those that share a half with the query word are fetched and compared letter by letter.
    """

    def __init__(self, words: pa.ChunkedArray):
        self._letters = _code_points(words).reshape(len(words), -1)
        self.length = self._letters.shape[1]
        point_idx, distinct_counts = factorize(_as_texts(_letter_counts(words)[1]))
        self._points = Texts.of(distinct_counts).data.view(np.int8).reshape(-1, _AXES)
        self._tree = KdTree.of(self._points, _LEAF_POINTS)
        keys = (self._halves(self._letters) + point_idx.astype(np.uint64)).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = order % len(words)

    def near(
        self, words: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, match) indices at edit distance 1. ``words`` must all have the indexed length, or all be one longer."""
        for offset in range(0, len(words), _SEARCH_WORDS):
            queries = words[offset : offset + _SEARCH_WORDS]
            letters = _code_points(queries).reshape(len(queries), -1)
            is_substitution = letters.shape[1] == self.length
            row_idx, point_idx = self._tree.points_near(
                self._points, _letter_counts(queries)[1], 1, int(is_substitution)
            )
            keys = (
                self._halves(letters)[:, row_idx] + point_idx.astype(np.uint64)
            ).ravel()
            order = np.argsort(keys)
            starts, ends = (
                np.searchsorted(self._keys, keys[order], side)
                for side in ("left", "right")
            )
            query_rows = np.tile(row_idx, 2)[order]
            sizes = ends - starts
            matches = [np.zeros(0, np.int64)]
            for chunk in chunk_slices(sizes * self.length, _COMPARED_LETTERS):
                query_idx = np.repeat(query_rows[chunk], sizes[chunk])
                match_idx = self._holders[concat_ranges(starts[chunk], sizes[chunk])]
                matches.append(
                    (query_idx << 32 | match_idx)[
                        _one_edit_apart(letters[query_idx], self._letters[match_idx])
                    ]
                )
            query_idx, match_idx = np.divmod(
                np.unique(np.concatenate(matches)), 1 << 32
            )
            yield offset + query_idx, match_idx

    def _halves(self, letters: np.ndarray) -> np.ndarray:
        """Return prefix and suffix hashes as two rows, using the lengths of the indexed words' halves."""
        middle = self.length // 2
        factors = mix64(np.arange(1, self.length + 1, dtype=np.uint64))
        return np.stack(
            [
                letters[:, :middle] @ factors[:middle],
                letters[:, middle - self.length :] @ factors[middle:],
            ]
        )


def _one_edit_apart(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check row-wise whether the candidate is one substitution away, or one deletion away if it is shorter."""
    if words.shape == candidates.shape:
        return (words != candidates).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(words[:, :-1] == candidates, axis=1)
    return (in_common_prefix | (words[:, 1:] == candidates)).all(axis=1)


def _code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(Texts.of(words).raw.decode().encode("utf-32-le"), np.uint32)


def _letter_counts(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's length and letter-count vector. Counts are clipped to int8, which never increases distances."""
    lengths = pc.utf8_length(words).to_numpy()
    bins = (
        row_indices(lengths_to_offsets(lengths)) * _AXES + _code_points(words) % _AXES
    )
    counts = np.bincount(bins, minlength=len(words) * _AXES).clip(
        max=np.iinfo(np.int8).max
    )
    return lengths, counts.astype(np.int8).reshape(-1, _AXES)


def _as_texts(counts: np.ndarray) -> Texts:
    return Texts(counts.tobytes(), np.arange(len(counts) + 1) * _AXES)
