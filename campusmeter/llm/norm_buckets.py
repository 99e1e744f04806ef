"""Top-k inner product search on sparse integer vectors, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by norm and scanned in descending norm order. Each query has a *threshold*, the
minimum product that can still enter its top k, which rises as matches are found. Floating-point bounds
are used only for pruning and are rounded up; the products themselves are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from campusmeter.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    chunk_slices,
    concat_ranges,
    row_sums,
)
from campusmeter.llm.leaders import Matches

# A bucket ends where norms fall below this fraction of its largest norm, subject to these (min, max) sizes.
_BUCKET_SHARE, _BUCKET_SIZES = 0.9, (32, 1024)
_ROUND_UP_FACTOR = 1 + 1e-9
# Number of coordinates multiplied per chunk.
_CHUNK_SIZE = 1 << 19


class SparseVectors(NamedTuple):
    """Non-negative vectors in CSR layout: vector ``i`` is ``offsets[i]:offsets[i + 1]`` of ``axes`` and ``values``."""

    axes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def squared_norms(self) -> np.ndarray:
        return row_sums(
            np.square(self.values, dtype=np.float64), self.offsets, np.float64
        )

    def take(self, rows: np.ndarray) -> SparseVectors:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            self.axes[entries], self.values[entries], lengths_to_offsets(sizes)
        )

    def only(self, mask: np.ndarray) -> SparseVectors:
        """Return the vectors with only the coordinates selected by ``mask``."""
        return SparseVectors(
            self.axes[mask], self.values[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def heaviest_first(self) -> SparseVectors:
        order = np.lexsort((-self.values, row_indices(self.offsets)))
        return SparseVectors(self.axes[order], self.values[order], self.offsets)


def top_products(
    queries: SparseVectors, vectors: SparseVectors, k: int, thresholds: np.ndarray
) -> Matches:
    """Return each query's top ``k`` products at or above its threshold, breaking ties by lowest vector index.

    ``thresholds`` must be positive. They are raised in place so that a search over further vectors can
    reuse them. The bounds are tightest if the queries are sorted with ``heaviest_first``.
    """
    norms = np.sqrt(vectors.squared_norms())
    query_norms = np.sqrt(queries.squared_norms())
    top_k = Matches.joined([])
    for members in _buckets(norms):
        # Cauchy-Schwarz bound. A query pruned for this bucket is also pruned for all later ones.
        active = np.flatnonzero(
            query_norms * norms[members].max() * _ROUND_UP_FACTOR >= thresholds
        )
        if not len(active):
            break
        match_batches = Bucket(vectors.take(members)).search(
            queries.take(active), thresholds[active]
        )
        matches = Matches.joined(batch.leaders(k) for batch in match_batches)
        top_k = Matches.joined(
            [
                top_k,
                Matches(active[matches.query], members[matches.member], matches.score),
            ]
        ).leaders(k)
        kth_best = top_k.last_places(k)
        thresholds[kth_best.query] = kth_best.score
    return top_k


def _buckets(norms: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        size = np.clip(
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_SHARE, "right"
            )
            - start,
            *_BUCKET_SIZES,
        )
        yield np.sort(order[start : start + size])
        start += size


class Bucket:
    """An inverted index over one bucket of vectors, keyed by axis."""

    def __init__(self, vectors: SparseVectors):
        self._size = len(vectors.offsets) - 1
        self._squared_norms = vectors.squared_norms() * _ROUND_UP_FACTOR
        keys = vectors.axes.astype(np.int64) * self._size + row_indices(vectors.offsets)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = vectors.values[order]
        starts = np.flatnonzero(run_start_mask(self._keys // self._size))
        self._axes = self._keys[starts] // self._size
        self._offsets = np.append(starts, len(keys))
        self._peaks = np.maximum.reduceat(self._values, starts)

    def search(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> Iterator[Matches]:
        """Yield all matches whose inner product meets the query's threshold."""
        queries = queries.only(
            self._axes[_search_sorted(self._axes, queries.axes)] == queries.axes
        )
        for query, member in self._candidates(queries, thresholds):
            for chunk in chunk_slices(np.diff(queries.offsets)[query], _CHUNK_SIZE):
                scored = Matches(
                    query[chunk],
                    member[chunk],
                    self.products(queries.take(query[chunk]), member[chunk]),
                )
                yield scored.take(scored.score >= thresholds[scored.query])

    def products(self, queries: SparseVectors, members: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with the corresponding bucket member."""
        lookup_keys = queries.axes * self._size + np.repeat(
            members, np.diff(queries.offsets)
        )
        positions = _search_sorted(self._keys, lookup_keys)
        return row_sums(
            queries.values
            * self._values[positions]
            * (self._keys[positions] == lookup_keys),
            queries.offsets,
        )

    def _candidates(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, member) pairs that survive coordinate-based pruning.

        A query's *focus* is the shortest prefix of its coordinates such that the remaining suffix cannot
        reach the threshold, even at the bucket's per-axis maxima. Only members with a value on a focus
        axis are therefore considered. The suffix's contribution to the product is bounded both by those
        maxima and by the product of the two vectors' norms outside the focus.
        """
        list_ids = np.searchsorted(self._axes, queries.axes)
        query_ids = row_indices(queries.offsets)
        max_scores = queries.values * self._peaks[list_ids]
        prefix_sums = lengths_to_offsets(max_scores)
        in_focus = (
            prefix_sums[queries.offsets[query_ids + 1]] - prefix_sums[:-1]
            >= thresholds[query_ids]
        )
        suffix_max_scores = row_sums(max_scores * ~in_focus, queries.offsets)
        suffix_squared_norms = queries.only(~in_focus).squared_norms()

        sizes = np.diff(self._offsets)[list_ids] * in_focus
        for chunk in chunk_slices(row_sums(sizes, queries.offsets), _CHUNK_SIZE):
            coords = slice(queries.offsets[chunk.start], queries.offsets[chunk.stop])
            entries = concat_ranges(self._offsets[list_ids[coords]], sizes[coords])
            pair_keys = (
                np.repeat(query_ids[coords], sizes[coords]) * self._size
                + self._keys[entries] % self._size
            )
            unique_pairs, pair_ids = np.unique(pair_keys, return_inverse=True)
            query, member = np.divmod(unique_pairs, self._size)
            values = self._values[entries].astype(np.float64)
            focus_scores = np.bincount(
                pair_ids, values * np.repeat(queries.values[coords], sizes[coords])
            )
            suffix_norm_bounds = np.sqrt(
                suffix_squared_norms[query]
                * (self._squared_norms[member] - np.bincount(pair_ids, values**2))
            )
            is_candidate = (
                focus_scores + np.minimum(suffix_norm_bounds, suffix_max_scores[query])
            ) * _ROUND_UP_FACTOR >= thresholds[query]
            yield query[is_candidate], member[is_candidate]


def _search_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in a sorted array, or an arbitrary valid index if it is absent."""
    return np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
