"""In-memory part of a vector index: balanced centroids on the unit sphere and a neighbour graph to search them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from campusmeter.llm.arrays import lengths_to_offsets, positions_in_runs

_SPLIT_ROUNDS, _SETTLING_ROUNDS = 4, 2
# Number of nearest neighbours linked to each centroid.
_NEAR_LINKS = 16
# Smaller distances are rounding noise, so they are clamped to this value before computing ratios.
_MIN_DISTANCE = 2e-3
# Number of distances held in memory at a time.
_CHUNK_SIZE = 1 << 20


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Fit at most ``count`` centroids with roughly equal cluster sizes.

    The points are recursively bisected with balanced 2-means, then a few k-means iterations refine
    the cluster boundaries. Nearby centroids tend to be adjacent in the result.
    """
    centroids = unit(np.stack(list(_bisect_points(points, count))))
    for _ in range(_SETTLING_ROUNDS):
        labels = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in _chunk_points(points, len(centroids))
            ]
        )
        sizes = np.bincount(labels)
        centroids = unit(
            np.add.reduceat(
                points[np.argsort(labels)], lengths_to_offsets(sizes[sizes > 0])[:-1]
            )
        )
    return centroids


def _bisect_points(points: np.ndarray, count: int) -> Iterator[np.ndarray]:
    if count == 1:
        yield points.sum(axis=0)
        return
    split_index = len(points) * (count // 2) // count
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect_points(left, count // 2)
    yield from _bisect_points(right, count - count // 2)


def closure(
    points: np.ndarray, centroids: np.ndarray, max_replicas: int, max_ratio: float
) -> np.ndarray:
    """Assign each point to its nearest centroid, then replicate boundary points to neighbouring clusters.

    An additional centroid qualifies if it is at most ``max_ratio`` times as far away as the nearest.
    It is pruned if it is at least as close to an already selected centroid as to the point, since a
    search that reaches it would also reach the selected one. Unused slots are set to -1.
    """
    assignments = []
    for chunk in _chunk_points(points, len(centroids)):
        nearest, distances = _nearest_centroids(chunk, centroids, max_replicas)
        selected = distances <= max_ratio * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            centroid_distances = _cosine_to_distance(
                np.einsum(
                    "ijk,ik->ij",
                    centroids[nearest[:, :rank]],
                    centroids[nearest[:, rank]],
                )
            )
            selected[:, rank] &= ~(
                selected[:, :rank] & (centroid_distances <= distances[:, rank, None])
            ).any(axis=1)
        assignments.append(np.where(selected, nearest, -1))
    return np.concatenate(assignments)


class CentroidCandidates(NamedTuple):
    """Query-centroid pairs with their distances or distance ratios."""

    query: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray

    def take(self, indexer: np.ndarray) -> CentroidCandidates:
        return CentroidCandidates(*(column[indexer] for column in self))

    def plus(self, other: CentroidCandidates) -> CentroidCandidates:
        return CentroidCandidates(*map(np.append, self, other))


class CentroidGraph(NamedTuple):
    """Centroids, their adjacency lists (``links``) and their cluster sizes excluding replicas (``homes``)."""

    centroids: np.ndarray
    links: np.ndarray
    homes: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, cluster_sizes: np.ndarray) -> CentroidGraph:
        """Build a nearest-neighbour graph, with skip links at index offsets 1, 2, 4, ... to keep it connected."""
        count = len(centroids)
        neighbours = [
            _nearest_centroids(chunk, centroids, _NEAR_LINKS + 1)[0]
            for chunk in _chunk_points(centroids, count)
        ]
        skip_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        return cls(
            centroids,
            np.hstack([np.concatenate(neighbours), skip_links]),
            cluster_sizes,
        )

    def search(
        self, queries: np.ndarray, min_vectors: int, max_ratio: float
    ) -> Iterator[CentroidCandidates]:
        """Search from a few entry points, yielding centroids within ``max_ratio`` and their distance ratios.

        Ratios are relative to the *anchor*: the smallest radius whose centroids hold at least
        ``min_vectors`` vectors, excluding replicas. This is the distance to the nearest centroid unless
        its cluster is too small. The search first expands only centroids within the anchor, shrinking
        it as closer ones are found, then expands all those within ``max_ratio`` times the anchor.
        """
        offset = 0
        for chunk in _chunk_points(queries, self.links.size):
            candidates = self._walk(
                chunk, min(min_vectors, self.homes.sum()), max_ratio
            )
            yield candidates._replace(query=offset + candidates.query)
            offset += len(chunk)

    def _walk(
        self, queries: np.ndarray, min_vectors: int, max_ratio: float
    ) -> CentroidCandidates:
        count = len(self.centroids)
        visited = np.zeros(len(queries) * count, bool)
        anchors = np.full(len(queries), np.inf)

        def visit(pairs: np.ndarray) -> CentroidCandidates:
            pairs = np.sort(pairs[~visited[pairs]])
            visited[pairs] = True
            query, centroid = np.divmod(pairs[positions_in_runs(pairs) == 0], count)
            return CentroidCandidates(
                query,
                centroid,
                _cosine_to_distance(
                    np.einsum("ij,ij->i", queries[query], self.centroids[centroid])
                ),
            )

        seen = frontier = visit(
            np.arange(len(queries))[:, None] * count
            + np.arange(0, count, math.isqrt(count))
        )
        for ratio_limit in (1, max_ratio):
            while True:
                self._lower_anchors(
                    anchors,
                    seen.take(seen.distance <= anchors[seen.query]),
                    min_vectors,
                )
                to_expand = frontier.distance / anchors[frontier.query] <= ratio_limit
                if not to_expand.any():
                    break
                discovered = visit(
                    frontier.query[to_expand, None] * count
                    + self.links[frontier.centroid[to_expand]]
                )
                seen = seen.plus(discovered)
                frontier = frontier.take(~to_expand).plus(discovered)
        ratios = seen._replace(distance=seen.distance / anchors[seen.query])
        return ratios.take(ratios.distance <= max_ratio)

    def _lower_anchors(
        self, anchors: np.ndarray, candidates: CentroidCandidates, min_vectors: int
    ) -> None:
        candidates = candidates.take(
            np.lexsort((candidates.distance, candidates.query))
        )
        cum_sizes = lengths_to_offsets(self.homes[candidates.centroid])
        meets_minimum = (
            cum_sizes[1:]
            - cum_sizes[
                np.arange(len(candidates.query)) - positions_in_runs(candidates.query)
            ]
            >= min_vectors
        )
        np.minimum.at(
            anchors, candidates.query[meets_minimum], candidates.distance[meets_minimum]
        )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_DISTANCE**2))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``count`` nearest centroids, closest first."""
    cosines = points @ centroids.T
    count = min(count, len(centroids))
    nearest = np.argpartition(cosines, -count, axis=1)[:, -count:]
    nearest = np.take_along_axis(
        nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
    )
    return nearest, _cosine_to_distance(np.take_along_axis(cosines, nearest, 1))


def _chunk_points(points: np.ndarray, values_per_point: int) -> list[np.ndarray]:
    """Split points into chunks to limit memory use, given the number of intermediate values per point."""
    step = max(_CHUNK_SIZE // values_per_point, 1)
    return [points[start : start + step] for start in range(0, len(points), step)]
