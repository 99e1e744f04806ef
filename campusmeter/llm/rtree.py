"""An R-tree of count vectors for pruning sets that cannot meet a Jaccard similarity threshold."""

from __future__ import annotations

import numpy as np

_FAN_OUT = 16


class CountTree:
    """An R-tree that indexes sets as points, where each coordinate counts the tokens in one hash bucket.

    The intersection size of two sets is at most the sum of their coordinate minima, and the union size
    is at least the sum of the maxima. Using a node's bounding box in place of a point gives bounds for
    every set in its subtree (Zhang, Wu, Wang and Xing, "A transformation-based framework for KNN set
    similarity search", 2020). The tree is packed: the children of node ``i`` start at ``i * _FAN_OUT``.

    Singletons (tokens that occur in only one set) only add to the union, so they are counted separately.
    """

    def __init__(self, points: np.ndarray, singleton_counts: np.ndarray | int = 0):
        self._order = _packing_order(points, np.arange(len(points)))
        mins = maxs = points[self._order]
        min_singletons = np.broadcast_to(singleton_counts, len(points))[self._order]
        self._levels = [(mins, maxs, min_singletons)]
        while len(mins) > _FAN_OUT:
            child_starts = np.arange(0, len(mins), _FAN_OUT)
            mins = np.minimum.reduceat(mins, child_starts)
            maxs = np.maximum.reduceat(maxs, child_starts)
            min_singletons = np.minimum.reduceat(min_singletons, child_starts)
            self._levels.append((mins, maxs, min_singletons))

    def search(
        self,
        point: np.ndarray,
        threshold_percent: int,
        candidate_mask: np.ndarray,
        singleton_count: int = 0,
    ) -> np.ndarray:
        """Return the indices of candidates whose Jaccard upper bound meets the threshold, highest bound first."""
        nodes = np.zeros(1, np.int64)
        for height, (mins, maxs, min_singletons) in reversed(
            list(enumerate(self._levels))
        ):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(mins)]
            if height == 0:
                nodes = nodes[candidate_mask[self._order[nodes]]]
            overlap = np.minimum(maxs[nodes], point).sum(axis=1, dtype=np.int64)
            union = (
                np.maximum(mins[nodes], point).sum(axis=1, dtype=np.int64)
                + min_singletons[nodes]
                + singleton_count
            )
            meets_threshold = 100 * overlap >= threshold_percent * union
            nodes = nodes[meets_threshold]
            bounds = overlap[meets_threshold] / union[meets_threshold]
        return self._order[nodes[np.argsort(-bounds, kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for bulk loading by recursively splitting on the highest-variance axis at node boundaries."""
    if len(indices) <= _FAN_OUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(points, indices[:split]),
            _packing_order(points, indices[split:]),
        ]
    )
