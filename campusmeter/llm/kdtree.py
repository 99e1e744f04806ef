"""A k-d tree over small integer vectors, built and searched breadth-first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from campusmeter.llm.arrays import lengths_to_offsets, row_indices, concat_ranges


class KdTree(NamedTuple):
    """Array-backed k-d tree rooted at node 0. Node ``i`` contains points ``order[start[i]:start[i] + size[i]]``.

    Leaves have a ``child`` of 0. Otherwise, points at or below ``cut`` on ``axis`` belong to ``child``
    and the rest to ``child + 1``. ``low`` and ``high`` are the node's bounds on that axis. The leaves'
    boxes cover the whole space, so a tree built from a sample can also place unseen points.
    """

    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by splitting at the mean of the highest-variance axis.

        Only a leaf of identical points can exceed ``leaf_size``.
        """
        order = np.arange(len(points))
        start = np.zeros(1, np.int64)
        size = np.array([len(points)])
        lows = np.zeros((1, points.shape[1]), points.dtype)
        highs = np.full_like(lows, np.iinfo(points.dtype).max)
        levels, n_nodes = [], 0
        while len(size):
            node_idx = np.arange(len(size))
            positions = concat_ranges(start, size)
            offsets = lengths_to_offsets(size)
            level_points = points[order[positions]]
            sums = np.add.reduceat(level_points, offsets[:-1], dtype=np.int64)
            sum_squares = np.add.reduceat(
                np.square(level_points, dtype=np.int16), offsets[:-1], dtype=np.int64
            )
            scaled_variance = sum_squares * size[:, None] - sums**2
            axis = scaled_variance.argmax(axis=1)
            cut = (sums[node_idx, axis] // size).astype(points.dtype)
            is_split = (size > leaf_size) & (scaled_variance[node_idx, axis] > 0)
            n_nodes += len(size)
            child = np.where(
                is_split, n_nodes + 2 * lengths_to_offsets(is_split)[:-1], 0
            )
            levels.append(
                (
                    start,
                    size,
                    child,
                    axis,
                    cut,
                    lows[node_idx, axis],
                    highs[node_idx, axis],
                )
            )

            node = row_indices(offsets)
            child_idx = 2 * node + (
                level_points[np.arange(len(level_points)), axis[node]] > cut[node]
            )
            order[positions] = order[positions[np.argsort(child_idx, kind="stable")]]
            sizes = np.bincount(child_idx, minlength=2 * len(size))
            starts = np.column_stack([start, start + sizes[::2]]).ravel()
            lows, highs = np.repeat(lows, 2, axis=0), np.repeat(highs, 2, axis=0)
            highs[2 * node_idx, axis], lows[2 * node_idx + 1, axis] = (
                cut,
                cut + is_split,
            )
            start, size, lows, highs = (
                array[np.repeat(is_split, 2)] for array in (starts, sizes, lows, highs)
            )
        return cls(order, *map(np.concatenate, zip(*levels)))

    def leaves_near(
        self, queries: np.ndarray, max_down: int, max_up: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs where the leaf's box is within range of the query.

        A box is in range if reaching it takes a total coordinate decrease of at most ``max_down`` and a
        total increase of at most ``max_up``. A child's box differs from its parent's only on the split
        axis, so only that axis is checked.
        """
        query = np.arange(len(queries))
        node = np.zeros_like(query)
        down_budget, up_budget = (
            np.full(len(query), limit, queries.dtype) for limit in (max_down, max_up)
        )
        pairs = [(query[:0], node[:0])]
        while len(query):
            child, cut = self.child[node], self.cut[node]
            is_internal = child > 0
            pairs.append((query[~is_internal], node[~is_internal]))
            delta = (
                np.clip(
                    queries[query, self.axis[node]], self.low[node], self.high[node]
                )
                - cut
            )
            down_slack = down_budget - np.maximum(delta, 0)
            up_slack = up_budget - np.maximum(1 - delta, 0)
            left = np.flatnonzero(is_internal & (down_slack >= 0))
            right = np.flatnonzero(is_internal & (up_slack >= 0))
            query, node = np.append(query[left], query[right]), np.append(
                child[left], child[right] + 1
            )
            down_budget = np.append(down_slack[left], down_budget[right])
            up_budget = np.append(up_budget[left], up_slack[right])
        return tuple(map(np.concatenate, zip(*pairs)))

    def points_near(
        self, points: np.ndarray, queries: np.ndarray, max_down: int, max_up: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, point) index pairs from ``leaves_near`` with an L1 distance of at most ``max_down + max_up``."""
        query, leaf = self.leaves_near(queries, max_down, max_up)
        query = np.repeat(query, self.size[leaf])
        point = self.order[concat_ranges(self.start[leaf], self.size[leaf])]
        abs_diffs = np.abs(queries.take(query, axis=0) - points.take(point, axis=0))
        in_range = np.einsum("ij->i", abs_diffs, dtype=np.int16) <= max_down + max_up
        return query[in_range], point[in_range]
