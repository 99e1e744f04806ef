"""Vectorised per-query top-k selection for searches that run within a single task."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from campusmeter.llm.arrays import positions_in_runs


class Matches(NamedTuple):
    """Scored pairs of query index and collection member index, stored as parallel arrays."""

    query: np.ndarray
    member: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[Matches]) -> Matches:
        empty = cls(*np.zeros((3, 0), np.int64))
        return cls(*map(np.concatenate, zip(empty, *batches)))

    def take(self, indexer: np.ndarray | slice) -> Matches:
        return Matches(*(column[indexer] for column in self))

    def leaders(self, k: int) -> Matches:
        """Return the top ``k`` matches per query by descending score, breaking ties by lowest member index."""
        order = np.lexsort((self.member, -self.score, self.query))
        return self.take(order[positions_in_runs(self.query[order]) < k])

    def last_places(self, k: int) -> Matches:
        """Given the output of ``leaders``, return the k-th match (the cutoff) of each query that has ``k`` matches."""
        return self.take(positions_in_runs(self.query) == k - 1)
