"""Batched top-k search over the posting lists held by one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from campusmeter.llm.arrays import run_start_mask, positions_in_runs
from campusmeter.llm.leaders import Matches
from campusmeter.llm.texts import Texts, factorize

# Number of inner products, or element-wise products, held in memory per chunk.
_CHUNK_SIZE = 1 << 19


class PostingLists:
    """Posting lists of double-precision vectors, where vector ``members[i]`` belongs to list ``lists[i]``.

    Ties go to the lowest vector index, so only the first ``k`` copies of a vector in a list can reach
    the top k. Further duplicates are dropped.
    """

    def __init__(
        self, vectors: np.ndarray, members: np.ndarray, lists: np.ndarray, k: int
    ):
        self._vectors, self._k = vectors, k
        vector_codes, _ = factorize(
            Texts(vectors.tobytes(), np.arange(len(vectors) + 1) * vectors[0].nbytes)
        )
        keys = lists.astype(np.int64) << 32 | vector_codes[members]
        order = np.lexsort((members, keys))
        order = order[positions_in_runs(keys[order]) < k]
        self._members = members[order]
        self._lists = lists[order]
        self._rounding = (
            4
            * vectors.shape[1]
            * np.finfo(np.float64).eps
            * np.linalg.norm(vectors, axis=1).max()
        )

    def nearest(
        self, queries: np.ndarray, query_ids: np.ndarray, lists: np.ndarray
    ) -> Matches:
        """Return each query's top ``k`` inner products, where query ``query_ids[i]`` probes list ``lists[i]``.

        Rounding in a matrix multiplication varies by position, so it is only used to select candidates,
        within an error margin. Candidates are then rescored by summing in component order.
        """
        thresholds = np.full(len(queries), -np.inf)
        margins = self._rounding * np.linalg.norm(queries, axis=1)
        buffer, n_added = [], 0

        def reduce_to_top_k() -> Matches:
            candidates = Matches.joined(buffer)
            candidates = candidates.take(
                np.unique(
                    candidates.query << 32 | candidates.member, return_index=True
                )[1]
            )
            kth_best = candidates.leaders(self._k).last_places(self._k)
            thresholds[kth_best.query] = kth_best.score - margins[kth_best.query]
            return self._summed_in_order(
                queries,
                candidates.take(candidates.score >= thresholds[candidates.query]),
            ).leaders(self._k)

        for rows, members in self._blocks(query_ids, lists):
            scores = queries[rows] @ self._vectors[members].T
            row, column = np.divmod(
                np.flatnonzero(scores >= thresholds[rows, None]), len(members)
            )
            buffer.append(Matches(rows[row], members[column], scores[row, column]))
            n_added += len(row)
            if n_added > 3 * self._k * len(queries):
                buffer, n_added = [reduce_to_top_k()], 0
        return reduce_to_top_k()

    def _blocks(
        self, query_ids: np.ndarray, lists: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the queries that probe each list, paired with each chunk of that list's members."""
        order = np.argsort(lists, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(lists[order]))
        starts, ends = (
            np.searchsorted(self._lists, lists[order[run_starts]], side)
            for side in ("left", "right")
        )
        for rows, start, end in zip(
            np.split(query_ids[order], run_starts[1:]), starts, ends
        ):
            step = max(_CHUNK_SIZE // len(rows), 1)
            yield from (
                (rows, self._members[offset : min(offset + step, end)])
                for offset in range(start, end, step)
            )

    def _summed_in_order(self, queries: np.ndarray, candidates: Matches) -> Matches:
        scores = np.zeros(len(candidates.query))
        step = max(_CHUNK_SIZE // queries.shape[1], 1)
        for offset in range(0, len(scores), step):
            chunk = slice(offset, offset + step)
            scores[chunk] = np.cumsum(
                queries[candidates.query[chunk]]
                * self._vectors[candidates.member[chunk]],
                axis=1,
            )[:, -1]
        return candidates._replace(score=scores)
