"""Two suffix array construction algorithms for the bounded chunk of text held by a single task."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from campusmeter.llm.arrays import run_start_mask


def sort_by_doubling(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each entry and its predecessor.

    The last symbol must be unique. Each pass doubles the sorted prefix length and only re-sorts
    the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size, np.int32)
    tied = np.arange(size, dtype=np.int32)
    keys = symbols
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied_with_prev = tied[~is_run_start]
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = (
            rank[suffixes].astype(np.int64) * size + rank[suffixes + (1 << len(levels))]
        )
        levels.append((tied_with_prev, rank.copy()))

    # Equal ranks at level k mean 2^k equal symbols, so each LCP length is computed one bit at a time.
    lcp = np.zeros(size, np.int64)
    for level, (tied_with_prev, rank) in reversed(list(enumerate(levels))):
        prefix_lengths = lcp[tied_with_prev]
        same_rank = (
            rank[order[tied_with_prev] + prefix_lengths]
            == rank[order[tied_with_prev - 1] + prefix_lengths]
        )
        lcp[tied_with_prev[same_rank]] += 1 << level
    return order, lcp


def sort_by_lyndon_groups(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by grouping instead of recursion (Baier, "Linear-time suffix sorting", 2016).

    The first phase groups suffixes by their longest Lyndon prefix. The second sorts within each
    group: a suffix is placed once the suffix that follows its Lyndon prefix has been placed.
    """
    group_ids, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64) + 1, 0))
    size = len(group_ids)
    order = [size - 1] * size
    next_free = list(range(size))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while suffix >= 0 and (group_id := group_ids[suffix]) >= 0:
            order[next_free[group_id]] = suffix
            next_free[group_id] += 1
            group_ids[suffix] = -1
            suffix = prev_smaller[suffix]
    return np.array(order[1:], np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first rank) and its nearest earlier suffix in a lower group.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. Each
    group's prefix is appended to those of its previous-smaller suffixes, which then rank above the rest
    of their own groups. The last symbol is the unique minimum, so index -1 also acts as a search sentinel.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(symbols[order]))
    counts = np.diff(group_starts, append=size)
    initial_groups = np.empty(size, np.int64)
    initial_groups[order] = np.repeat(group_starts, counts)

    group_ids = initial_groups.tolist()
    prev_smaller = [-1] * size
    group_sizes = [0] * size
    order_list = order.tolist()
    members: list = [()] * size
    for start, count in zip(group_starts.tolist(), counts.tolist()):
        group_sizes[start], members[start] = count, order_list[start : start + count]

    def split_group(
        old_group: int, moved_suffixes: tuple[int, ...] | list[int]
    ) -> None:
        group_sizes[old_group] -= len(moved_suffixes)
        new_group = old_group + group_sizes[old_group]
        group_sizes[new_group], members[new_group] = len(moved_suffixes), moved_suffixes
        for moved_suffix in moved_suffixes:
            group_ids[moved_suffix] = new_group

    for current_group in range(size - 1, 0, -1):
        parents = []
        for suffix in members.pop():
            if group_ids[suffix] == current_group:
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                if parent >= 0:
                    parents.append(parent)
        if len(parents) == 1:
            split_group(group_ids[parents[0]], (parents[0],))
        elif parents:
            # A parent whose prefix is extended more times ranks higher, so it must be split off first.
            buckets = defaultdict(list)
            for parent, num_extensions in Counter(parents).items():
                buckets[num_extensions, group_ids[parent]].append(parent)
            for num_extensions, old_group in sorted(buckets, reverse=True):
                split_group(old_group, buckets[num_extensions, old_group])
    return group_ids, prev_smaller
