"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token lists."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

_PRIME = 2**61 - 1
_BASE = 1_000_003


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (pattern start, text start, length), greedily selecting the longest first.

    Matches may appear in any order in either sequence. Ties are broken by earliest start in the
    pattern, then in the text. The search length is halved on each pass, so long matches are marked
    without enumerating the many short matches they contain.
    """
    pattern_mask = bytearray(len(pattern))
    text_mask = bytearray(len(text))
    tiles = []
    for search in _search_lengths(min(len(pattern), len(text)), min_match):
        heap = [
            (-length, p, t)
            for p, t, length in _maximal_matches(
                pattern, text, pattern_mask, text_mask, search
            )
        ]
        heapq.heapify(heap)
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            overlap = bytes(
                map(max, pattern_mask[p : p + length], text_mask[t : t + length])
            )
            if any(overlap):
                for unmarked in re.finditer(b"\0{%d,}" % search, overlap):
                    heapq.heappush(
                        heap,
                        (-len(unmarked[0]), p + unmarked.start(), t + unmarked.start()),
                    )
            else:
                pattern_mask[p : p + length] = text_mask[t : t + length] = (
                    b"\1" * length
                )
                tiles.append((p, t, length))
    return tiles


def _search_lengths(max_length: int, min_match: int) -> list[int]:
    return [
        min_match << shift
        for shift in reversed(range((max_length // min_match).bit_length()))
    ]


def _maximal_matches(
    pattern: Sequence[int],
    text: Sequence[int],
    pattern_mask: bytearray,
    text_mask: bytearray,
    search: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal unmarked matches of at least ``search`` tokens, comparing tokens to rule out hash collisions."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and not pattern_mask[p]
            and not text_mask[t]
        )

    starts_by_hash = defaultdict(list)
    for p, fingerprint in _rolling_hashes(pattern, pattern_mask, search):
        starts_by_hash[fingerprint].append(p)
    if not starts_by_hash:
        return
    for t, fingerprint in _rolling_hashes(text, text_mask, search):
        for p in starts_by_hash.get(fingerprint, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= search:
                    yield p, t, length


def _rolling_hashes(
    tokens: Sequence[int], marked: bytearray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
    base_power = pow(_BASE, width, _PRIME)
    fingerprint = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if marked[position]:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - width] * base_power if run_length > width else 0
        )
        fingerprint = (fingerprint * _BASE + token - outgoing_term) % _PRIME
        if run_length >= width:
            yield position - width + 1, fingerprint
