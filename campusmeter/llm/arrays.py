"""NumPy helpers for ragged arrays, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio: an odd multiplier whose powers are evenly distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the values at the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row's values, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * run_start_mask(values))


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows totalling about ``target_size``. Rows are never split, even if oversized."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
        ).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a mask to half-open spans of consecutive true values. Spans never cross row boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_span[:-1]),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def covered(lengths: np.ndarray) -> np.ndarray:
    """Return a mask of positions inside a span, given the length of the span starting at each (0 for none)."""
    positions = np.arange(len(lengths))
    return np.maximum.accumulate(positions + lengths) > positions


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row's values in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, so every output bit depends on every input bit."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` token hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)
