"""Word shingle sets and prefix-filter signatures for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from campusmeter.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    sort_rows,
    window_hashes,
)
from campusmeter.llm.texts import NON_BLANK, Texts, Words

# Number of hash buckets in the shingle frequency table, at one byte per bucket.
FREQUENCY_TABLE_SIZE = 1 << 22


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: Texts, width: int) -> ShingleSets:
        """Hash each text's distinct lowercase ``width``-word shingles. A shorter text has one, unless it has no words."""
        words = Words.of(texts.lower(), NON_BLANK)
        padded_offsets = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        values = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        sort_rows(values, offsets)
        distinct_mask = run_start_mask(values)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(
            values[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))
        )

    @classmethod
    def unpack(cls, column: pa.Array | pa.ChunkedArray) -> ShingleSets:
        packed = Texts.of(column)
        return cls(np.frombuffer(packed.raw, np.uint64), packed.offsets // 8)

    def pack(self) -> pa.Array:
        """Serialise each set as one binary value."""
        return Texts(self.values.tobytes(), 8 * self.offsets).arrow()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit content hash for each set, or ``None`` for an empty set."""
        bounds = zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        return [
            xxhash.xxh3_128_digest(self.values[start:end]) if end > start else None
            for start, end in bounds
        ]


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold (``percent``, inclusive) and a shingle width (``words``).

    Under a global shingle ordering, the prefixes of similar sets must overlap, and slightly extending
    the prefixes guarantees several shared shingles (Wang, Li and Feng, "Can we beat the prefix
    filtering?", 2012). Requiring several prunes candidates that share a phrase or two by chance.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent between 1 and 100")

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-sizes * self.percent // 100)

    def extension(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of the first shingles shared with a larger, similar set must be in both prefixes."""
        return np.minimum(2 + sizes // 32, self._least_overlap(sizes))

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self._least_overlap(sizes) + self.extension(sizes)

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set shares with any similar set."""
        return self.extension(self._least_overlap(sizes))

    def signatures(self, sets: ShingleSets, frequency_table: np.ndarray) -> ShingleSets:
        """Return each set's prefix, ordered by frequency and then hash. Results are exact for any frequency table."""
        frequency_levels = frequency_table[
            (sets.values % np.uint64(FREQUENCY_TABLE_SIZE)).view(np.int64)
        ]
        sort_keys = frequency_levels.astype(np.uint64) << np.uint64(
            58
        ) | sets.values >> np.uint64(6)
        sort_rows(sort_keys, sets.offsets)
        lengths = self.prefix_lengths(sets.sizes)
        return ShingleSets(
            sort_keys[concat_ranges(sets.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )
