"""Text columns and their words stored as contiguous UTF-8 buffers, avoiding a Python object per value."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from campusmeter.llm.arrays import lengths_to_offsets, mask_to_spans


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Two definitions of a word: a run without ASCII whitespace, or a run of ASCII alphanumerics and non-ASCII bytes.
NON_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Texts(NamedTuple):
    """Texts packed into a single buffer, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.raw.lower(), self.offsets)

    def matches(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(table), bool)


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` spans entries ``offsets[i]:offsets[i + 1]`` of ``spellings``."""

    spellings: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alphabet: bytes) -> Words:
        """Split each text into maximal runs of the bytes in ``alphabet``."""
        starts, ends = mask_to_spans(texts.matches(alphabet), texts.offsets)
        word_bytes = texts.raw.translate(
            None, bytes(byte for byte in range(256) if not alphabet[byte])
        )
        return cls(
            Texts(word_bytes, lengths_to_offsets(ends - starts)),
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        codes, vocabulary = factorize(self.spellings)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(vocabulary)),
            np.uint64,
            len(vocabulary),
        )[codes]


def factorize(texts: Texts) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the texts, returning integer codes and the distinct values in order of first appearance."""
    encoded = texts.arrow().dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def to_bytes_list(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a binary column to a list of bytes, about 20x faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()
