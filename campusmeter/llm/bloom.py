"""A fixed-size Bloom filter that avoids shuffling rows that cannot match a join.

The filter is only an optimisation. Its false positive rate is about 2% with ten million keys and
reaches 100% with billions, but the subsequent join gives exact results either way.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.sinks.scratch import materialise

# Filter size in 64-bit words (16 MB). It is independent of the key count, which bounds the broadcast size.
_WORDS = 1 << 21
# Bit offsets of the two hash segments that select which bits to set in a word.
_BIT_SHIFTS = (32, 40)


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``other_df`` and rows that cannot match.

    The key columns must have the same types on both sides.
    """
    hash_col = F.xxhash64(*keys)
    words_df = F.broadcast(materialise(_build_filter_words(other_df, hash_col)))
    word_index, mask = _word_and_mask(hash_col)
    might_match = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(words_df, might_match, "left_semi"), df.join(
        words_df, might_match, "left_anti"
    )


def bloom_left_join(
    df: DataFrame, findings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``findings``, shuffling only the rows that may match. Both sides are read twice."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, findings, keys)
    return candidates_df.join(findings, list(keys), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def build_bloom_filter(table: DataFrame, hash_col: Column) -> np.ndarray:
    """Build a Bloom filter from 64-bit hashes, for use with ``probe_bloom_filter`` inside tasks."""
    nonzero_words = _build_filter_words(table, hash_col).toArrow()
    words = np.zeros(_WORDS, np.int64)
    words[nonzero_words["_word"].to_numpy()] = nonzero_words["_bits"].to_numpy()
    return words


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    probed_words = words[hashes & (_WORDS - 1)]
    hits = np.flatnonzero(probed_words)
    for shift in _BIT_SHIFTS:
        hits = hits[probed_words[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
    return hits


def _word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return the word index and bitmask for a hash."""
    bit_indices = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), index)
        for index in bit_indices
    )
    return hash_col.bitwiseAND(_WORDS - 1), first_bit.bitwiseOR(second_bit)


def _build_filter_words(table: DataFrame, hash_col: Column) -> DataFrame:
    word_index, mask = _word_and_mask(hash_col)
    return table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
