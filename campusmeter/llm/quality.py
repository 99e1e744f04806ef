"""Quality filters that reject short or repetitive documents, using a suffix array to detect repetition."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    covered,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    row_sums,
)
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    column_names,
    with_computed_columns,
)
from campusmeter.llm.suffix_arrays import sort_by_doubling
from campusmeter.llm.texts import NON_BLANK, Texts, Words, byte_class, factorize

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CHARACTER_STARTS = byte_class(rb"[^\x80-\xBF]")

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Lengths are in words."""

    # Base rules: minimum length, and maximum percentage of words in repeated windows.
    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    # Additional rules: maximum percentage of characters in shorter repeats, and maximum repeat length.
    repeat_words: int = 5
    max_repeated_percent: int = 35
    max_repeat_words: int = 500


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each row, without a shuffle.

    Words are split on ASCII whitespace and are case-sensitive. Repeated substrings are found from the
    longest common prefixes (LCP) in a word-level suffix array. Repetition is measured over the union of
    their spans, including first occurrences and overlaps. The added columns are:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a repeat of at least ``window_words``;
    - ``repeated_chars``: code points of the words in a repeat of at least ``repeat_words``;
    - ``longest_repeat``, in words;
    - ``base_failed`` if any base rule fails, and ``kept`` if the base and additional rules all pass.

    A null or empty text gets 0 for every metric and is rejected; long texts are not truncated. A value
    exactly at a threshold passes. Rows are evaluated independently, so duplicates get the same result.
    Empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    aliased = AliasedTable(docs)
    text_col = aliased[text]
    metrics_df = with_computed_columns(
        aliased.rows,
        text_col,
        lambda chunk: _compute_metrics(Texts.of(chunk[text_col]), thresholds),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_window_percent * n_words
    )
    repeated_chars_ok = 100 * F.col(
        "repeated_chars"
    ) <= thresholds.max_repeated_percent * F.col("word_chars")
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed
        & repeated_chars_ok
        & (F.col("longest_repeat") <= thresholds.max_repeat_words),
    }
    return aliased.restore(
        metrics_df.withColumns(flags), *column_names(_METRICS_SCHEMA), *flags
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input schema unchanged."""
    aliased = AliasedTable(docs)
    return aliased.restore(
        evaluate_quality(aliased.rows, thresholds, text=aliased[text]).filter("kept")
    )


def _compute_metrics(texts: Texts, thresholds: QualityThresholds) -> Columns:
    words = Words.of(texts, NON_BLANK)
    word_ids, vocabulary = factorize(words.spellings)
    distinct_words = Texts.of(vocabulary)
    char_counts = row_sums(
        distinct_words.matches(_CHARACTER_STARTS), distinct_words.offsets
    )[word_ids]
    repeat_lengths = _longest_repeats(word_ids, words.offsets)
    longest_repeat = np.zeros(len(words.counts), np.int64)
    np.maximum.at(longest_repeat, row_indices(words.offsets), repeat_lengths)

    def is_in_repeat(min_length: int) -> np.ndarray:
        return covered(np.where(repeat_lengths >= min_length, repeat_lengths, 0))

    return {
        "n_words": words.counts,
        "word_chars": row_sums(char_counts, words.offsets),
        "n_symbols": row_sums(texts.matches(_SYMBOLS), texts.offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": row_sums(
            is_in_repeat(thresholds.window_words), words.offsets
        ),
        "repeated_chars": row_sums(
            char_counts * is_in_repeat(thresholds.repeat_words), words.offsets
        ),
        "longest_repeat": longest_repeat,
    }


def _longest_repeats(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring starting at each word that also occurs elsewhere in its text.

    Each text gets its own alphabet and terminator, so one suffix array covers the whole chunk.
    """
    positions = np.arange(len(word_ids)) + row_indices(offsets)
    symbols = row_indices(lengths_to_offsets(np.diff(offsets) + 1)) * (
        word_ids.max(initial=0) + 2
    )
    symbols[positions] += word_ids + 1
    suffix_array, lcp = sort_by_doubling(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths[positions]


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    # Each newline becomes its own segment, which is blank and so is never counted.
    segments = Texts(
        texts.raw, np.unique(np.concatenate([texts.offsets, newlines, newlines + 1]))
    )
    non_blank_lines = np.flatnonzero(
        row_sums(texts.matches(NON_BLANK), segments.offsets)
    )
    text_indices = row_indices_at(texts.offsets, segments.offsets[non_blank_lines])
    _, first_indices = np.unique(
        text_indices * len(segments.offsets) + factorize(segments)[0][non_blank_lines],
        return_index=True,
    )
    return np.bincount(
        np.delete(text_indices, first_indices), minlength=len(texts.lengths)
    )
