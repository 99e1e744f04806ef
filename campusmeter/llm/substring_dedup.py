"""Suffix-array deduplication: remove every byte covered by a long substring that is repeated in the corpus.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned by content. A
*window* is a substring of the minimum match length, and its *anchor* is its lowest-hashing substring
(its minimizer). Equal windows have equal anchors, so each anchor's windows can be sorted independently.
Consecutive windows with the same anchor are shuffled as one *segment*, and segments with a unique anchor
are pruned before that shuffle. Hashes are used only for partitioning; matches are confirmed on the bytes.

Word-level passages are found by the same search, with a 64-bit hash of each word as the symbol
instead of a byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    concat_ranges,
    row_sums,
    mask_to_spans,
    mix64,
)
from campusmeter.llm.bloom import bloom_left_join
from campusmeter.llm.frames import (
    ROW_KEY,
    CHUNK_BYTES,
    AliasedTable,
    Columns,
    column_names,
    to_list_array,
    map_batches,
    row_key,
    iter_chunks,
    with_computed_columns,
)
from campusmeter.llm.suffix_arrays import sort_by_lyndon_groups
from campusmeter.llm.texts import NON_BLANK, Texts, Words, factorize
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

# Maximum windows per segment. Text that repeats with a short period keeps the same anchor indefinitely.
_SEGMENT_WINDOWS = 1024

# Small groups are batched into one suffix array of about this many segments.
_SEGMENTS_PER_SORT = 2048

# Size of a word hash in bytes.
_WORD_BYTES = 8

_REGION_KEY = [*ROW_KEY, "base"]
_HASHED_SCHEMA = "id long, mark int, data binary"
_FINDINGS_SCHEMA = "id long, mark int, start long, end long, data binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, remainder binary"


class QuotationLimits(NamedTuple):
    """Limits for keeping a repeated span: it must have at most ``words`` words and at most ``size`` bytes."""

    words: int = 0
    size: int = 0


@dataclass(frozen=True)
class _SearchParams:
    """Parameters for one pass: window and anchor lengths in symbols, hash seed, and bytes per symbol."""

    window: int
    anchor: int
    seed: int
    unit: int


class _Symbols(NamedTuple):
    """Texts as sequences of bytes or word hashes. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, unit: int) -> _Symbols:
        texts = Texts.of(column)
        return cls(np.frombuffer(texts.raw, f"u{unit}"), texts.offsets // unit)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    spare: QuotationLimits = QuotationLimits(),
    whole_characters: bool = False,
    passage_words: int | None = None,
    max_segments: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each row's repeated UTF-8 byte ``spans`` and the ``remainder`` left after removing them.

    A byte is repeated if a substring of length ``min_bytes`` covering it also occurs at another position,
    in the same or another document, including overlaps. All occurrences are removed, and matches never
    cross document boundaries. Spans are maximal, half-open and sorted; ``n_bytes`` and ``n_removed`` are
    byte counts. ``whole_characters`` extends spans to character boundaries, so the remainder is valid text.
    Spans within the ``spare`` limits are kept; by default none are.

    If ``passage_words`` is set, ``n_passage_words`` counts the words covered by a repeated sequence of
    that many words, regardless of its byte length or the ASCII whitespace between words. Passages
    are detected on the input text and do not affect what is removed.

    A skewed anchor with more than ``max_segments`` segments is salted into several parts. Their distinct
    windows are compared in later passes with progressively longer anchors, so the result is exact.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is searched
    in full. Rows with null or equal ids are separate documents, so duplicate rows match each other. Empty
    input gives empty output. Other columns are preserved, unless an added column has the same name.
    """
    if min_bytes < 1 or max_segments < 4:
        raise ValueError("min_bytes must be at least 1 and max_segments at least 4")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    aliased = AliasedTable(docs)
    text_col = aliased[text]
    keyed = aliased.rows.withColumns(row_key(aliased[doc_id], text_col))
    row_spans = _spans_by_row(
        keyed, text_col, min_bytes, max_segments, unit=1, name="found"
    )
    schema = _RESULT_SCHEMA
    if passage_words:
        hashed = map_batches(
            keyed.select(*ROW_KEY, F.col(text_col).alias("data")),
            _hash_words,
            _HASHED_SCHEMA,
        )
        passages = _spans_by_row(
            hashed,
            "data",
            passage_words,
            max_segments,
            unit=_WORD_BYTES,
            name="passages",
        )
        row_spans = row_spans.join(passages, ROW_KEY, "full")
        schema = f"{_RESULT_SCHEMA}, n_passage_words long"

    def deduplicate_chunk(chunk: pa.RecordBatch) -> Columns:
        passage_counts = (
            {"n_passage_words": _count_covered_words(chunk["passages"])}
            if passage_words
            else {}
        )
        return {
            **_remove_spans(
                Texts.of(chunk[text_col]), chunk["found"], spare, whole_characters
            ),
            **passage_counts,
        }

    result = with_computed_columns(
        bloom_left_join(keyed, materialise(row_spans), ROW_KEY),
        text_col,
        deduplicate_chunk,
        schema,
    )
    return aliased.restore(result, *column_names(schema))


def drop_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    spare: QuotationLimits = QuotationLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Apply ``remove_repeated_spans`` to the text column at character boundaries, keeping the same columns.

    Documents left with no words after removal are dropped. Those with nothing removed are unchanged, even if null.
    ``length`` names a character-count column to recompute for modified texts.
    """
    aliased = AliasedTable(docs)
    text_col = aliased[text]
    deduped = remove_repeated_spans(
        aliased.rows,
        min_bytes,
        spare=spare,
        whole_characters=True,
        doc_id=aliased[doc_id],
        text=text_col,
    )
    is_modified = F.col("n_removed") > 0
    remainder = F.col("remainder").cast("string")
    new_values = {text_col: remainder} | (
        {aliased[length]: F.length(remainder)} if length else {}
    )
    dtypes = dict(deduped.dtypes)
    updates = {
        name: F.when(is_modified, value.cast(dtypes[name])).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return aliased.restore(
        deduped.filter(~is_modified | remainder.rlike(r"\S")).withColumns(updates)
    )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Encode each text as a sequence of word hashes, so that every word has a fixed byte width."""
    for chunk in iter_chunks(batches, "data"):
        words = Words.of(Texts.of(chunk["data"]), NON_BLANK)
        hashes = Texts(words.hashes().tobytes(), _WORD_BYTES * words.offsets)
        yield {"data": hashes.arrow(), **{name: chunk[name] for name in ROW_KEY}}


def _count_covered_words(row_spans: pa.ListArray) -> np.ndarray:
    """Count the words covered by each row's spans, which may overlap."""
    starts, ends = (bound.to_numpy() for bound in row_spans.flatten().flatten())
    offsets = np.arange(len(row_spans) + 1) * (ends.max(initial=0) + 1)
    shifts = offsets[row_spans.value_parent_indices().to_numpy()]
    starts, ends = merge_spans(starts + shifts, ends + shifts)
    return row_sums(ends - starts, np.searchsorted(starts, offsets))


def _spans_by_row(
    keyed: DataFrame, text: str, window: int, max_segments: int, *, unit: int, name: str
) -> DataFrame:
    """Collect repeated spans by row key into the array column ``name``, omitting rows that have none."""
    spans = _repeated_spans(
        _split_into_regions(keyed, text, window, unit), window, max_segments, unit
    )
    return spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(name)
    )


def _split_into_regions(
    keyed: DataFrame, text: str, window: int, unit: int
) -> DataFrame:
    """Split texts into bounded ``data`` regions starting at symbol offset ``base``, with every window in exactly one."""
    window_bytes = window * unit
    encoded = keyed.select(*ROW_KEY, F.col(text).cast("binary").alias("data")).filter(
        F.length("data") >= window_bytes
    )
    byte_offsets = F.explode(
        F.sequence(F.lit(0), F.length("data") - window_bytes, F.lit(CHUNK_BYTES))
    )
    region_data = F.substring(
        "data", F.col("base") + 1, CHUNK_BYTES + window_bytes - unit
    )
    base = (F.col("base") / unit).cast("long")
    return encoded.withColumn("base", byte_offsets).select(
        *ROW_KEY, base.alias("base"), region_data.alias("data")
    )


def _repeated_spans(
    regions: DataFrame, window: int, max_segments: int, unit: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    spans: list[DataFrame] = []
    while not spans or not regions.isEmpty():
        # The anchor starts at a quarter of the window, and each pass shrinks the rest by a factor of eight.
        search = _SearchParams(
            window,
            anchor=window - 3 * window // 4 // 8 ** len(spans),
            seed=len(spans),
            unit=unit,
        )
        pass_results = materialise(_search_pass(regions, search, max_segments))
        spans.append(pass_results.filter("data IS NULL").drop("data"))
        regions = pass_results.filter("data IS NOT NULL").selectExpr(
            *ROW_KEY, "start AS base", "data"
        )
    return reduce(DataFrame.unionByName, spans)


def _search_pass(
    regions: DataFrame, search: _SearchParams, max_segments: int
) -> DataFrame:
    """Run one pass, returning repeated spans and the ``data`` of windows still to be compared across parts."""
    segments = map_batches(
        regions,
        partial(_list_segments, search=search),
        "anchor long, id long, mark int, base long, number int",
    )
    location_aggs = [F.min(name).alias(name) for name in (*_REGION_KEY, "number")]
    anchor_counts = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), *location_aggs
    )
    is_unique = (F.col("count") == 1) & (F.col("number") >= 0)
    # One aggregation finds both special cases: each region's unique segments, and the skewed anchors.
    group_keys = {name: F.when(is_unique, F.col(name)) for name in _REGION_KEY} | {
        "anchor": F.when(~is_unique, F.col("anchor"))
    }
    special_cases = materialise(
        anchor_counts.filter(is_unique | (F.col("count") > max_segments))
        .withColumns(group_keys)
        .repartition(*_REGION_KEY, "anchor")
        .groupBy(*_REGION_KEY, "anchor")
        .agg(
            F.collect_list("number").alias("lone"),
            F.ceil(F.max("count") / max_segments).alias("parts"),
        )
    )
    skewed_anchors = materialise(
        special_cases.filter("anchor IS NOT NULL").select("anchor", "parts")
    )

    annotated_regions = regions.join(
        special_cases.filter("anchor IS NULL").select(*_REGION_KEY, "lone"),
        _REGION_KEY,
        "left",
    )
    candidates = map_batches(
        annotated_regions,
        partial(_shared_segments, search=search),
        "anchor long, id long, mark int, start long, data binary",
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start", F.lit(search.seed)), F.col("parts"))
    salted = (
        skew_join(candidates, skewed_anchors, "anchor")
        .withColumn("part", F.coalesce(salt, F.lit(-1)))
        .drop("parts")
    )
    partitioned = salted.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    return map_batches(
        partitioned, partial(_search_groups, search=search), _FINDINGS_SCHEMA
    )


def _anchor_hashes(data: np.ndarray, search: _SearchParams) -> np.ndarray:
    """Compute a polynomial hash of the ``search.anchor`` symbols starting at each position, by doubling the width."""
    salt = np.uint64(1 + 256 * search.seed)
    symbol_hashes = (
        mix64(np.arange(256, dtype=np.uint64) + salt)[data]
        if search.unit == 1
        else mix64(data + salt)
    )
    hashes, width = symbol_hashes, 1
    for bit in bin(search.anchor)[3:]:
        doubled = hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
        doubled += hashes[width:]
        hashes, width = doubled, 2 * width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + symbol_hashes[width:]
            width = width + 1
    return hashes.view(np.int64)


def _find_segments(
    regions: _Symbols, hashes: np.ndarray, search: _SearchParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start and window count, in order. Regions must be at least one window long."""
    min_hashes = hashes
    width = 1
    hashes_per_window = search.window - search.anchor + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_run_start = run_start_mask(min_hashes)
    is_run_start[regions.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    limits = (
        regions.offsets[row_indices_at(regions.offsets, run_starts) + 1]
        - search.window
        + 1
    )
    run_ends = np.minimum(np.append(run_starts[1:], len(min_hashes)), limits)
    segments_per_run = np.maximum(-((run_starts - run_ends) // _SEGMENT_WINDOWS), 0)
    starts = concat_ranges(run_starts, segments_per_run, _SEGMENT_WINDOWS)
    return (
        min_hashes[starts],
        starts,
        np.minimum(np.repeat(run_ends, segments_per_run) - starts, _SEGMENT_WINDOWS),
    )


def _list_segments(
    batches: Iterable[pa.RecordBatch], search: _SearchParams
) -> Iterator[Columns]:
    """Yield each segment's anchor and its index within its region, or -1 if it may contain an internal repeat."""
    for chunk in iter_chunks(batches, "data"):
        regions = _Symbols.of(chunk["data"], search.unit)
        hashes = _anchor_hashes(regions.data, search)
        anchors, starts, _ = _find_segments(regions, hashes, search)
        region_idx = row_indices_at(regions.offsets, starts)
        segment_idx = (
            np.arange(len(starts))
            - np.searchsorted(starts, regions.offsets)[region_idx]
        )
        segment_idx[_duplicate_anchor_mask(anchors, hashes)] = -1
        yield {
            "anchor": anchors,
            "number": segment_idx,
            **{name: chunk[name].take(region_idx) for name in _REGION_KEY},
        }


def _duplicate_anchor_mask(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag anchors that occur more than once in ``hashes``. Only hashes whose low bits match an anchor are sorted."""
    low_bits_filter = np.zeros(1 << 18, bool)
    low_bits_filter[anchors & len(low_bits_filter) - 1] = True
    candidates = np.sort(hashes[low_bits_filter[hashes & len(low_bits_filter) - 1]])
    return (
        np.searchsorted(candidates, anchors, "right")
        - np.searchsorted(candidates, anchors)
        > 1
    )


def _shared_segments(
    batches: Iterable[pa.RecordBatch], search: _SearchParams
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "data"):
        regions, unique_segments = (
            _Symbols.of(chunk["data"], search.unit),
            chunk["lone"],
        )
        segments = _find_segments(regions, _anchor_hashes(regions.data, search), search)
        first_segment_idx = np.searchsorted(segments[1], regions.offsets)
        pruned_idx = (
            first_segment_idx[unique_segments.value_parent_indices().to_numpy()]
            + unique_segments.flatten().to_numpy()
        )
        anchors, starts, window_counts = (
            np.delete(values, pruned_idx) for values in segments
        )
        region_idx, ends = (
            row_indices_at(regions.offsets, starts),
            starts + window_counts + search.window - 1,
        )
        yield {
            "anchor": anchors,
            "start": chunk["base"].to_numpy()[region_idx]
            + starts
            - regions.offsets[region_idx],
            "data": [
                regions.data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            **_keys(chunk, region_idx),
        }


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into bounded sizes without splitting a group. Input must be sorted by anchor and part."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(
            run_start_mask(rows["anchor"].to_numpy())
            | run_start_mask(rows["part"].to_numpy())
        )
        boundaries = group_starts[
            run_start_mask(group_starts // _SEGMENTS_PER_SORT)
        ].tolist()
        yield from (
            rows.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
        pending = [rows.slice(start) for start in boundaries[-1:]]
    yield from pending


def _search_groups(
    batches: Iterable[pa.RecordBatch], search: _SearchParams
) -> Iterator[Columns]:
    for batch in _rebatch_by_group(batches):
        codes, distinct_data = factorize(Texts.of(batch["data"]))
        _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
        segments, bases = (
            _Symbols.of(distinct_data, search.unit),
            batch["start"].to_numpy(),
        )
        anchors = batch["anchor"].to_numpy()[first_rows]
        is_skewed = batch["part"].to_numpy()[first_rows] >= 0

        # If every segment of an unsalted anchor has a duplicate, all its windows repeat and the sort can be skipped.
        needs_sort = np.isin(anchors, anchors[is_skewed | (counts == 1)])
        is_repeated, is_first = np.zeros((2, len(segments.data)), bool)
        is_repeated[
            concat_ranges(
                segments.offsets[:-1][~needs_sort],
                segments.lengths[~needs_sort] - search.window + 1,
            )
        ] = True
        if needs_sort.any():
            sort_mask = np.repeat(needs_sort, segments.lengths)
            to_sort = _Symbols(
                segments.data[sort_mask],
                lengths_to_offsets(segments.lengths[needs_sort]),
            )
            is_repeated[sort_mask], is_first[sort_mask] = _classify_windows(
                to_sort, anchors[needs_sort], counts[needs_sort], search
            )

        segment_idx, starts, ends = _marked_window_spans(
            is_repeated, segments, search.window
        )
        span_counts = np.bincount(segment_idx, minlength=len(first_rows))[codes]
        span_idx = concat_ranges(np.searchsorted(segment_idx, codes), span_counts)
        row_idx = row_indices(lengths_to_offsets(span_counts))
        yield {
            "start": bases[row_idx] + starts[span_idx],
            "end": bases[row_idx] + ends[span_idx],
            **_keys(batch, row_idx),
        }

        # Emit each distinct window of a skewed anchor only once for comparison with its other parts.
        is_first &= np.repeat(is_skewed, segments.lengths)
        segment_idx, starts, ends = _marked_window_spans(
            is_first, segments, search.window
        )
        offsets = segments.offsets[segment_idx]
        data = [
            segments.data[start:end].tobytes()
            for start, end in zip(offsets + starts, offsets + ends)
        ]
        yield {
            "start": bases[first_rows[segment_idx]] + starts,
            "data": data,
            **_keys(batch, first_rows[segment_idx]),
        }


def _keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> Columns:
    return {name: batch[name].take(row_idx) for name in ROW_KEY}


def _marked_window_spans(
    mask: np.ndarray, segments: _Symbols, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and segment-relative symbol span of each run of windows flagged in ``mask``."""
    starts, ends = mask_to_spans(mask, segments.offsets)
    segment_idx = row_indices_at(segments.offsets, starts)
    return (
        segment_idx,
        starts - segments.offsets[segment_idx],
        ends - segments.offsets[segment_idx] + window - 1,
    )


def _classify_windows(
    segments: _Symbols, anchors: np.ndarray, counts: np.ndarray, search: _SearchParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return start-position masks of repeated windows (weighting segments by ``counts``) and of first occurrences.

    The suffix array is built over blocks of symbols, on a grid aligned to the anchor. Equal windows
    have the same number of leading symbols before their first block boundary. They therefore fall in one
    interval of suffixes that share the rest of the window, and within it their leading symbols match.
    """
    window = search.window
    block_size = min(-(-search.window // 10), 255)
    padded = np.pad(segments.data, (block_size, window + block_size))
    segment_idx, positions = _build_block_grid(segments, anchors, search, block_size)
    num_before = positions - segments.offsets[segment_idx]
    num_after = np.maximum(segments.offsets[segment_idx + 1] - positions, 0)

    block_lengths = np.minimum(num_after, block_size).astype(np.uint8)[:, None]
    blocks = sliding_window_view(padded[block_size:], block_size)[positions] * (
        np.arange(block_size, dtype=np.uint8) < block_lengths
    )
    order = sort_by_lyndon_groups(
        np.unique(_as_strings(np.hstack([blocks, block_lengths])), return_inverse=True)[
            1
        ]
    )
    order = order[num_after[order] > window - block_size]
    positions = positions[order]
    num_before = num_before[order]
    num_after = num_after[order]
    weights = counts[segment_idx[order]]
    lcp = _common_prefix_lengths(
        sliding_window_view(padded[block_size:], window)[positions]
    )
    lcp = np.minimum(lcp, np.minimum(num_after, np.roll(num_after, 1)))

    left_contexts = sliding_window_view(padded, block_size)[positions, ::-1]
    context_order = np.argsort(_as_strings(left_contexts))
    context_lcp = _common_prefix_lengths(left_contexts[context_order])
    context_rank = np.argsort(context_order)

    is_repeated, is_first = np.zeros((2, len(segments.data)), bool)
    for num_leading in range(block_size):
        valid_idx = np.flatnonzero(
            (num_before >= num_leading) & (num_after >= window - num_leading)
        )
        interval_ids = np.cumsum(lcp < window - num_leading)[valid_idx]
        group_ids = (
            interval_ids * (len(order) + 1)
            + np.cumsum(context_lcp < num_leading)[context_rank[valid_idx]]
        )
        group_order = np.argsort(group_ids, kind="stable")
        suffixes = valid_idx[group_order]
        group_starts = np.flatnonzero(run_start_mask(group_ids[group_order]))
        starts = positions[suffixes] - num_leading
        has_duplicates = np.add.reduceat(weights[suffixes], group_starts) > 1
        is_repeated[
            starts[np.repeat(has_duplicates, np.diff(group_starts, append=len(starts)))]
        ] = True
        is_first[np.minimum.reduceat(starts, group_starts)] = True
    return is_repeated, is_first


def _build_block_grid(
    segments: _Symbols, anchors: np.ndarray, search: _SearchParams, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's segment index and start position. A segment has one grid per phase at which its anchor occurs.

    Each grid ends with an empty sentinel block that separates it from the next.
    """
    hashes = _anchor_hashes(segments.data, search)
    hits = np.flatnonzero(hashes == np.repeat(anchors, segments.lengths)[: len(hashes)])
    hit_segments = row_indices_at(segments.offsets, hits)
    segment_idx, phase = np.divmod(
        np.unique(
            hit_segments * block_size
            + (hits - segments.offsets[hit_segments]) % block_size
        ),
        block_size,
    )
    block_counts = 1 - (phase - segments.lengths[segment_idx]) // block_size
    return np.repeat(segment_idx, block_counts), concat_ranges(
        segments.offsets[segment_idx] + phase, block_counts, block_size
    )


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _remove_spans(
    texts: Texts,
    row_spans: pa.ListArray,
    spare: QuotationLimits,
    whole_characters: bool,
) -> Columns:
    row_idx = row_spans.value_parent_indices().to_numpy()
    starts, ends = (
        bound.to_numpy() + texts.offsets[row_idx]
        for bound in row_spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation_byte[starts],
                ends + is_continuation_byte[ends],
            )

    # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
    padded_offsets = lengths_to_offsets(texts.lengths + 1)
    starts, ends = merge_spans(starts + row_idx, ends + row_idx)
    row_idx = row_indices_at(padded_offsets, starts)
    short_idx = np.flatnonzero(ends - starts <= spare.size)
    word_counts = [
        len(texts.raw[start:end].split())
        for start, end in zip(
            (starts - row_idx)[short_idx], (ends - row_idx)[short_idx]
        )
    ]
    starts, ends, row_idx = (
        np.delete(values, short_idx[np.less_equal(word_counts, spare.words)])
        for values in (starts, ends, row_idx)
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    num_removed = row_sums(ends - starts, span_offsets)
    retained_ranges = zip(
        [0, *(ends - row_idx).tolist()], [*(starts - row_idx).tolist(), len(texts.raw)]
    )
    remainder = Texts(
        b"".join(texts.raw[start:end] for start, end in retained_ranges),
        lengths_to_offsets(texts.lengths - num_removed),
    )
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[row_idx], ends - padded_offsets[row_idx]],
        ["start", "end"],
    )
    return {
        "n_bytes": texts.lengths,
        "n_removed": num_removed,
        "spans": to_list_array(spans, span_offsets),
        "remainder": remainder.arrow(),
    }
