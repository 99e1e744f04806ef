"""Extract main text from HTML, using suffix arrays to detect boilerplate shared by a host's pages.

Each page is tokenized into the words of each block, delimited by two markers for its position in the
markup. A *phrase* is an n-gram of the minimum match length, so a longer repeat is a sequence of
repeated phrases. Each host is partitioned into parts of bounded size. In a part's suffix array, each
distinct phrase is one interval, whose distinct pages are counted. These partial counts are shuffled
and summed, and totals for multi-page phrases are returned to the parts. Most phrases occur on only one
page. To avoid shuffling those, the parts first compare sketches holding a few bits of each phrase's
hash, which filters out nearly all of them. The result does not depend on how a host is partitioned.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from campusmeter.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    mix64,
    window_hashes,
)
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    batch_builder,
    column_names,
    with_computed_columns,
)
from campusmeter.llm.html_article import BlockRepetition, select_article_blocks
from campusmeter.llm.html_blocks import Block, split_blocks
from campusmeter.llm.suffix_arrays import sort_by_doubling
from campusmeter.llm.texts import NON_BLANK, Texts, Words, to_bytes_list
from campusmeter.llm.url_filter import url_host
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

_PARTITION_KEY = ["host", "part"]
# A part's phrase counts for one hash bucket. A host has as many buckets as it has parts.
_COUNTS_SCHEMA = "host string, part long, bucket long, counts binary"
_RESULT_SCHEMA = "text string, n_blocks long, n_repeated long"
# In a shuffle, a phrase is identified by its bucket and this many additional bits of its hash.
_FINGERPRINT_BITS = 48
# Sketch cells per byte of HTML. At this size, about one in thirty unique phrases has a hash collision.
_CELLS_PER_BYTE = 4


@dataclass(frozen=True)
class BoilerplateConfig:
    """A block is boilerplate if frequent phrases of length ``min_tokens`` cover ``covered_percent`` of its words.

    A phrase is frequent if it appears on at least ``min_pages`` of its host's pages, regardless of host
    size, and on at least ``percent`` percent of them if that is set. Articles quote each other, so the
    higher ``body_`` thresholds apply within a page's article.
    """

    min_tokens: int = 5
    covered_percent: int = 80
    min_pages: int = 2
    percent: float = 0.0
    body_min_pages: int = 5
    body_percent: float = 80.0


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    *,
    part_bytes: int = 2 << 20,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace each row's HTML with its main ``text`` and the block counts ``n_blocks`` and ``n_repeated``.

    A page's body is the region with the most text not repeated across the host (see ``html_article``).
    The enclosing article is kept or, without one, the title and the unique blocks contiguous with the body.
    Repeated blocks (see ``BoilerplateConfig``) are then removed if they appear on more pages than the
    body, so a duplicate page keeps its text. Repetition cannot detect single-page boilerplate, such as
    a reader's comment, so elements outside the body that are marked as boilerplate are also removed.
    The remaining blocks are joined in order with newlines, with HTML entities decoded and whitespace
    collapsed. Each part holds about ``part_bytes`` of HTML, even if all of a host's rows are duplicates.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages without a host are
    grouped as one host. If two containers tie, the first is the body. Duplicate rows count as separate
    pages, and empty input yields empty output. Other columns are preserved unless an output column has
    the same name.
    """
    aliased = AliasedTable(pages)
    passthrough_cols = [name for name in aliased.rows.columns if name != aliased[html]]
    # The three passes over the pages below reuse this shuffle, so pages are parsed and shuffled only once.
    parts_df = _parsed_parts(
        aliased.rows, aliased[url], aliased[html], boilerplate, part_bytes
    ).repartition(*_PARTITION_KEY)
    build_counts = batch_builder(_COUNTS_SCHEMA)
    build_result = batch_builder(_RESULT_SCHEMA)
    cells_per_bucket = _CELLS_PER_BYTE * part_bytes

    def to_counts_table(group: pa.Table, columns: Columns) -> pa.Table:
        host = pa.repeat(group["host"][0], len(columns["counts"]))
        return pa.Table.from_batches([build_counts({"host": host, **columns})])

    def build_sketch(part: pa.Table) -> pa.Table:
        return to_counts_table(
            part, _list_cells(part, boilerplate.min_tokens, cells_per_bucket)
        )

    def count_phrases(part: pa.Table, shared_cells: pa.Table) -> pa.Table:
        return to_counts_table(
            part,
            _count_phrases(
                part, shared_cells, boilerplate.min_tokens, cells_per_bucket
            ),
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return to_counts_table(bucket, _sum_bucket_counts(bucket))

    def extract_text(part: pa.Table, totals: pa.Table) -> pa.Table:
        result = build_result(_strip_boilerplate(part, totals, boilerplate))
        return pa.table(
            [*part.select(passthrough_cols).columns, *result.columns],
            [*passthrough_cols, *result.schema.names],
        )

    def cogroup_with_totals(counts: DataFrame) -> PandasCogroupedOps:
        totals_df = counts.groupBy("host", "bucket").applyInArrow(
            sum_counts, _COUNTS_SCHEMA
        )
        return parts_df.groupBy(*_PARTITION_KEY).cogroup(
            totals_df.groupBy(*_PARTITION_KEY)
        )

    sketches_df = parts_df.groupBy(*_PARTITION_KEY).applyInArrow(
        build_sketch, _COUNTS_SCHEMA
    )
    schema = StructType(
        [
            *parts_df.select(*passthrough_cols).schema,
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    result_df = cogroup_with_totals(
        cogroup_with_totals(sketches_df).applyInArrow(count_phrases, _COUNTS_SCHEMA)
    ).applyInArrow(extract_text, schema)
    return aliased.restore(result_df, *column_names(_RESULT_SCHEMA))


def _parsed_parts(
    pages: DataFrame,
    url: str,
    html: str,
    boilerplate: BoilerplateConfig,
    part_bytes: int,
) -> DataFrame:
    """Replace each page's HTML with compressed ``blocks``, and add its ``part`` and host statistics."""
    # Each task has its own copy of this counter.
    occurrences = Counter()

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        salted_hashes = []
        for hash_value in batch["row_hash"].to_pylist():
            # Assign duplicate rows to parts round-robin. They are identical, so reordering on a retry is safe.
            salted_hashes.append(
                hash_value // 2
                + TaskContext.get().partitionId()
                + occurrences[hash_value]
            )
            occurrences[hash_value] += 1
        parsed_pages = (
            split_blocks(raw.decode(errors="replace"))
            for raw in to_bytes_list(Texts.of(batch[html]).arrow())
        )
        compress = zstandard.ZstdCompressor().compress
        blocks = [
            compress(
                json.dumps(page, ensure_ascii=False, separators=(",", ":")).encode()
            )
            for page in parsed_pages
        ]
        return {
            "blocks": blocks,
            "part": np.array(salted_hashes) % batch["parts"].to_numpy(),
        }

    row_hash = F.xxhash64(F.struct(*pages.columns).cast("string"))
    keyed_df = pages.withColumns({"host": url_host(url), "row_hash": row_hash})
    joined_df = skew_join(
        keyed_df,
        materialise(_compute_host_stats(keyed_df, html, boilerplate, part_bytes)),
        "host",
        "inner",
    )
    return with_computed_columns(
        joined_df, html, parse_batch, "blocks binary, part long"
    ).drop(html, "row_hash")


def _compute_host_stats(
    pages: DataFrame, html: str, boilerplate: BoilerplateConfig, part_bytes: int
) -> DataFrame:
    """Compute each host's number of ``parts`` and its page frequency thresholds, ``least`` and ``body_least``."""
    page_count = F.count("*")

    def compute_threshold(min_pages: int, percent: float) -> Column:
        return F.greatest(F.lit(max(min_pages, 2)), F.ceil(page_count * percent / 100))

    parts_by_size = F.ceil(
        F.sum(F.coalesce(F.octet_length(html), F.lit(0)).cast("long") + 64) / part_bytes
    )
    return pages.groupBy("host").agg(
        F.least(parts_by_size, page_count).alias("parts"),
        compute_threshold(boilerplate.min_pages, boilerplate.percent).alias("least"),
        compute_threshold(boilerplate.body_min_pages, boilerplate.body_percent).alias(
            "body_least"
        ),
    )


class _TokenStream(NamedTuple):
    """A part's blocks and flattened tokens, with each token's page index and each block's word positions."""

    blocks: list[Block]
    block_offsets: np.ndarray
    tokens: np.ndarray
    page: np.ndarray
    word_places: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, part: pa.Table) -> _TokenStream:
        pages = list(
            map(
                json.loads,
                map(
                    zstandard.ZstdDecompressor().decompress,
                    to_bytes_list(part["blocks"]),
                ),
            )
        )
        blocks = [Block(*block) for blocks in pages for block in blocks]
        words = Words.of(
            Texts.of(pa.array([block.text for block in blocks], pa.large_string())),
            NON_BLANK,
        )
        slot_markers = mix64(np.array([block.slot + 1 for block in blocks], np.uint64))
        sizes = words.counts + 2
        tokens = np.repeat(slot_markers, sizes)
        positions = concat_ranges(lengths_to_offsets(sizes)[:-1] + 1, words.counts)
        tokens[positions] = words.hashes()
        block_offsets = lengths_to_offsets(list(map(len, pages)))
        return cls(
            blocks,
            block_offsets,
            tokens,
            np.repeat(row_indices(block_offsets), sizes),
            positions,
            words.offsets,
        )

    def phrases(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the phrase starting at each token, and a mask of phrases that stay within one page."""
        hashes = window_hashes(
            np.append(self.tokens, np.zeros(width - 1, np.uint64)), width
        )
        return (
            hashes,
            self.page == np.append(self.page, np.full(width - 1, -1))[width - 1 :],
        )


class _PhraseCounts(NamedTuple):
    """Phrase fingerprints in ascending order, with the number of ``pages`` containing each."""

    phrases: np.ndarray
    pages: np.ndarray

    def pack(self) -> bytes:
        """Serialize the counts, using delta encoding and byte shuffling to improve compression."""
        values = np.column_stack([np.diff(self.phrases, prepend=0), self.pages])
        return zstandard.compress(values.view(np.uint8).T.tobytes())

    @classmethod
    def unpack(cls, packed: bytes) -> _PhraseCounts:
        values = (
            np.frombuffer(zstandard.decompress(packed), np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.int64)
        )
        return cls(np.cumsum(values[:, 0]), values[:, 1])

    @classmethod
    def read(cls, table: pa.Table) -> tuple[_PhraseCounts, np.ndarray]:
        """Return the concatenated counts from all rows, and the source row index of each entry."""
        unpacked = [cls.unpack(packed) for packed in to_bytes_list(table["counts"])]
        combined = cls(*map(np.concatenate, zip(np.zeros((2, 0), np.int64), *unpacked)))
        return combined, row_indices(
            lengths_to_offsets([len(counts.phrases) for counts in unpacked])
        )

    def packed_by(self, groups: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Return the distinct group keys and the packed counts for each. ``groups`` must be sorted ascending."""
        group_starts = np.flatnonzero(run_start_mask(groups))
        chunks = zip(*(np.split(column, group_starts)[1:] for column in self))
        return groups[group_starts], [_PhraseCounts(*chunk).pack() for chunk in chunks]


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FINGERPRINT_BITS)).view(np.int64)


def _hash_cells(
    part: pa.Table, hashes: np.ndarray, cells_per_bucket: int
) -> np.ndarray:
    """Map each hash to a sketch cell for comparison across a host's parts."""
    return (hashes % np.uint64(part["parts"][0].as_py() * cells_per_bucket)).view(
        np.int64
    )


def _pack_counts(part: pa.Table, counts: _PhraseCounts, buckets: np.ndarray) -> Columns:
    buckets, packed = counts.packed_by(buckets)
    return {
        "part": np.full(len(buckets), part["part"][0].as_py()),
        "bucket": buckets,
        "counts": packed,
    }


def _list_cells(part: pa.Table, width: int, cells_per_bucket: int) -> Columns:
    """Return the part's distinct sketch cells, each with a count of one. Single-part hosts need no sketch."""
    hashes, within_page = _TokenStream.of(
        part if part["parts"][0].as_py() > 1 else part[:0]
    ).phrases(width)
    cells = np.sort(_hash_cells(part, hashes[within_page], cells_per_bucket))
    cells = cells[run_start_mask(cells)]
    return _pack_counts(
        part, _PhraseCounts(cells, np.ones_like(cells)), cells // cells_per_bucket
    )


def _count_phrases(
    part: pa.Table, shared_cells: pa.Table, width: int, cells_per_bucket: int
) -> Columns:
    """Count the part's distinct pages for each phrase that may appear on more than one of the host's pages."""
    stream = _TokenStream.of(part)
    # Terminate the part with a unique sentinel that sorts first.
    symbols = np.append(
        pa.array(stream.tokens).dictionary_encode().indices.to_numpy(), -1
    )
    suffix_array, lcp = (array[1:] for array in sort_by_doubling(symbols))
    is_new_phrase = lcp < width
    hashes, within_page = stream.phrases(width)
    phrase_page_keys = np.sort(
        ((np.cumsum(is_new_phrase) - 1) * len(part) + stream.page[suffix_array])[
            within_page[suffix_array]
        ]
    )
    page_counts = np.bincount(
        phrase_page_keys[run_start_mask(phrase_page_keys)] // len(part),
        minlength=is_new_phrase.sum(),
    )
    hashes = hashes[suffix_array[is_new_phrase]]
    in_shared_cell = pc.is_in(
        _hash_cells(part, hashes, cells_per_bucket),
        pa.array(_PhraseCounts.read(shared_cells)[0].phrases),
    )
    is_candidate = page_counts + in_shared_cell.to_numpy(zero_copy_only=False) > 1

    buckets = _hash_cells(part, hashes[is_candidate], 1)
    phrases = _fingerprints(hashes[is_candidate])
    order = np.lexsort((phrases, buckets))
    return _pack_counts(
        part,
        _PhraseCounts(phrases[order], page_counts[is_candidate][order]),
        buckets[order],
    )


def _sum_bucket_counts(bucket: pa.Table) -> Columns:
    """Sum a bucket's counts across the host, and return totals above one for each part that contributed to them."""
    counts, source_rows = _PhraseCounts.read(bucket)
    phrase_ids = pa.array(counts.phrases).dictionary_encode().indices.to_numpy()
    totals = np.bincount(phrase_ids, counts.pages).astype(np.int64)[phrase_ids]
    part_rows, packed = _PhraseCounts(
        counts.phrases[totals > 1], totals[totals > 1]
    ).packed_by(source_rows[totals > 1])
    return {"part": bucket["part"].take(part_rows), "counts": packed}


def _strip_boilerplate(
    part: pa.Table, totals: pa.Table, boilerplate: BoilerplateConfig
) -> Columns:
    stream, (phrase_counts, _) = _TokenStream.of(part), _PhraseCounts.read(totals)
    blocks = iter(stream.blocks)
    block_stats = _measure_repetition(stream, phrase_counts, boilerplate)
    block_counts = np.diff(stream.block_offsets).tolist()
    texts = []
    repeated_counts = []
    for n_blocks, *thresholds in zip(
        block_counts, part["least"].to_pylist(), part["body_least"].to_pylist()
    ):
        page_blocks = list(islice(blocks, n_blocks))
        selected, n_repeated = select_article_blocks(
            page_blocks, list(islice(block_stats, n_blocks)), *thresholds
        )
        texts.append("\n".join(page_blocks[i].text for i in selected))
        repeated_counts.append(n_repeated)
    return {"text": texts, "n_blocks": block_counts, "n_repeated": repeated_counts}


def _measure_repetition(
    stream: _TokenStream, phrase_counts: _PhraseCounts, boilerplate: BoilerplateConfig
) -> Iterator[BlockRepetition]:
    """Compute per-block repetition statistics. A word's page frequency is the maximum over phrases covering it."""
    hashes, within_page = stream.phrases(boilerplate.min_tokens)
    match_indices = (
        pc.index_in(_fingerprints(hashes), pa.array(phrase_counts.phrases))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero(within_page & (match_indices >= 0))
    token_freqs = np.ones(len(stream.tokens), np.int64)
    phrase_freqs = phrase_counts.pages[match_indices[positions]]
    for shift in range(boilerplate.min_tokens):
        token_freqs[positions + shift] = np.maximum(
            token_freqs[positions + shift], phrase_freqs
        )
    token_freqs = token_freqs[stream.word_places]
    offsets = stream.word_offsets
    word_counts = np.diff(offsets)
    radix = token_freqs.max(initial=0) + 1
    min_covered_words = np.maximum(
        -(-word_counts * boilerplate.covered_percent // 100), 1
    )
    block_freqs = (
        np.sort(row_indices(offsets) * radix + token_freqs)[
            offsets[1:] - min_covered_words
        ]
        % radix
    )
    return map(
        BlockRepetition,
        word_counts.tolist(),
        row_sums(1 / token_freqs, offsets, np.float64).tolist(),
        block_freqs.tolist(),
    )
