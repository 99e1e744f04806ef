"""Benchmark decontamination: detect documents that contain most of a benchmark item, in any order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    run_start_mask,
    merge_spans,
    lengths_to_offsets,
    row_indices_at,
    concat_ranges,
    window_hashes,
)
from campusmeter.llm.bloom import (
    bloom_left_join,
    build_bloom_filter,
    probe_bloom_filter,
)
from campusmeter.llm.frames import (
    ROW_KEY,
    AliasedTable,
    Columns,
    to_list_array,
    map_batches,
    row_key,
    iter_chunks,
)
from campusmeter.llm.texts import ALPHANUMERIC, Texts, Words
from campusmeter.llm.tiling import greedy_tiles
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

_TILES = "array<struct<item_word: long, doc_word: long, length: long>>"


@dataclass(frozen=True)
class OverlapThreshold:
    """A document leaks an item if matches of ``min_words`` or more cover at least ``percent`` of the item's words."""

    min_words: int = 4
    percent: int = 50

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "min_words must be at least 1, and percent between 1 and 100"
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold = OverlapThreshold(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the leak count ``n_items``, and the top match's ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be any size. Words are alphanumeric runs
    with A-Z lowercased, so matching ignores punctuation and formatting. A *seed* is an n-gram of
    ``min_words`` words. Documents and items are joined on seeds, and each pair is aligned by greedy
    string tiling: longest match first, using no word twice. Tiles may occur anywhere, so reordered and
    interrupted copies count in full. Only the document spans that contain a seed are shuffled.

    The last three columns are null for clean documents; ties on coverage go to the smallest item id.
    Texts that are null, empty or shorter than a seed match nothing, on either side, and long texts are
    not truncated. Rows with null or duplicate ids, and duplicate rows, are each flagged individually;
    duplicate items count once. Empty input returns no rows, and an empty benchmark flags nothing.
    Other columns are preserved, unless an added column has the same name.
    """
    aliased_docs = AliasedTable(docs)
    aliased_benchmark = AliasedTable(benchmark)
    keyed_df = aliased_docs.rows.withColumns(
        row_key(aliased_docs[doc_id], aliased_docs[text])
    )
    items_df = aliased_benchmark.rows.selectExpr(
        f"{aliased_benchmark['item_id']} AS item_id",
        f"{aliased_benchmark['text']} AS text",
    ).distinct()
    leaks_df = _find_leaks(
        keyed_df.selectExpr(*ROW_KEY, f"{aliased_docs[text]} AS text"),
        items_df,
        overlap,
    )
    top_match = F.min(
        F.struct((-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles")
    )
    summary_df = materialise(
        leaks_df.groupBy(*ROW_KEY).agg(
            F.count("*").alias("leaks"), top_match.alias("worst")
        )
    )
    added_columns = {
        "contaminated": F.isnotnull("leaks"),
        "n_items": F.coalesce("leaks", F.lit(0)),
        **{name: F.col("worst")[name] for name in ("item_id", "coverage", "tiles")},
    }
    return aliased_docs.restore(
        bloom_left_join(keyed_df, summary_df, ROW_KEY).withColumns(added_columns),
        *added_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold = OverlapThreshold(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving the input schema."""
    aliased_docs = AliasedTable(docs)
    flagged_df = flag_contamination(
        aliased_docs.rows,
        benchmark,
        overlap,
        doc_id=aliased_docs[doc_id],
        text=aliased_docs[text],
    )
    return aliased_docs.restore(flagged_df.filter("NOT contaminated"))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    """Return the (document key, ``item_id``) pairs that meet the threshold, with their ``coverage`` and ``tiles``."""
    id_field = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    extract_features = partial(_extract_item_features, width=overlap.min_words)
    features_df = map_batches(
        benchmark,
        extract_features,
        f"{id_field}, pattern array<long>, seeds array<long>",
    )
    items_df = materialise(
        features_df.withColumn("item", F.monotonically_increasing_id())
    )

    seeds_df = items_df.selectExpr("explode(seeds) AS seed")
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(seeds_df, F.col("seed"))
    )
    extract_excerpts = partial(
        _extract_excerpts, width=overlap.min_words, seed_filter=seed_filter
    )
    excerpts_df = materialise(
        map_batches(
            docs,
            extract_excerpts,
            "id long, mark int, seeds array<long>, words array<long>, places array<long>",
        )
    )
    doc_seeds_df = excerpts_df.select(
        *ROW_KEY, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    seed_matches_df = skew_join(
        doc_seeds_df, _index_seeds(items_df, doc_seeds_df, overlap), "seed", "inner"
    )
    candidates_df = materialise(seed_matches_df.select(*ROW_KEY, "item").distinct())
    with_items_df = skew_join(
        candidates_df, items_df.select("item", "item_id", "pattern"), "item", "inner"
    )
    with_excerpts_df = with_items_df.join(
        excerpts_df.drop("seeds").dropDuplicates(ROW_KEY), ROW_KEY
    )
    schema = f"id long, mark int, {id_field}, coverage double, tiles {_TILES}"
    return map_batches(with_excerpts_df, partial(_tile_pairs, overlap=overlap), schema)


def _compute_seeds(
    column: pa.Array, width: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their hashes and the seed starting at each word, including seeds that cross text boundaries."""
    words = Words.of(Texts.of(column).lower(), ALPHANUMERIC)
    hashes = words.hashes()
    return words, hashes.view(np.int64), window_hashes(hashes, width).view(np.int64)


def _extract_item_features(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        words, hashes, seeds = _compute_seeds(chunk["text"], width)
        counts = np.maximum(words.counts - width + 1, 0)
        yield {
            "item_id": chunk["item_id"],
            "pattern": to_list_array(hashes, words.offsets),
            "seeds": to_list_array(
                seeds[concat_ranges(words.offsets[:-1], counts)],
                lengths_to_offsets(counts),
            ),
        }


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], width: int, seed_filter: Broadcast
) -> Iterator[Columns]:
    """Yield each document's words covered by a Bloom filter hit, with their positions. A 0 terminates each span."""
    for chunk in iter_chunks(batches, "text"):
        words, hashes, seeds = _compute_seeds(chunk["text"], width)
        hits = probe_bloom_filter(seed_filter.value, seeds)
        hits = hits[
            hits + width <= words.offsets[row_indices_at(words.offsets, hits) + 1]
        ]
        hit_rows = row_indices_at(words.offsets, hits)
        first_hits = np.flatnonzero(run_start_mask(hit_rows))

        # Pad each text by one word so that spans from adjacent texts are never merged.
        padded_offsets = lengths_to_offsets(words.counts + 1)
        starts, ends = merge_spans(hits + hit_rows, hits + hit_rows + width)
        padded_positions = concat_ranges(starts, ends - starts + 1)
        word_rows = row_indices_at(padded_offsets, padded_positions)
        excerpt_hashes = hashes.take(padded_positions - word_rows, mode="clip")
        excerpt_hashes[lengths_to_offsets(ends - starts + 1)[1:] - 1] = 0
        excerpt_offsets = np.append(
            np.flatnonzero(run_start_mask(word_rows)), len(word_rows)
        )
        yield {
            "seeds": to_list_array(seeds[hits], np.append(first_hits, len(hits))),
            "words": to_list_array(excerpt_hashes, excerpt_offsets),
            "places": to_list_array(
                padded_positions - padded_offsets[word_rows], excerpt_offsets
            ),
            **{name: chunk[name].take(hit_rows[first_hits]) for name in ROW_KEY},
        }


def _index_seeds(
    items: DataFrame, doc_seeds: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    """Build an inverted index with enough seeds per ``item`` that any document leaking it must contain one.

    This is prefix filtering: seeds are pruned, starting with those that generate the most candidate pairs,
    as long as the pruned seeds together cover too few words to meet the threshold. This prevents shared
    instructions and boilerplate from causing a join explosion.
    """
    required_words = F.ceil(
        F.size("pattern").cast("long") * overlap.percent / 100
    ).alias("needed")
    item_seeds_df = items.select(
        "item", required_words, F.posexplode("seeds").alias("place", "seed")
    )
    seed_counts_df = item_seeds_df.groupBy("seed").agg(F.count("*").alias("holders"))
    costs_df = seed_counts_df.join(
        doc_seeds.groupBy("seed").count(), "seed"
    ).selectExpr("seed", "holders * count AS cost")
    matched_seeds_df = materialise(skew_join(item_seeds_df, costs_df, "seed", "inner"))

    cost_key = F.struct("cost", "seed")
    words_df = matched_seeds_df.withColumn(
        "word", F.explode(F.sequence("place", F.col("place") + overlap.min_words - 1))
    )
    max_costs_df = words_df.groupBy("item", "needed", "word").agg(
        F.max(cost_key).alias("cutoff")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("cutoff")))
    cutoffs_df = (
        max_costs_df.withColumn("rank", rank)
        .filter("rank = needed")
        .select("item", "cutoff")
    )
    return materialise(
        matched_seeds_df.join(cutoffs_df, "item")
        .filter(cost_key <= F.col("cutoff"))
        .select("seed", "item")
        .distinct()
    )


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], overlap: OverlapThreshold
) -> Iterator[Columns]:
    for batch in batches:
        leak_indices, coverages, tilings = [], [], []
        for row_idx, (pattern, words, positions) in enumerate(
            zip(batch["pattern"], batch["words"], batch["places"])
        ):
            pattern, words, positions = (
                scalar.values.to_numpy().tolist()
                for scalar in (pattern, words, positions)
            )
            tiles = greedy_tiles(pattern, words, overlap.min_words)
            covered_words = sum(length for _, _, length in tiles)
            if 100 * covered_words >= overlap.percent * len(pattern):
                leak_indices.append(row_idx)
                coverages.append(covered_words / len(pattern))
                tilings.append(
                    [
                        (item_start, positions[excerpt_start], length)
                        for item_start, excerpt_start, length in sorted(tiles)
                    ]
                )
        leak_keys = batch.select([*ROW_KEY, "item_id"]).take(
            pa.array(leak_indices, pa.int64())
        )
        yield {
            "coverage": coverages,
            "tiles": tilings,
            **dict(zip(leak_keys.schema.names, leak_keys.columns)),
        }
