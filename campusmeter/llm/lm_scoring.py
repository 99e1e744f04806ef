"""Score documents with a context-mixing model and a unigram baseline, both trained on the corpus itself."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import run_start_mask, lengths_to_offsets, row_sums, mix64
from campusmeter.llm.context_mixing import (
    BLOCK_EVENTS,
    EventBitsLookup,
    Mixer,
    compute_block_bits,
    count_contexts,
    compute_event_bits,
    extract_events,
    fit_mixer,
)
from campusmeter.llm.frames import (
    CHUNK_BYTES,
    AliasedTable,
    Columns,
    schema_ddl,
    to_list_array,
    map_batches,
    map_cells,
    pack_by_address,
    iter_chunks,
    flatten_lists,
)
from campusmeter.llm.texts import NON_BLANK, Texts, Words, to_bytes_list, factorize
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

# A task merges its buffered counts at this size, and flushes them if the buffer is still over half full.
_PENDING_COUNTS = 1 << 21

# Scoring holds several 64-bit values per input byte, so it uses smaller chunks than other operators.
_SCORED_BYTES = CHUNK_BYTES // 4

# (kind, values, counts), where kind is "word" or "event".
_CountBatch = tuple[str, pa.Array, np.ndarray]

_PACKED_COUNTS_SCHEMA = (
    "address long, word array<binary>, event array<long>, count array<long>"
)
_PARTIAL_SCORES_SCHEMA = (
    "n_words long, n_common long, log_counts double, rare array<binary>, "
    "bits double, events array<long>, block long, n_bytes long"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of each ``event`` and ``word``, and the bytes seen after each context.

    Totals include one end token per document.
    """

    mixer: Mixer
    contexts: DataFrame
    events: DataFrame
    vocabulary: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, *, text: str = "text") -> LanguageModel:
    """Train a model on the full texts in a single scan, with exact counts for every word and context.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null texts are
    treated as empty, duplicate rows are all counted, and other columns are ignored. Empty input
    produces a model with an empty vocabulary and a cost of eight bits per byte.
    """
    aliased = AliasedTable(docs)
    texts_df = aliased.rows.selectExpr(f"{aliased[text]} AS text")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled_df = map_batches(
        texts_df,
        lambda batches: _emit_partial_counts(batches, num_partitions),
        _PACKED_COUNTS_SCHEMA,
    ).repartition(num_partitions, "address")
    partial_counts_df = map_batches(
        shuffled_df, _reduce_partial_counts, "word binary, event long, count long"
    )
    counts_df = materialise(
        partial_counts_df.groupBy("word", "event").agg(F.sum("count").alias("count"))
    )
    tokens_df = counts_df.filter("event IS NULL")
    totals = tokens_df.selectExpr(
        "sum(if(length(word) = 0, count, 0))", "sum(count)", "count(*)"
    ).first()
    events_df = counts_df.filter("event IS NOT NULL").select("event", "count")
    contexts_df = materialise(count_contexts(events_df))
    vocabulary_df = tokens_df.filter("length(word) > 0").select("word", "count")
    return LanguageModel(
        fit_mixer(events_df, contexts_df),
        contexts_df,
        events_df,
        vocabulary_df,
        *(total or 0 for total in totals),
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    common_words: int = 1 << 21,
    common_events: int = 1 << 21,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``bits_per_byte`` for each row.

    ``score`` is the mixer's log10 probability of the text's tokens, encoded as bytes with one separator
    each. ``bits_per_byte`` is the corresponding cost per encoded byte; lower values mean the text is
    more similar to the training data or to its own earlier passages.
    ``base_score`` is the log10 probability under add-one smoothed token counts, with one extra count
    for the unknown token. ``n_known`` counts the tokens seen in training.

    Short words with a training frequency of at least 1 / ``common_words`` are broadcast, which caps the
    lookup table at ``common_words`` entries. All other word counts are fetched by a join, so none is lost.
    Likewise, bit costs are broadcast for at most ``common_events`` of the most frequent events (bytes in
    context), and computed by a join for the rest, including unseen events. Neither limit affects scores.

    A null or empty text is scored as just the end token, and long texts are not truncated. Rows are scored
    independently, even with null or duplicate ids. Empty input returns no rows. Other columns are ignored.
    """
    aliased = AliasedTable(docs)
    sc = docs.sparkSession.sparkContext
    is_common = (F.col("count") >= -(-model.tokens // common_words)) & (
        F.length("word") <= 32
    )
    broadcast_words = sc.broadcast(model.vocabulary.filter(is_common).toArrow())
    broadcast_bits = sc.broadcast(_common_event_bits(model, common_events))

    def compute_partial_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        bits_lookup = EventBitsLookup(*broadcast_bits.value)
        n_rare_events = 0
        count_by_word = dict(
            zip(
                to_bytes_list(broadcast_words.value["word"]),
                broadcast_words.value["count"].to_numpy().tolist(),
            )
        )
        for chunk in iter_chunks(batches, "text", _SCORED_BYTES):
            words = _split_words(chunk)
            word_ids, vocabulary = factorize(words.spellings)
            counts = np.fromiter(
                map(count_by_word.get, to_bytes_list(vocabulary), repeat(0)),
                np.int64,
                len(vocabulary),
            )
            is_rare = (counts == 0)[word_ids]
            n_rare = row_sums(is_rare, words.offsets)
            events, offsets = extract_events(words)
            bits = bits_lookup.bits(events)
            rare_event_indices = np.flatnonzero(np.isnan(bits))
            bits[rare_event_indices] = 0
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_common": words.counts - n_rare,
                "log_counts": row_sums(
                    np.log10(counts + 1)[word_ids], words.offsets, np.float64
                ),
                "rare": to_list_array(
                    vocabulary.take(word_ids[is_rare]), lengths_to_offsets(n_rare)
                ),
                "bits": row_sums(bits, offsets, np.float64),
                "events": to_list_array(
                    events[rare_event_indices].view(np.int64),
                    np.searchsorted(rare_event_indices, offsets),
                ),
                "block": np.full(len(chunk), n_rare_events // BLOCK_EVENTS),
                "n_bytes": np.diff(offsets),
            }
            n_rare_events += len(rare_event_indices)

    texts_df = aliased.pick(doc_id=doc_id, text=text)
    scored_df = map_batches(
        texts_df,
        compute_partial_scores,
        f"{schema_ddl(texts_df, 'doc_id')}, {_PARTIAL_SCORES_SCHEMA}",
    )
    block_id = F.expr("shiftleft(bigint(spark_partition_id()), 32) + block")
    partial_df = materialise(
        scored_df.withColumns(
            {"row": F.monotonically_increasing_id(), "block": block_id}
        )
    )
    rare_counts_df = skew_join(
        partial_df.select("row", F.explode("rare").alias("word")),
        model.vocabulary,
        "word",
        "inner",
    )
    rare_totals_df = rare_counts_df.groupBy("row").agg(
        F.expr("count(*) AS n_rare"), F.expr("sum(log10(count + 1)) AS log_rare")
    )
    rare_bits_df = _rare_event_bits(
        partial_df.filter("size(events) > 0").select("row", "block", "events"), model
    )

    total_bits = F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))
    n_tokens = F.col("n_words") + 1
    log_numerator = (
        F.col("log_counts")
        + F.coalesce("log_rare", F.lit(0.0))
        + log10(model.documents + 1)
    )
    return (
        partial_df.join(rare_totals_df, "row", "left")
        .join(rare_bits_df, "row", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_common")
                + F.coalesce("n_rare", F.lit(0))
                + int(model.documents > 0)
            ).alias("n_known"),
            (
                log_numerator
                - n_tokens * log10(model.tokens + model.distinct_tokens + 1)
            ).alias("base_score"),
            (-total_bits * log10(2)).alias("score"),
            (total_bits / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _common_event_bits(
    model: LanguageModel, max_events: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_events`` of the most frequent training events, sorted by event, and their bit costs.

    Events with the same count are either all included or all excluded.
    """
    histogram = (
        model.events.groupBy("count")
        .agg(F.expr("count(*) AS events"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cutoff_count = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["events"].to_numpy()) > max_events]
        .max(initial=0)
    )
    common_df = model.events.filter(F.col("count") > int(cutoff_count))
    event_bits = (
        compute_event_bits(common_df, model.contexts, model.mixer)
        .toArrow()
        .sort_by("event")
    )
    return event_bits["event"].to_numpy(), event_bits["bits"].to_numpy()


def _rare_event_bits(rare_events_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``rare_bits``, the total cost of the ``events`` in each ``row``, summed locally per ``block``."""

    def sum_bits_per_row(
        block_bits: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        events, first_indices = np.unique(
            flatten_lists(block_bits["events"]), return_index=True
        )
        bits = flatten_lists(block_bits["bits"])[first_indices]
        for batch in batches:
            batch_events, inverse = np.unique(
                flatten_lists(batch["events"]), return_inverse=True
            )
            batch_bits = bits[np.searchsorted(events, batch_events)][inverse]
            sizes = pc.list_value_length(batch["events"])
            yield {
                "row": batch["row"],
                "rare_bits": row_sums(
                    batch_bits, lengths_to_offsets(sizes.to_numpy()), np.float64
                ),
            }

    block_bits_df = compute_block_bits(
        rare_events_df, model.contexts, model.mixer
    ).withColumn("visitor", F.lit(False))
    combined_df = block_bits_df.unionByName(
        rare_events_df.withColumn("visitor", F.lit(True)), allowMissingColumns=True
    )
    return map_cells(
        combined_df.withColumnRenamed("block", "cell"),
        sum_bits_per_row,
        "row long, rare_bits double",
    )


def _split_words(chunk: pa.RecordBatch) -> Words:
    return Words.of(Texts.of(chunk["text"]).lower(), NON_BLANK)


def _emit_partial_counts(
    batches: Iterable[pa.RecordBatch], num_partitions: int
) -> Iterator[Columns]:
    """Yield a partition's word and event counts, packed by shuffle address. The end token is the empty word."""

    def count_chunks() -> Iterator[_CountBatch]:
        for chunk in iter_chunks(batches, "text"):
            words = _split_words(chunk)
            word_ids, vocabulary = factorize(words.spellings)
            events, counts = np.unique(
                extract_events(words)[0].view(np.int64), return_counts=True
            )
            yield "word", pa.array([b""]), np.array([len(chunk)])
            yield "word", vocabulary.cast(pa.binary()), np.bincount(word_ids)
            yield "event", pa.array(events), counts

    for kind, values, counts in _combine_counts(count_chunks()):
        if kind == "word":
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, to_bytes_list(values)),
                np.uint64,
                len(values),
            )
        else:
            hashes = mix64(values.to_numpy().view(np.uint64))
        # Addresses are hash-partitioned, so use several per partition to balance the load.
        yield pack_by_address(
            hashes % np.uint64(8 * num_partitions), **{kind: values, "count": counts}
        )


def _reduce_partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    def unpack_counts() -> Iterator[_CountBatch]:
        for batch in batches:
            for kind in ("word", "event"):
                kind_rows = batch.filter(batch[kind].is_valid())
                yield kind, kind_rows[kind].flatten(), flatten_lists(kind_rows["count"])

    return (
        {kind: values, "count": counts}
        for kind, values, counts in _combine_counts(unpack_counts())
    )


def _combine_counts(pieces: Iterable[_CountBatch]) -> Iterator[_CountBatch]:
    """Partially aggregate counts by value in bounded memory. A value may appear in several output batches."""
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    for batch in pieces:
        kind, values, _ = batch
        buffers[kind].append(batch)
        buffer_sizes[kind] += len(values)
        if buffer_sizes[kind] >= _PENDING_COUNTS:
            buffers[kind] = [_merge_count_batches(buffers[kind])]
            buffer_sizes[kind] = len(buffers[kind][0][1])
            if 2 * buffer_sizes[kind] > _PENDING_COUNTS:
                buffer_sizes[kind] = 0
                yield from buffers.pop(kind)
    yield from map(_merge_count_batches, buffers.values())


def _merge_count_batches(pieces: list[_CountBatch]) -> _CountBatch:
    (kind, *_), values, counts = zip(*pieces)
    values = pa.concat_arrays(values)
    counts = np.concatenate(counts)
    if kind == "word":
        encoded = values.dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), counts)
        return kind, encoded.dictionary, totals
    # Events arrive in sorted runs, so a stable sort only has to merge them.
    order = np.argsort(values.to_numpy(), kind="stable")
    starts = np.flatnonzero(run_start_mask(values.to_numpy()[order]))
    return kind, values.take(order[starts]), np.add.reduceat(counts[order], starts)
