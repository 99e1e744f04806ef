"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

Each byte is coded as eight bits. For each bit, contexts of several orders provide exact counts of
the zeros and ones that followed them. Where a text repeats itself, a *match model* also predicts
the bit that followed the previous occurrence. Two gates each select a weight set, the summed
weights mix these predictions, and an adaptive probability map (APM) refines the result.

A byte's probability depends only on its *event*: the byte and its context, packed into 64 bits.
Spark can therefore count events over the whole corpus and evaluate each distinct event once.
The counts are a DataFrame that grows with the corpus. Each task receives only the contexts its events need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    row_indices_at,
    concat_ranges,
    row_sums,
    mix64,
)
from campusmeter.llm.frames import (
    Columns,
    coalesce_batches,
    to_list_array,
    map_batches,
    pack_by_address,
    flatten_lists,
)
from campusmeter.llm.texts import Words

# Event layout: the lowest byte is the target byte, and the next six are its history. Beyond _ACROSS_WORDS bytes,
# history is truncated at the separator before the word. The top byte encodes the alphabet of the text so far.
_HISTORY = 6
_ACROSS_WORDS = 3

# A word preceded by the same _MATCH_BYTES bytes as an earlier word in the same text is predicted to repeat that word.
# While the match holds, a marker (invalid in UTF-8) and the predicted byte replace the two oldest history bytes.
_MATCH_BYTES = 16
_MATCH_MARKER = 0xFF
_MATCH_LOG_ODDS = 4

# Each predictor's order (bytes of history) and whether it uses the alphabet code.
_PREDICTORS = ((1, False), (2, True), (3, True), (4, True), (6, False))

# A context is an event masked to the bytes a predictor uses, with the predictor index in place of the target byte.
_CONTEXT_MASKS = np.array(
    [
        256 ** (order + 1) - 256 | 255 * uses_alphabet << 56
        for order, uses_alphabet in _PREDICTORS
    ],
    np.uint64,
)

# Partition events by these four history bytes, so that each higher-order context is sent to only one partition.
_PARTITION_MASK = 0xFFFFFFFF00

# Bucket boundaries for the context counts used in gating, and the maximum number of weight sets per gate.
_EVIDENCE_STEPS = (1, 2, 4, 16, 128)
_NUM_WEIGHT_SETS = 8 + 8 * (len(_EVIDENCE_STEPS) + 1) ** 2

# Log-odds are clipped to this magnitude. The APM has an interpolation knot at every integer in that range.
_MAX_LOG_ODDS = 12
_KNOTS = 2 * _MAX_LOG_ODDS + 2

_PRIOR_COUNT = np.float32(0.2)
_WEIGHT_RATE = 0.03
_REFINEMENT_RATE = 0.06
_EVENTS_PER_STEP = 256
_EVENTS_PER_SHARE = 1 << 17
_EVENT_BATCH_SIZE = 4096
_CACHE_BITS = 21

# Texts are grouped into blocks of about this many events for code length lookups.
BLOCK_EVENTS = 1 << 19


class Mixer(NamedTuple):
    """The gated weights and APM that convert a bit's context counts into a probability."""

    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        """Return a mixer with uniform predictor weights, zero bias and match weights, and no APM correction."""
        weights = np.zeros((2 * _NUM_WEIGHT_SETS, len(_PREDICTORS) + 2), np.float32)
        weights[:_NUM_WEIGHT_SETS, :-2] = 1 / len(_PREDICTORS)
        return cls(weights, np.zeros(256 * _KNOTS, np.float32))


class _Prediction(NamedTuple):
    """Model outputs for a batch of bits, plus the intermediate values needed to compute gradients."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray


def extract_events(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return events and per-text offsets. Each text is coded with a space after every word and a final line feed."""
    lengths = words.spellings.lengths + 1
    text_lengths = row_sums(lengths, words.offsets) + 1
    # Left-pad each text with line feeds so its history never includes the previous text. Padding yields no events.
    stream_offsets = 7 + lengths_to_offsets(text_lengths + _ACROSS_WORDS)
    padding = (stream_offsets[:-1, None] + np.arange(_ACROSS_WORDS)).ravel()
    spaces = (
        7
        + _ACROSS_WORDS
        + lengths_to_offsets(lengths)[1:]
        - 1
        + row_indices(words.offsets) * (_ACROSS_WORDS + 1)
    )
    stream = np.full(stream_offsets[-1], ord("\n"), np.uint8)
    is_word_byte = np.ones(stream_offsets[-1], bool)
    is_word_byte[:7] = is_word_byte[padding] = is_word_byte[spaces] = is_word_byte[
        stream_offsets[1:] - 1
    ] = False
    stream[spaces], stream[is_word_byte] = ord(" "), words.spellings.data

    size = len(stream) - 7
    in_word = np.ones(size, bool)
    history_lengths = np.full(size, _ACROSS_WORDS, np.uint8)
    for lag in range(1, _HISTORY):
        in_word &= is_word_byte[7 - lag : -lag]
        if lag >= _ACROSS_WORDS:
            history_lengths += in_word
    masks = np.array([2 ** (8 * (count + 1)) - 1 for count in range(8)], np.uint64)
    events = np.ndarray(size, ">u8", stream, strides=1) & masks[history_lengths]
    events.view(np.uint8)[7::8] = _alphabet_codes(stream, stream_offsets)[6:-1]
    events = np.delete(events, padding - 7)
    offsets = lengths_to_offsets(text_lengths)

    event_bytes = events.view(np.uint8).reshape(-1, 8)
    token_offsets = lengths_to_offsets(np.insert(lengths, words.offsets[1:], 1))
    matched, expected = _predict_match_bytes(event_bytes[:, 0], token_offsets, offsets)
    event_bytes[matched, 6], event_bytes[matched, 5] = _MATCH_MARKER, expected
    return events, offsets


def _predict_match_bytes(
    data: np.ndarray, token_offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the match model predicts a byte, and the predicted bytes.

    Predictions depend only on earlier bytes of the same text, so next-byte probabilities still sum to one.
    """
    stream = np.append(data, np.zeros(8, np.uint8))
    text_idx = row_indices(np.searchsorted(token_offsets, text_offsets))
    token_idx = np.flatnonzero(
        token_offsets[:-1] - text_offsets[text_idx] >= _MATCH_BYTES
    )
    starts = token_offsets[token_idx]
    windows = np.ndarray(len(data), np.uint64, stream, strides=1)
    keys = text_idx[token_idx].view(np.uint64)
    for lag in range(8, _MATCH_BYTES + 1, 8):
        keys = mix64(keys) + windows[starts - lag]

    # Duplicate keys are rare, and only they need a stable sort.
    sorted_keys = np.sort(keys)
    duplicates = np.flatnonzero(
        pc.is_in(keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]))
    )
    duplicates = duplicates[np.argsort(keys[duplicates], kind="stable")]
    pair_idx = np.flatnonzero(keys[duplicates[1:]] == keys[duplicates[:-1]])
    earlier = duplicates[pair_idx]
    later = duplicates[pair_idx + 1]

    lengths = token_offsets[token_idx[later] + 1] - starts[later]
    positions = concat_ranges(starts[later], lengths)
    expected = stream[concat_ranges(starts[earlier], lengths)]
    cum_mismatches = lengths_to_offsets(stream[positions] != expected)
    prefix_matches = cum_mismatches[:-1] == np.repeat(
        cum_mismatches[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return positions[prefix_matches], expected[prefix_matches]


def _alphabet_codes(stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each text's running maximum non-ASCII character to one byte, a language proxy that stabilises quickly."""
    positions = np.flatnonzero(stream[:-1] >= 0xC0) + 1
    characters = stream[positions - 1].astype(np.int64) << 8 | stream[positions]
    positions = np.append(positions, offsets[:-1])
    characters = np.append(characters, np.zeros_like(offsets[:-1]))
    order = np.argsort(positions, kind="stable")
    running_max = (
        np.maximum.accumulate(
            row_indices_at(offsets, positions[order]) << 16 | characters[order]
        )
        & 0xFFFF
    )
    run_lengths = np.diff(positions[order], prepend=0, append=len(stream))
    return np.repeat(np.append(0, running_max % 251).astype(np.uint8), run_lengths)


def count_contexts(events: DataFrame) -> DataFrame:
    """Aggregate distinct ``event`` rows and their ``count`` into one row per ``context`` with its ``followers``.

    Each follower packs a next byte in the low 8 bits and its count in the rest. A context has at most 256.
    """
    exploded_df = events.select(
        _explode_contexts(), F.col("event").bitwiseAND(255).alias("byte"), "count"
    )
    totals_df = exploded_df.groupBy("context", "byte").agg(
        F.sum("count").alias("count")
    )
    return totals_df.groupBy("context").agg(
        F.expr("collect_list(shiftleft(count, 8) | byte) AS followers")
    )


def fit_mixer(events: DataFrame, contexts: DataFrame) -> Mixer:
    """Train a mixer on distinct ``event`` rows with their ``count``, and on their ``count_contexts`` output.

    The weights and the APM are learned online: the events are partitioned, a model is trained on
    each partition in a deterministic order, and the parameters are averaged. The result does not
    depend on how the input corpus is partitioned.
    """

    def fit_partition(partition: pa.Table, counts: np.ndarray) -> pa.Table:
        local_model = _learn_online(
            counts,
            partition["event"].to_numpy().view(np.uint64),
            partition["count"].to_numpy(),
        )
        values = np.append(local_model.weights, local_model.refinements).astype(float)
        return pa.table({"position": np.arange(len(values)), "value": values})

    parameters_df = _map_event_partitions(
        events, contexts, fit_partition, "position long, value double"
    )
    averages = (
        parameters_df.groupBy("position")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    model = Mixer.untrained()
    if not len(averages):
        return model
    weights, refinements = np.split(
        averages["value"].to_numpy().astype(np.float32), [model.weights.size]
    )
    return Mixer(weights.reshape(model.weights.shape), refinements)


def compute_event_bits(
    events: DataFrame, contexts: DataFrame, model: Mixer
) -> DataFrame:
    """Return each ``event`` with its code length in ``bits``. The events are scanned several times."""

    def score_partition(partition: pa.Table, counts: np.ndarray) -> pa.Table:
        code_lengths = _code_lengths(
            model, partition["event"].to_numpy().view(np.uint64), counts
        )
        return pa.table({"event": partition["event"], "bits": code_lengths})

    return _map_event_partitions(
        events.select("event"), contexts, score_partition, "event long, bits float"
    )


def compute_block_bits(
    texts: DataFrame, contexts: DataFrame, model: Mixer
) -> DataFrame:
    """Return parallel ``events`` and ``bits`` arrays that together cover all events in each ``block`` of texts.

    Events are deduplicated within a block before the shuffle, so no event becomes a hot key. The texts are
    scanned several times.
    """
    (total_events,) = texts.selectExpr("sum(size(events))").first()
    num_partitions = (total_events or 0) // (2 * _EVENTS_PER_SHARE) + 1

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in coalesce_batches(batches, 8 * BLOCK_EVENTS):
            for block in pc.unique(rows["block"]).to_pylist():
                events = _distinct(
                    flatten_lists(rows["events"].filter(pc.equal(rows["block"], block)))
                )
                packed = pack_by_address(
                    mix64((events & _PARTITION_MASK).view(np.uint64))
                    % np.uint64(num_partitions),
                    events=events,
                )
                yield {**packed, "block": np.full(len(packed["address"]), block)}

    def list_contexts(partition: pa.Table) -> pa.Table:
        events = _distinct(flatten_lists(partition["events"]))
        masks = enumerate(_CONTEXT_MASKS.view(np.int64))
        context_keys = np.concatenate(
            [_distinct(events & mask) + predictor for predictor, mask in masks]
        )
        return pa.table(
            {
                "share": pa.repeat(partition["address"][0], len(context_keys)),
                "context": context_keys,
            }
        )

    def score_requests(partition: pa.Table, partition_contexts: pa.Table) -> pa.Table:
        events, inverse = np.unique(
            flatten_lists(partition["events"]).view(np.uint64), return_inverse=True
        )
        code_lengths = _code_lengths(
            model, events, _bit_counts(events, partition_contexts)
        )[inverse]
        bits = to_list_array(
            code_lengths,
            lengths_to_offsets(pc.list_value_length(partition["events"]).to_numpy()),
        )
        _release_memory()
        return pa.table(
            {"block": partition["block"], "events": partition["events"], "bits": bits}
        )

    requests_df = map_batches(
        texts.select("block", "events"),
        build_requests,
        "address long, block long, events array<long>",
    )
    by_partition = requests_df.groupBy("address")
    partition_contexts_df = by_partition.applyInArrow(
        list_contexts, "share long, context long"
    ).join(contexts, "context")
    cogrouped = by_partition.cogroup(partition_contexts_df.groupBy("share"))
    return cogrouped.applyInArrow(
        score_requests, "block long, events array<long>, bits array<float>"
    )


class EventBitsLookup:
    """Cached lookup of code lengths in a table sorted by event. Missing events map to NaN."""

    def __init__(self, events: np.ndarray, bits: np.ndarray):
        self._listed, self._listed_bits = events, bits
        self._events = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._bits = np.zeros(1 << _CACHE_BITS, np.float32)
        # Event 0 hashes to slot 0, so leaving that slot zeroed would cause a false cache hit.
        self._events[0] = 1

    def bits(self, events: np.ndarray) -> np.ndarray:
        slots = self._places(events)
        bits = self._bits[slots]
        misses = np.flatnonzero(self._events[slots] != events)
        uncached, inverse = np.unique(events[misses], return_inverse=True)
        start, end = (
            np.searchsorted(self._listed, uncached.view(np.int64), side)
            for side in ("left", "right")
        )
        code_lengths = np.full(len(uncached), np.nan, np.float32)
        code_lengths[start < end] = self._listed_bits[start[start < end]]
        bits[misses] = code_lengths[inverse]
        slots = self._places(uncached)
        self._events[slots] = uncached
        is_stored = self._events[slots] == uncached
        self._bits[slots[is_stored]] = code_lengths[is_stored]
        return bits

    @staticmethod
    def _places(events: np.ndarray) -> np.ndarray:
        return (events * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)).view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _explode_contexts() -> Column:
    """Explode ``event`` into one ``context`` row per predictor."""
    masks = enumerate(_CONTEXT_MASKS.view(np.int64).tolist())
    return F.explode(
        F.array(
            *(F.col("event").bitwiseAND(mask) + predictor for predictor, mask in masks)
        )
    ).alias("context")


def _map_event_partitions(
    events: DataFrame,
    contexts: DataFrame,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition the events and apply ``func`` to each partition and its ``_bit_counts``."""
    num_partitions = max(-(-events.count() // _EVENTS_PER_SHARE), 1)
    partitioned_df = events.withColumn(
        "share",
        F.pmod(
            F.xxhash64(F.col("event").bitwiseAND(_PARTITION_MASK)),
            F.lit(num_partitions),
        ),
    )
    partition_contexts_df = (
        partitioned_df.select(_explode_contexts(), "share")
        .distinct()
        .join(contexts, "context")
    )

    def apply_and_release(
        partition: pa.Table, partition_contexts: pa.Table
    ) -> pa.Table:
        result = func(
            partition,
            _bit_counts(
                partition["event"].to_numpy().view(np.uint64), partition_contexts
            ),
        )
        _release_memory()
        return result

    cogrouped = partitioned_df.groupBy("share").cogroup(
        partition_contexts_df.toDF(*partition_contexts_df.columns).groupBy("share")
    )
    return cogrouped.applyInArrow(apply_and_release, schema)


def _bit_counts(events: np.ndarray, contexts: pa.Table) -> np.ndarray:
    """Count the zeros and ones that followed each context and bit prefix, indexed by event, bit and predictor."""
    counts = np.zeros((len(events), 8, len(_PREDICTORS), 2), np.float32)
    for predictor, mask in enumerate(_CONTEXT_MASKS):
        predictor_contexts = contexts.filter(
            contexts["context"].to_numpy() & 255 == predictor
        )
        follower_lists = predictor_contexts["followers"].combine_chunks()
        followers = follower_lists.flatten().to_numpy()
        parent_idx = follower_lists.value_parent_indices().to_numpy()
        keys = predictor_contexts["context"].to_numpy().view(np.uint64)[
            parent_idx
        ] & mask | (followers & 255).view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        cum_counts = lengths_to_offsets(followers[order] >> 8)

        # Bytes with a common bit prefix form a range of the sorted followers, and each further bit splits it in two.
        lookup_keys, inverse = np.unique(
            events & (mask | np.uint64(255)), return_inverse=True
        )
        low = cum_counts[np.searchsorted(keys, lookup_keys & mask)]
        high = cum_counts[np.searchsorted(keys, lookup_keys | np.uint64(255), "right")]
        split_counts = np.empty((len(lookup_keys), 8, 2), np.float32)
        for bit, shift in enumerate(np.arange(7, -1, -1, dtype=np.uint64)):
            middle = cum_counts[
                np.searchsorted(keys, (lookup_keys >> shift | np.uint64(1)) << shift)
            ]
            split_counts[:, bit, 0], split_counts[:, bit, 1] = (
                middle - low,
                high - middle,
            )
            is_one = lookup_keys >> shift & np.uint64(1)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        counts[:, :, predictor] = split_counts[inverse]
    return counts


def _code_lengths(model: Mixer, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    code_lengths = np.empty(len(events), np.float32)
    for start in range(0, len(events), _EVENT_BATCH_SIZE):
        batch = slice(start, start + _EVENT_BATCH_SIZE)
        prediction = _predict(model, events[batch], counts[batch])
        nats = np.log1p(
            np.exp(np.where(prediction.bits, -prediction.refined, prediction.refined))
        )
        code_lengths[batch] = nats.reshape(-1, 8).sum(axis=1) / np.log(2)
    return code_lengths


def _predict(
    model: Mixer, events: np.ndarray, counts: np.ndarray, *, unseen: bool = False
) -> _Prediction:
    """Predict the log-odds that each bit is 1. ``unseen`` excludes the bit from its own counts (leave-one-out)."""
    inclusive_prefixes = (
        (events.view(np.int64) & 255 | 256)[:, None] >> np.arange(7, -1, -1)
    ).ravel()
    bits = (inclusive_prefixes & 1).astype(bool)
    prefixes = inclusive_prefixes >> 1
    zeros, ones = np.moveaxis(counts.reshape(-1, len(_PREDICTORS), 2), -1, 0)
    if unseen:
        zeros = zeros - ~bits[:, None]
        ones = ones - bits[:, None]
    inputs = np.zeros((len(bits), len(_PREDICTORS) + 2), np.float32)
    inputs[:, :-2], inputs[:, -2] = (
        np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)),
        1,
    )
    matched, expected = _expected_bits(events)
    inputs[matched, -1] = np.where(expected, _MATCH_LOG_ODDS, -_MATCH_LOG_ODDS)

    gates = _select_weight_sets(events, zeros, ones, matched)
    weights = model.weights.take(gates, axis=0).sum(axis=0)
    mixed = np.einsum("ij,ij->i", inputs, weights).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    lower_knot = np.floor(mixed)
    knots = prefixes * _KNOTS + lower_knot.astype(np.int64) + _MAX_LOG_ODDS
    fraction = mixed - lower_knot
    refined = (
        mixed
        + model.refinements[knots] * (1 - fraction)
        + model.refinements[knots + 1] * fraction
    )
    return _Prediction(bits, inputs, gates, mixed, knots, fraction, refined)


def _select_weight_sets(
    events: np.ndarray, zeros: np.ndarray, ones: np.ndarray, matched: np.ndarray
) -> np.ndarray:
    """Select two weight sets per bit. For bits the match model predicts, both depend only on the bit position.

    The first gate uses the bit position and the counts of the two highest-order contexts. The second uses the
    number of predictors with observations, the number that observed both values, and the position in the word.
    """
    num_active, num_ambiguous = np.zeros((2, len(zeros)), np.uint8)
    for has_zeros, has_ones in zip((zeros > 0).T, (ones > 0).T):
        num_active += has_zeros | has_ones
        num_ambiguous += has_zeros & has_ones
    in_word = np.ones(len(events), bool)
    position_in_word = np.zeros(len(events), np.int64)
    for lag in range(1, _HISTORY + 1):
        byte = events.view(np.int64) >> 8 * lag & 255
        in_word &= (byte != ord(" ")) & (byte != ord("\n"))
        position_in_word += in_word
    by_agreement = (
        np.repeat(position_in_word, 8) * (len(_PREDICTORS) + 1) + num_active
    ) * (len(_PREDICTORS) + 1) + num_ambiguous

    by_evidence = np.arange(len(zeros)) & 7
    for predictor in (-1, -2):
        evidence = zeros[:, predictor] + ones[:, predictor]
        buckets = sum(
            (evidence >= threshold).view(np.uint8) for threshold in _EVIDENCE_STEPS
        )
        by_evidence = by_evidence * (len(_EVIDENCE_STEPS) + 1) + buckets
    gates = 8 + np.stack([by_evidence, by_agreement])
    gates[:, matched] = matched & 7
    gates[1] += _NUM_WEIGHT_SETS
    return gates


def _expected_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the match model's predicted bits, stopping after a byte's first mismatch."""
    matched = np.flatnonzero(events.view(np.int64) >> 48 & 255 == _MATCH_MARKER)
    matched_events = events.view(np.int64)[matched, None]
    shifts = np.arange(7, -1, -1)
    actual = (matched_events & 255) >> shifts
    expected = (matched_events >> 40 & 255) >> shifts
    prefix_matches = actual >> 1 == expected >> 1
    return (8 * matched[:, None] + np.arange(8))[prefix_matches], expected[
        prefix_matches
    ] & 1


def _learn_online(
    counts: np.ndarray, events: np.ndarray, occurrences: np.ndarray
) -> Mixer:
    """Run one epoch of mini-batch gradient descent on the log loss, with per-parameter adaptive learning rates.

    Events with an above-average count are split into several lower-weight samples, so none dominates its batch.
    """
    model = Mixer.untrained()
    weights = model.weights.ravel()
    width = model.weights.shape[1]
    update_weights = _make_optimizer(weights, _WEIGHT_RATE)
    update_refinements = _make_optimizer(model.refinements, _REFINEMENT_RATE)

    repeats = np.ceil(occurrences / occurrences.mean()).astype(np.int64)
    sort_keys = mix64(
        concat_ranges(mix64(events).view(np.int64), repeats).view(np.uint64)
    )
    order = row_indices(lengths_to_offsets(repeats))[np.argsort(sort_keys)]
    sample_weights = occurrences / repeats
    for start in range(0, len(order), _EVENTS_PER_STEP):
        batch = order[start : start + _EVENTS_PER_STEP]
        prediction = _predict(model, events[batch], counts[batch], unseen=True)
        bit_weights = np.repeat(sample_weights[batch], 8)
        error = bit_weights * (prediction.bits - 1 / (1 + np.exp(-prediction.mixed)))
        gradient_terms = error * prediction.inputs.T
        update_weights(
            prediction.gates[:, None] * width + np.arange(width)[:, None],
            np.stack([gradient_terms, gradient_terms]),
        )
        error = bit_weights * (prediction.bits - 1 / (1 + np.exp(-prediction.refined)))
        gradient_terms = np.stack(
            [error * (1 - prediction.beyond_knot), error * prediction.beyond_knot]
        )
        update_refinements(
            np.stack([prediction.knots, prediction.knots + 1]), gradient_terms
        )
    return model


def _make_optimizer(
    parameters: np.ndarray, learning_rate: float
) -> Callable[[np.ndarray, np.ndarray], None]:
    """Return an in-place AdaGrad update function that takes parameter indices and log-likelihood gradient terms."""
    squared_gradient_sum = np.ones(len(parameters))

    def update(indices: np.ndarray, gradient_terms: np.ndarray) -> None:
        gradient = np.bincount(indices.ravel(), gradient_terms.ravel(), len(parameters))
        squared_gradient_sum[:] += gradient * gradient
        parameters[:] += learning_rate * gradient / np.sqrt(squared_gradient_sum)

    return update
