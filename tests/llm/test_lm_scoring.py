"""Tests for language model scoring: the unigram baseline against reference counts, and the mixer on held-out text."""

import re
from collections import Counter
from dataclasses import replace
from math import ceil, exp, floor, log, log2, log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from campusmeter.llm.arrays import mix64
from campusmeter.llm.context_mixing import (
    Mixer,
    _learn_online,
    compute_event_bits,
    extract_events,
)
from campusmeter.llm.lm_scoring import score_documents, train_language_model
from campusmeter.llm.queries import language_model_scores
from campusmeter.llm.texts import NON_BLANK, Texts, Words
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_rows, get_sample_source

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def tokens(text: str | None) -> list[str | None]:
    return [*split_words(lower(text or "")), None]


def assert_base_scores(scores_df, training: list[tuple], rows: list[tuple]) -> None:
    counts = Counter(token for _, text in training for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def compute_unigram_score(doc_tokens: list) -> tuple:
        n_known = sum(token in counts for token in doc_tokens)
        return (
            len(doc_tokens),
            n_known,
            sum(log10((counts[token] + 1) / smoothed_total) for token in doc_tokens),
        )

    expected = sort_rows(
        (doc_id, *compute_unigram_score(tokens(text))) for doc_id, text in rows
    )
    assert collect_sorted_rows(scores_df, *BASE_COLUMNS) == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]


def events(*texts: str) -> np.ndarray:
    return extract_events(Words.of(Texts.of(pa.array(texts)).lower(), NON_BLANK))[0]


def bits_of(spark, model, query_events: np.ndarray) -> np.ndarray:
    distinct_events_df = spark.createDataFrame(
        pa.table({"event": np.unique(query_events.view(np.int64))})
    )
    event_bits = (
        compute_event_bits(distinct_events_df, model.contexts, model.mixer)
        .toArrow()
        .sort_by("event")
    )
    return event_bits["bits"].to_numpy()[
        np.searchsorted(event_bits["event"].to_numpy(), query_events.view(np.int64))
    ]


def get_bit_contexts(event: int) -> list[tuple[str, list[tuple]]]:
    """Return each bit of the event's target byte, paired with its context for each of the five predictors."""
    event_bytes = event.to_bytes(8, "big")
    target_bits = f"{event & 255:08b}"
    byte_contexts = [
        event_bytes[6:7],
        *(event_bytes[:1] + event_bytes[7 - order : 7] for order in (2, 3, 4)),
        event_bytes[1:7],
    ]
    return [
        (
            target_bits[bit_index],
            [(context, target_bits[:bit_index]) for context in byte_contexts],
        )
        for bit_index in range(8)
    ]


@pytest.fixture(scope="module")
def training():
    return load_sample_documents()[:150] + [
        row for row in build_edge_case_documents() if row[0] != 904
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(spark, training, "event"))


def test_scores_rare_and_common_words_with_edge_case_rows(spark, model, training):
    rows = load_sample_documents()[140:] + build_edge_case_documents()
    scores_df = score_documents(
        documents(spark, rows, "score", "row"), model, common_words=500
    )
    assert_base_scores(scores_df, training, rows)
    assert all(
        -np.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_counts_are_exact_when_tasks_flush_early(spark, training, monkeypatch):
    monkeypatch.setattr("campusmeter.llm.lm_scoring._PENDING_COUNTS", 500)
    rows = training[-40:]
    model = train_language_model(documents(spark, rows))
    assert dict(model.events.collect()) == Counter(
        events(*(text for _, text in rows)).view(np.int64).tolist()
    )
    word_counts = Counter(
        word.encode() for _, text in rows for word in tokens(text)[:-1]
    )
    assert {
        bytes(word): count for word, count in model.vocabulary.collect()
    } == word_counts
    assert (model.documents, model.tokens, model.distinct_tokens) == (
        40,
        word_counts.total() + 40,
        len(word_counts) + 1,
    )


def test_event_encodes_byte_with_preceding_context():
    event_bytes = [
        int(event).to_bytes(8, "big").lstrip(b"\0")
        for event in events("Abcdefghi\t jk", "", "l")
    ]
    assert event_bytes[:5] == [b"\n\n\na", b"\n\nab", b"\nabc", b"\nabcd", b"\nabcde"]
    assert event_bytes[9:14] == [b"defghi ", b"hi j", b"i jk", b" jk ", b"jk \n"]
    assert event_bytes[14:] == [b"\n\n\n\n", b"\n\n\nl", b"\n\nl ", b"\nl \n"]


def test_alphabet_tracks_highest_preceding_character_per_document():
    e_acute, u_umlaut = 0xC3A9 % 251, 0xC3BC % 251
    assert (events("aéüé", "b") >> np.uint64(56)).tolist() == [
        0,
        0,
        0,
        e_acute,
        e_acute,
        *[u_umlaut] * 4,
        0,
        0,
        0,
    ]


def test_match_model_predicts_latest_word_with_same_16_byte_context_per_document():
    # The synthetic texts use a small vocabulary so that sequences often repeat within and across documents.
    rng = Random(4)
    texts = [
        " ".join(rng.choices(["alpha", "alphabet", "alé", "b"], k=n_words))
        for n_words in (3000, 0, 3, 40, 3000)
    ]
    texts += ["x " * 30, texts[0]]

    def predict_bytes(text: str) -> list[int | None]:
        encoded = "".join(f"{word} " for word in split_words(text)).encode() + b"\n"
        expected = [None] * len(encoded)
        last_start_by_context = {}
        for start, end in (
            token.span()
            for token in re.finditer(rb"[^ ]+ ?", encoded)
            if token.start() >= 16
        ):
            previous_start = last_start_by_context.get(encoded[start - 16 : start])
            for pos in range(start, end):
                if previous_start and encoded.startswith(
                    encoded[start:pos], previous_start
                ):
                    expected[pos] = encoded[previous_start + pos - start]
            last_start_by_context[encoded[start - 16 : start]] = start
        return expected

    event_bytes = [event.to_bytes(8, "big") for event in events(*texts).tolist()]
    actual = [event[2] if event[1] == 0xFF else None for event in event_bytes]
    assert (
        actual == [byte for text in texts for byte in predict_bytes(text)]
        and 0 < actual.count(None) < len(actual) / 2
    )


def test_repeated_text_adds_few_bits(spark, model):
    text = generate_text("said twice", 200)
    single_bits, repeated_bits = (
        bits_of(spark, model, events(variant)).sum()
        for variant in (text, f"{text} {text}")
    )
    assert single_bits < repeated_bits < 1.2 * single_bits


@pytest.mark.parametrize("common_events", [0, 1000, 1 << 21])
def test_context_counts_are_exact_regardless_of_broadcast_size(
    spark, model, training, common_events
):
    # The last text is synthetic so that almost none of its contexts appear in the training data.
    rows = [
        (1, training[0][1][:300]),
        (2, load_sample_documents()[160][1][:300]),
        (3, ""),
        (4, "qzx7#kj ЖЩЮ \0\0~^ " * 3),
    ]
    bits_by_doc = [
        [bit for event in events(text).tolist() for bit in get_bit_contexts(event)]
        for _, text in rows
    ]
    required_contexts = {
        context
        for doc_bits in bits_by_doc
        for _, contexts in doc_bits
        for context in contexts
    }
    counts = Counter()
    for event, event_count in Counter(
        events(*(text for _, text in training)).tolist()
    ).items():
        for bit, contexts in get_bit_contexts(event):
            for context in required_contexts.intersection(contexts):
                counts[context, bit] += event_count

    def compute_log_loss(bit: str, contexts: list[tuple]) -> float:
        log_odds = (
            sum(
                log((counts[context, "1"] + 0.2) / (counts[context, "0"] + 0.2))
                for context in contexts
            )
            / 5
        )
        return log2(1 + exp(-log_odds if bit == "1" else log_odds))

    expected = [
        (
            pytest.approx(
                8 * sum(compute_log_loss(*bit) for bit in doc_bits) / len(doc_bits),
                rel=1e-5,
            ),
        )
        for doc_bits in bits_by_doc
    ]
    equal_weight_model = replace(model, mixer=Mixer.untrained())
    scores_df = score_documents(
        documents(spark, rows), equal_weight_model, common_events=common_events
    )
    assert [
        row[1:] for row in collect_sorted_rows(scores_df, "doc_id", "bits_per_byte")
    ] == expected


def test_scores_are_independent_of_block_and_shard_size(spark, model, monkeypatch):
    monkeypatch.setattr("campusmeter.llm.lm_scoring._SCORED_BYTES", 2000)
    monkeypatch.setattr("campusmeter.llm.lm_scoring.BLOCK_EVENTS", 3000)
    monkeypatch.setattr("campusmeter.llm.context_mixing._EVENTS_PER_SHARE", 3000)
    # A third of the rows are duplicates of one synthetic text that is not in the training data.
    texts = [text for _, text in load_sample_documents()[160:]] + [
        generate_text("hot", 50)
    ] * 20
    bits_by_doc = np.split(
        bits_of(spark, model, events(*texts)),
        np.cumsum([len(events(text)) for text in texts])[:-1],
    )
    scores_df = score_documents(
        documents(spark, list(enumerate(texts))), model, common_events=1000
    )
    expected = [
        (doc_id, pytest.approx(doc_bits.mean(dtype=float)))
        for doc_id, doc_bits in enumerate(bits_by_doc)
    ]
    assert collect_sorted_rows(scores_df, "doc_id", "bits_per_byte") == expected


def test_unseen_contexts_do_not_use_counts_from_other_contexts(spark, model):
    # The synthetic texts differ only in the order of three characters, none of which appear in the training data.
    texts = [f"\1\1\1\1\1\1{middle}\1" for middle in ("\2\3\4", "\4\3\2", "\3\2\4")]
    scores = collect_sorted_rows(
        score_documents(documents(spark, list(enumerate(texts))), model), "score"
    )
    assert scores == [(pytest.approx(scores[0][0]),)] * 3


def test_next_byte_probabilities_sum_to_one(spark, model):
    plain_events = events(load_sample_documents()[0][1])[:40]
    matched_events = events("over and " * 9)[-10:]
    contexts = np.append(plain_events, matched_events) >> np.uint64(8) << np.uint64(8)
    for bits in bits_of(
        spark, model, contexts[:, None] + np.arange(256, dtype=np.uint64)
    ):
        assert np.exp2(-bits.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_matches_per_bit_adagrad_reference(monkeypatch):
    monkeypatch.setattr("campusmeter.llm.context_mixing._EVENTS_PER_STEP", 16)
    text = load_sample_documents()[0][1]
    distinct_events, event_counts = np.unique(
        events(f"{text[:400]} {text[:90]} {text[200:290]}"), return_counts=True
    )
    counts = Counter()
    for event, event_count in zip(distinct_events.tolist(), event_counts.tolist()):
        counts.update(
            {
                (context, bit): event_count
                for bit, contexts in get_bit_contexts(event)
                for context in contexts
            }
        )

    deltas = Counter()
    squared_gradient_sums = Counter()
    replica_counts = np.array(
        [ceil(event_count / event_counts.mean()) for event_count in event_counts]
    )
    event_indices, replica_ids = np.array(
        [
            (i, replica_id)
            for i, n_replicas in enumerate(replica_counts)
            for replica_id in range(n_replicas)
        ]
    ).T
    shuffled_indices = event_indices[
        np.argsort(
            mix64(mix64(distinct_events[event_indices]) + replica_ids.astype(np.uint64))
        )
    ]
    for batch in np.split(shuffled_indices, range(16, len(shuffled_indices), 16)):
        gradients = Counter()
        for event, sample_weight in zip(
            distinct_events[batch].tolist(),
            (event_counts / replica_counts)[batch].tolist(),
        ):
            event_bytes = event.to_bytes(8, "big")
            prefix_length = len(re.split(rb"[ \n]", event_bytes[1:7])[-1])
            predicted_bits = f"{event_bytes[2]:08b}"
            for bit_index, (bit, contexts) in enumerate(get_bit_contexts(event)):
                leave_one_out_counts = [
                    [counts[context, value] - (value == bit) for value in "01"]
                    for context in contexts
                ]
                inputs = [
                    *(
                        log((ones + 0.2) / (zeros + 0.2))
                        for zeros, ones in leave_one_out_counts
                    ),
                    1,
                    0,
                ]
                top_order_bin, next_order_bin = (
                    sum(
                        sum(bit_counts) >= threshold for threshold in (1, 2, 4, 16, 128)
                    )
                    for bit_counts in leave_one_out_counts[:-3:-1]
                )
                n_seen = sum(map(any, leave_one_out_counts))
                n_ambiguous = sum(map(all, leave_one_out_counts))
                gates = (
                    8 + (bit_index * 6 + top_order_bin) * 6 + next_order_bin,
                    304 + (prefix_length * 6 + n_seen) * 6 + n_ambiguous,
                )
                if event_bytes[1] == 0xFF and predicted_bits.startswith(contexts[0][1]):
                    gates, inputs[6] = (bit_index, 296 + bit_index), (
                        4 if predicted_bits[bit_index] == "1" else -4
                    )
                inputs_by_weight = {
                    (gate, i): value for gate in gates for i, value in enumerate(inputs)
                }
                mixed_logit = sum(inputs[:5]) / 5 + sum(
                    deltas[key] * value for key, value in inputs_by_weight.items()
                )
                lower_knot = int("1" + contexts[0][1], 2) * 26 + floor(mixed_logit) + 12
                knot_weights = {
                    lower_knot: 1 - mixed_logit % 1,
                    lower_knot + 1: mixed_logit % 1,
                }
                refined_logit = mixed_logit + sum(
                    deltas[knot] * weight for knot, weight in knot_weights.items()
                )
                for logit, features in (
                    (mixed_logit, inputs_by_weight),
                    (refined_logit, knot_weights),
                ):
                    error = sample_weight * (int(bit) - 1 / (1 + exp(-logit)))
                    gradients.update(
                        {key: error * value for key, value in features.items()}
                    )
        for key, gradient in gradients.items():
            squared_gradient_sums[key] += gradient**2
            deltas[key] += (
                (0.03 if isinstance(key, tuple) else 0.06)
                * gradient
                / (1 + squared_gradient_sums[key]) ** 0.5
            )

    contexts = [
        context
        for event in distinct_events.tolist()
        for _, bit_contexts in get_bit_contexts(event)
        for context in bit_contexts
    ]
    context_counts = [counts[context, bit] for context in contexts for bit in "01"]
    actual = _learn_online(
        np.array(context_counts, np.float32).reshape(-1, 8, 5, 2),
        distinct_events,
        event_counts,
    )
    expected = Mixer.untrained()
    for key, delta in deltas.items():
        (expected.weights if isinstance(key, tuple) else expected.refinements)[
            key
        ] += delta
    assert actual.weights == pytest.approx(expected.weights, abs=1e-4)
    assert (
        actual.refinements == pytest.approx(expected.refinements, abs=1e-4)
        and actual.refinements.any()
    )


def test_mixer_training_reduces_held_out_loss(spark, model):
    held_out_events = events(*(text for _, text in load_sample_documents()[150:]))
    trained_loss = bits_of(spark, model, held_out_events).mean()
    assert (
        trained_loss
        < 0.95
        * bits_of(
            spark, replace(model, mixer=Mixer.untrained()), held_out_events
        ).mean()
    )


def test_scrambled_text_has_higher_bits_per_byte(spark, model):
    texts = [text for _, text in load_sample_documents()[150:]]
    # Build synthetic texts by randomly permuting the characters of each document.
    scrambled = ["".join(Random(1).sample(text, len(text))) for text in texts]
    assert (
        bits_of(spark, model, events(*texts)).mean()
        < 0.5 * bits_of(spark, model, events(*scrambled)).mean()
    )


def test_handles_empty_training_and_scoring_inputs(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), untrained_model).collect() == []
    scores_df = score_documents(
        create_dataframe(spark, "doc_id string, text string", [("a-1", "two words")]),
        untrained_model,
    )
    assert collect_sorted_rows(scores_df, *BASE_COLUMNS, "bits_per_byte") == [
        ("a-1", 3, 0, 0.0, pytest.approx(8))
    ]


def test_mixer_outperforms_baseline_on_held_out_sample_split(spark):
    scores_df = language_model_scores(spark, get_sample_source("sf0.1"))
    rows = load_sample_documents("sf0.1")
    training = [row for row in rows if crc32(str(row[0]).encode()) % 7 != 2]
    assert_base_scores(scores_df, training, rows)
    n_train_tokens = sum(len(tokens(text)) for _, text in training)
    assert collect_sorted_rows(
        scores_df.filter("NOT held_out"), "doc_id", "train_tokens"
    ) == [(row[0], n_train_tokens) for row in training]
    assert collect_sorted_rows(
        scores_df.filter("held_out"), "sum(score) > sum(base_score)"
    ) == [(True,)]
