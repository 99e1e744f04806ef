"""Tests for sequence packing, verified by round-tripping to the tokenizer's token IDs."""

from collections import defaultdict
from math import hypot
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from campusmeter.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from campusmeter.llm.queries import default_tokenizer_file, packed_pieces
from campusmeter.llm.texts import Texts
from campusmeter.llm.tokenising import Encoder
from tests.llm.corpus import (
    documents,
    sort_rows,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_source


def reference_pieces(rows: list[tuple], max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -max_tokens))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    crc32(ids[start:end].tobytes()),
                )
            )
    return sort_rows(pieces)


def get_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return each sequence's length from sorted (sequence_id, offset, length) rows, asserting contiguous offsets."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr("campusmeter.llm.tokenising._REMEMBERED_TOKENS", 3000)
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    rng = Random(5)
    fragments = [
        *"  \n\n\t\r\x1c\x85\u00a0\u2003\u3000<'.7é語я\0\U0001f600",
        "the",
        "'s",
        "<|endoftext|>",
        "Word",
    ]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)
    ] + build_edge_case_documents()
    rows += [(100 + extra, "a" + " a" * (254 + extra)) for extra in (-1, 0, 1, 256)]
    pieces_df = split_into_pieces(
        documents(spark, rows, "piece"), default_tokenizer_file(), 256
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"),
        Capacity(tokens=256),
        pool_pieces=500,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (
            *piece,
            length,
            crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)]),
        )
        for *piece, length, sequence_id, offset in placements
    ]
    assert sort_rows(actual) == reference_pieces(rows, 256)
    assert (
        max(
            get_sequence_lengths(
                collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
            )
        )
        == 256
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_respects_all_capacity_limits(rule):
    lengths = np.sort(np.random.default_rng(2).geometric(0.04, 600).clip(1, 100))[::-1]
    sequence_ids, offsets = best_fit(lengths, Capacity(100, 5, 0.4, rule, (1, 1, 1)))
    assert max(get_sequence_lengths(sorted(zip(sequence_ids, offsets, lengths)))) <= 100
    counts = np.bincount(sequence_ids)
    costs = np.bincount(sequence_ids, lengths**2)
    assert (
        counts.max() == 5
        and costs[counts > 1].max() <= 4000
        and len(counts) < 1.25 * lengths.sum() / 100
    )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("weights", [(1, 1, 1), (1, 0.1, 3)])
def test_best_fit_selects_lowest_cost_feasible_sequence(rule, weights):
    lengths = np.random.default_rng(3).geometric(0.04, 300).clip(1, 100)
    limits = (100, 6, 5000)
    sequences = defaultdict(list)

    def get_remaining_capacity(sizes: list[int]) -> list[int]:
        return [
            limit - used
            for limit, used in zip(
                limits, (sum(sizes), len(sizes), sum(size**2 for size in sizes))
            )
        ]

    def compute_fit_cost(sizes: list[int], length: int) -> float:
        before, after = (
            [
                w * r / limit
                for w, r, limit in zip(weights, get_remaining_capacity(s), limits)
            ]
            for s in (sizes, [*sizes, length])
        )
        if rule == "residual_norm":
            return hypot(*after)
        return -sum(
            free * (free - remaining) for free, remaining in zip(before, after)
        ) / hypot(*before)

    for length, selected_id in zip(
        lengths.tolist(),
        best_fit(lengths, Capacity(100, 6, 0.5, rule, weights))[0].tolist(),
    ):
        costs = {
            sequence_id: compute_fit_cost(sizes, length)
            for sequence_id, sizes in sequences.items()
            if min(get_remaining_capacity([*sizes, length])) >= 0
        }
        assert (
            costs[selected_id] == pytest.approx(min(costs.values()))
            if costs
            else selected_id not in sequences
        )
        sequences[selected_id].append(length)


def test_best_fit_selects_tightest_sequence_and_earliest_on_ties():
    assert best_fit(np.array([70, 40, 40, 15]), Capacity(100))[0].tolist() == [
        0,
        1,
        1,
        1,
    ]
    assert best_fit(np.array([60, 60, 30, 30]), Capacity(100))[0].tolist() == [
        0,
        1,
        0,
        1,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), default_tokenizer_file())
        ).collect()
        == []
    )


def test_sample_sequence_count_is_near_lower_bound(spark):
    packed_df = packed_pieces(spark, get_sample_source("sf0.01"))
    expected = reference_pieces(load_sample_documents("sf0.01"), 2048)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = get_sequence_lengths(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert max(lengths) == 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048
