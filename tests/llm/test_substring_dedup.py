"""Tests for substring deduplication, verified against brute-force sliding window counts."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from campusmeter.llm.frames import CHUNK_BYTES
from campusmeter.llm.queries import repeated_substrings
from campusmeter.llm.substring_dedup import (
    QuotationLimits,
    _search_pass,
    remove_repeated_spans,
    drop_repeats,
)
from tests.llm.corpus import (
    SAMPLE,
    documents,
    sort_rows,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import collect_sorted_rows, get_sample_source

DIGEST_COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_removed",
    "size(spans)",
    "sha2(remainder, 256)",
)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[start : start + width])
        for _, data in texts
        for start in range(len(data) - width + 1)
    )
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[hash(data[start : start + width])] > 1:
                removal_mask[start : start + width] = b"\1" * width
        remainder = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                sha256(remainder).hexdigest(),
            )
        )
    return sort_rows(results)


def reference_passage_words(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    counts = Counter(
        words[start : start + width]
        for _, words in texts
        for start in range(len(words) - width + 1)
    )
    results = []
    for doc_id, words in texts:
        starts = [
            start
            for start in range(len(words) - width + 1)
            if counts[words[start : start + width]] > 1
        ]
        results.append(
            (
                doc_id,
                len(
                    {
                        position
                        for start in starts
                        for position in range(start, start + width)
                    }
                ),
            )
        )
    return sort_rows(results)


def build_overlapping_documents(width: int) -> list[tuple[int, str]]:
    """Build documents that mix periodic strings with substrings of about `width` characters from a shared source."""
    rng = Random(width)
    source_text = generate_text("source", 3 * width)

    def generate_fragment() -> str:
        start = rng.randrange(len(source_text))
        length = rng.randint(width // 2, 3 * width // 2)
        pattern = "".join(rng.choices("ab\0", k=rng.choice([1, 2, 3, 7, 41])))
        return rng.choice(
            [
                source_text[start : start + length],
                (pattern * length)[:length],
                generate_text(start, 3),
            ]
        )

    return [
        (doc_id, "".join(generate_fragment() for _ in range(doc_id % 6)))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize(
    ("width", "max_segments"), [(3, 4096), (25, 4096), (400, 4096), (47, 12)]
)
def test_removes_exactly_the_repeated_bytes(spark, width, max_segments):
    rows = build_overlapping_documents(width)
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows), width, max_segments=max_segments
    )
    assert collect_sorted_rows(
        deduplicated_df, *DIGEST_COLUMNS
    ) == reference_substring_dedup(rows, width)


def test_handles_edge_case_rows_boundaries_and_cross_chunk_repeats(spark):
    long_text = dict(build_edge_case_documents())[904].encode()
    at_threshold, below_threshold = (
        "".join(Random(length).choices("xyz01", k=length)) for length in (400, 399)
    )
    rows = [
        *build_edge_case_documents(),
        (1, long_text[CHUNK_BYTES - 210 : CHUNK_BYTES + 210].decode(errors="ignore")),
        (2, f"<{at_threshold}>{below_threshold}<"),
        (3, f"[{below_threshold}]{at_threshold}"),
        (4, at_threshold[:200]),
        (5, at_threshold[200:]),
        (6, "q" * 400),
        (7, "r" * 401),
        (8, "st" * 5000),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows, "spans", "found")), *DIGEST_COLUMNS
    ) == reference_substring_dedup(rows, 400)


def test_drop_repeats_preserves_character_boundaries_and_schema(spark):
    shared_text = generate_text("shared", 10)
    rows = [
        (1, f"one é{shared_text}é end"),
        (2, f"two ©{shared_text}è end"),
        (3, f" {shared_text}\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows, "n_removed").selectExpr("*", "-1 AS size")
    deduplicated_df = drop_repeats(docs_df, 30, length="size")
    assert collect_sorted_rows(deduplicated_df, "text", "size") == [
        (None, -1),
        ("", -1),
        ("one  end", 8),
        ("two  end", 8),
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes


def test_span_is_retained_only_within_both_word_and_byte_limits(spark):
    passages = ["aaa bbb ccc", "dd ee ff gg", "hijklmnopqrs"]
    rows = [(doc_id, f"{doc_id}{passages[doc_id % 3]}{doc_id}") for doc_id in range(6)]
    deduplicated_df = drop_repeats(
        documents(spark, rows), 8, spare=QuotationLimits(words=3, size=11)
    )
    assert collect_sorted_rows(deduplicated_df, "text") == [
        ("0aaa bbb ccc0",),
        ("11",),
        ("22",),
        ("3aaa bbb ccc3",),
        ("44",),
        ("55",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_sample_matches_reference(spark):
    actual = collect_sorted_rows(repeated_substrings(spark, get_sample_source(SAMPLE)))
    assert [row[:5] for row in actual] == reference_substring_dedup(
        load_sample_documents(), 400
    )
    assert [(row[0], row[7]) for row in actual] == reference_passage_words(
        load_sample_documents(), 51
    )
    for _, _, n_removed, _, digest, has_repeats, text, n_passage_words in actual:
        assert has_repeats == (n_removed > 0 or n_passage_words > 0)
        assert "\ufffd" in text or sha256(text.encode()).hexdigest() == digest


def test_flags_passages_over_50_words_even_below_removal_threshold(spark, tmp_path):
    # These texts are synthetic test data.
    passage, quotation = (
        " ".join(f"{n_words}.{i}" for i in range(n_words)) for n_words in (51, 50)
    )
    texts = [
        f"a {passage} b",
        f"c {passage} d",
        f"e {quotation} f",
        f"g {quotation} h",
        "z" * 401,
    ]
    documents(spark, list(enumerate(texts))).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeated_substrings(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "has_repeats") == list(
        enumerate([True, True, False, False, True])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_passage_words") == list(
        enumerate([51, 51, 0, 0, 0])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([*texts[:4], ""])
    )


@pytest.mark.parametrize(("width", "max_segments"), [(1, 4096), (9, 12), (51, 4096)])
def test_repeated_passage_word_counts_match_reference(spark, width, max_segments):
    rng = Random(width)
    source_words = generate_text("source", 1500).split()

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randint(width // 2, 2 * width)]
        )

    chunk_boundary = CHUNK_BYTES // 8
    rows = [
        *build_edge_case_documents(),
        *(
            (doc_id, " ".join(sample_passage() for _ in range(doc_id % 4)))
            for doc_id in range(30)
        ),
        *(
            (doc_id, f"{doc_id} {generate_text('common', width)} {doc_id}!")
            for doc_id in range(30, 70)
        ),
        (
            70,
            " ".join(
                split_words(dict(build_edge_case_documents())[904])[
                    chunk_boundary - 25 : chunk_boundary + 26
                ]
            ),
        ),
        (71, "once " * width),
        (72, "overlapping " * (width + 1)),
    ]
    docs_df = documents(spark, rows, "passages", "n_passage_words")
    actual = collect_sorted_rows(
        remove_repeated_spans(docs_df, passage_words=width, max_segments=max_segments),
        *DIGEST_COLUMNS,
        "n_passage_words",
    )
    assert [row[:5] for row in actual] == reference_substring_dedup(rows, 400)
    assert sort_rows((row[0], row[5]) for row in actual) == reference_passage_words(
        rows, width
    )


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_spans(documents(spark, []), passage_words=51).collect() == []


def test_frequent_passage_sends_only_distinct_windows_to_second_pass(
    spark, monkeypatch
):
    rows = [
        (doc_id, f"{doc_id}:{generate_text('common', 12)}:{doc_id}")
        for doc_id in range(600)
    ]
    pass_results = []

    def record_search_pass(*args):
        pass_results.append(_search_pass(*args))
        return pass_results[-1]

    monkeypatch.setattr(
        "campusmeter.llm.substring_dedup._search_pass", record_search_pass
    )
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows), 40, max_segments=200),
        *DIGEST_COLUMNS,
    ) == reference_substring_dedup(rows, 40)
    assert len(pass_results) == 2 and pass_results[1].count() < pass_results[0].count()
