"""Tests for quality filters, verified against brute-force n-gram counts."""

from collections import Counter
from random import Random

from campusmeter.llm.quality import (
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
)
from campusmeter.llm.queries import quality_verdicts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
    connect_sample_tables,
    split_words,
)
from tests.support import collect_sorted_rows, get_sample_source

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeated_chars",
    "base_failed",
)


def find_repeated_positions(words: list[str], width: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_positions(words, 8))
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        sum(len(words[position]) for position in find_repeated_positions(words, 5)),
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "A ", "é#\n", "\n", "a b a b a b ", "<x>\r\n", "\x0b"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(90)
    ] + build_edge_case_documents()
    metrics_df = evaluate_quality(documents(spark, rows, "KEPT", "n_words"))
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        metrics_df.columns[: 2 + len(CONFLICTING_COLUMNS)]
        == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and "KEPT" not in metrics_df.columns
    )
    for text, longest_repeat in collect_sorted_rows(
        metrics_df.filter("doc_id < 90"), "text", "longest_repeat"
    ):
        assert not find_repeated_positions(split_words(text), longest_repeat + 1) and (
            not longest_repeat
            or find_repeated_positions(split_words(text), longest_repeat)
        )


def test_extended_rules_reject_documents_that_pass_base_rules(spark):
    phrase = generate_text("refrain", 6)
    passage = generate_text("passage", 41)
    rows = [
        (1, generate_text(1, 20)),
        (2, generate_text(2, 19)),
        (3, " ".join(f"{phrase} {generate_text(seed, 2)}" for seed in range(10))),
        (4, f"{passage} {generate_text(4, 400)} {passage}"),
        (
            5,
            f"{generate_text('tie', 15)} {generate_text(5, 70)} {generate_text('tie', 15)}",
        ),
    ]
    docs_df = documents(spark, rows, "kept")
    filtered_df = drop_low_quality(docs_df, QualityThresholds(max_repeat_words=40))
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "kept")
        == [(1, "extra"), (5, "extra")]
        and filtered_df.columns == docs_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_metrics_match_reference_and_high_quality_documents_are_retained(spark):
    verdicts_df = quality_verdicts(spark, get_sample_source("sf0.01"))
    assert collect_sorted_rows(verdicts_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in load_sample_documents("sf0.01")
    ]
    high_quality_ids = (
        connect_sample_tables("sf0.01")
        .sql("SELECT doc_id FROM labels WHERE quality = 1")
        .fetchall()
    )
    assert not set(high_quality_ids) & set(
        collect_sorted_rows(
            verdicts_df.filter("NOT kept AND NOT base_failed"), "doc_id"
        )
    )
