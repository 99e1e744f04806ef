"""Tests for licence scanning, checked against a brute-force phrase search. The edited notices are synthetic."""

import re
from itertools import product
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from campusmeter.llm.licence_templates import NOTICES
from campusmeter.llm.licences import ChainingConfig, scan_licences
from campusmeter.llm.queries import licence_findings
from campusmeter.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import collect_sorted_rows

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
WORDS = st.text("abc", max_size=15)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORDS, max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_match_and_all_occurrences(texts, stream):
    automaton = SuffixAutomaton([text.encode() for text in texts])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(stream.encode()), 1
    ):
        match_lengths = [
            size
            for size in range(end + 1)
            if any(stream[end - size : end] in text for text in texts)
        ]
        assert length == max(match_lengths, default=0)
        end_positions = [
            (text_id, stop)
            for text_id, text in enumerate(texts)
            for stop in range(len(text) + 1)
        ]
        occurrences = [
            (text_id, stop)
            for text_id, stop in end_positions
            if texts[text_id][:stop].endswith(stream[end - length : end])
        ]
        assert automaton.ends[state] == (occurrences if length else [])


def reference_base_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_counts_every_base_phrase_occurrence(spark, tmp_path):
    edge_case_texts = [
        "CC-BY-NC cc_by_nc cc cc by nc",
        "under the MIT",
        "license",
        "under the MIT licenses",
        "écc by nc",
    ]
    edge_case_texts += [notice_text for _, notice_text in NOTICES]
    rows = [
        *load_sample_documents(),
        *enumerate(edge_case_texts, 1000),
        *build_edge_case_documents(),
        (2000, generate_text(1, 200_000) + " cc by nc"),
    ]
    documents(spark, rows, "findings").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = licence_findings(spark, str(tmp_path))
    assert collect_sorted_rows(findings_df.drop("labels", "score")) == sort_rows(
        (doc_id, *reference_base_matches(text)) for doc_id, text in rows
    )
    for base_labels, labels, score in collect_sorted_rows(
        findings_df.filter("n_base > 0"), "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= set(labels.split(",")) and score == 1


def test_chains_matches_across_edits_but_not_reordering_or_large_gaps(spark):
    words = re.findall(r"\w+", NOTICES[0][1])
    segments = [" ".join(part) for part in (words[:23], words[23:46], words[46:])]
    rows = [
        (1, f"{generate_text(1, 7)}\n# " + "\n# ".join(segments)),
        (
            2,
            " ".join(
                [
                    *words[:10],
                    "whoever",
                    *words[13:40],
                    generate_text(2, 5),
                    *words[40:],
                ]
            ),
        ),
        (3, " ".join(reversed(segments))),
        (4, f" {generate_text(4, 30)} ".join(segments)),
        (5, f"{NOTICES[2][1]} All rights reserved. {NOTICES[2][1]}"),
    ]
    scanned_df = scan_licences(documents(spark, rows, "Labels"))
    n_bsd_words = len(re.findall(r"\w+", NOTICES[2][1]))
    assert collect_sorted_rows(
        scanned_df, "doc_id", "labels", "findings.start", "score"
    ) == [
        (1, ["mit"], [7], 1.0),
        (2, ["mit"], [0], (len(words) - 3) / len(words)),
        (3, [], [], 0.0),
        (4, [], [], 0.0),
        (5, ["all-rights-reserved", "bsd"], [0, n_bsd_words, n_bsd_words + 3], 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def reference_max_chain_coverage(
    words: list[str], template: list[str], max_gap: int
) -> int:
    """Return the maximum number of words covered by any chain of maximal matches, using exhaustive search."""
    matches = []
    for text_start, template_start in product(range(len(words)), range(len(template))):
        length = next(
            n
            for n, pair in enumerate(
                zip([*words[text_start:], 0], [*template[template_start:], 1])
            )
            if len(set(pair)) > 1
        )
        if length >= 3 and (
            not text_start
            or not template_start
            or words[text_start - 1] != template[template_start - 1]
        ):
            matches.append((text_start, template_start, length))

    def get_max_extension(text_end: int, template_end: int) -> int:
        candidates = [
            (i + n, j + n, n)
            for i, j, n in matches
            if i - text_end <= max_gap and j - template_end <= max_gap
        ]
        extensions = [
            min(n, i - text_end, j - template_end) + get_max_extension(i, j)
            for i, j, n in candidates
            if i > text_end and j > template_end
        ]
        return max(extensions, default=0)

    return max(
        (
            length + get_max_extension(text_start + length, template_start + length)
            for text_start, template_start, length in matches
        ),
        default=0,
    )


def test_best_chain_matches_exhaustive_search(spark):
    rng = Random(6)
    template = [f"w{i % 31}" for i in range(40)]
    rows = []
    for doc_id in range(300):
        words = list(template)
        for _ in range(rng.randint(0, 5)):
            edit_start = rng.randrange(len(words))
            source_start = rng.randrange(40)
            inserted = rng.choice([["noise"] * 8, template[source_start:]])[
                : rng.randrange(8)
            ]
            words[edit_start : edit_start + rng.randrange(7)] = inserted
        rows.append((doc_id, words))
    docs_df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    scanned_df = scan_licences(
        docs_df,
        [("made-up", " ".join(template))],
        ChainingConfig(max_gap=5, percent=60),
    )
    expected_coverage = [
        (doc_id, reference_max_chain_coverage(words, template, 5))
        for doc_id, words in rows
    ]
    assert collect_sorted_rows(scanned_df, "doc_id", "score") == [
        (doc_id, n_words / 40 * (n_words >= 24))
        for doc_id, n_words in expected_coverage
    ]
    assert len({n_words for _, n_words in expected_coverage}) > 20
