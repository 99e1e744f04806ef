"""Test decontamination against a brute-force greedy tiling of every document and benchmark item pair."""

import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from campusmeter.llm.decontamination import (
    OverlapThreshold,
    drop_contaminated,
    flag_contamination,
)
from campusmeter.llm.queries import benchmark_leaks
from campusmeter.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    generate_text,
    connect_sample_tables,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows, get_sample_source

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 2), max_size=40)


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        match_lengths = {}
        for p in reversed(range(len(pattern))):
            match_lengths |= {
                (p, t): match_lengths.get((p + 1, t + 1), 0) + 1
                for t, token in enumerate(text)
                if token == pattern[p]
            }
        neg_length, p, t = min(
            ((-length, *starts) for starts, length in match_lengths.items()),
            default=(0, 0, 0),
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((p, t, -neg_length))
        pattern[p : p - neg_length], text[t : t - neg_length] = [
            "tiled"
        ] * -neg_length, [None] * -neg_length


@settings(max_examples=300, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_selects_longest_remaining_match(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == reference_greedy_tiling(
        pattern, text, min_length
    )


def test_detects_all_leaks_when_items_share_an_instruction_prefix(spark):
    rng = Random(6)
    instruction = generate_text("instruction", 10)
    items = [
        (item_id, f"{instruction}: {generate_text(item_id, 6 + 3 * item_id)}")
        for item_id in range(12)
    ]

    def generate_overlapping_text() -> str:
        words = rng.choice(items[:8])[1].split()
        split_points = sorted(rng.choices(range(len(words)), k=4))
        fragments = [
            " ".join(words[start:end])
            for start, end in zip([0, *split_points], [*split_points, len(words)])
        ]
        return " and, then. ".join(rng.sample(fragments, rng.randint(1, 5)))

    def compute_expected_contamination(text: str) -> tuple:
        leaks = []
        for item_id, item_text in items:
            pattern, words = (
                re.findall(r"\w+", lower(raw_text)) for raw_text in (item_text, text)
            )
            tiles = sorted(reference_greedy_tiling(pattern, words, 3))
            if 100 * (matched_count := sum(tile[2] for tile in tiles)) >= 60 * len(
                pattern
            ):
                leaks.append((-matched_count / len(pattern), item_id, tiles))
        return len(leaks), *(min(leaks)[1:] if leaks else (None, None))

    rows = [(doc_id, generate_overlapping_text()) for doc_id in range(150)]
    flagged_df = flag_contamination(
        documents(spark, rows),
        create_dataframe(spark, ITEMS_SCHEMA, items),
        OverlapThreshold(3, 60),
    )
    actual = sorted(
        flagged_df.select("doc_id", "n_items", "item_id", "tiles").collect()
    )
    assert actual == [
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in rows
    ]
    assert 30 < sum(row.n_items > 0 for row in actual) < 120


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    texts_by_id = dict(build_edge_case_documents())
    suffix = " ".join(texts_by_id[904].split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, texts_by_id[906]),
        (3, None),
        (4, ""),
        (5, "nul byte"),
        (6, texts_by_id[905]),
    ]
    docs_df = documents(spark, build_edge_case_documents(), "contaminated", "item_id")
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(create_dataframe(spark, ITEMS_SCHEMA, items))
    )
    expected = [
        row
        for row in build_edge_case_documents()
        if row[1] not in (texts_by_id[904], texts_by_id[905], texts_by_id[906])
    ]
    assert (
        collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)
        and clean_df.columns == docs_df.columns
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        flag_contamination(
            documents(spark, []), create_dataframe(spark, ITEMS_SCHEMA, rows)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_contamination(
            documents(spark, rows), create_dataframe(spark, ITEMS_SCHEMA, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(spark):
    expected_sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    flagged_df = benchmark_leaks(spark, get_sample_source("sf0.01")).filter(
        "contaminated"
    )
    assert (
        collect_sorted_rows(flagged_df, "doc_id")
        == sorted(connect_sample_tables("sf0.01").sql(expected_sql).fetchall())
        != []
    )
