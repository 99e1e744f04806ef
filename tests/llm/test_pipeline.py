"""Integration tests for the five pipeline stages, using a synthetic corpus with one test case per stage."""

from collections import Counter
from string import ascii_letters

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from campusmeter.llm.queries import default_tokenizer_file
from campusmeter.sinks.scratch import materialise
from tests.llm.corpus import (
    documents,
    sort_rows,
    build_edge_case_documents,
    generate_text,
)
from tests.support import create_dataframe, collect_sorted_rows

ITEM = generate_text("item", 40).split()
PASSAGE = generate_text("passage", 70)


@pytest.fixture
def source(spark, tmp_path):
    create_dataframe(
        spark, "item_id long, text string", [(1, " ".join(ITEM))]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, source):
    stage_cases = [
        (1, generate_text(1, 300)),
        (2, "buy now " * 40),
        (3, generate_text(1, 300) + " again"),
        (4, f"{generate_text(4, 100)} ({PASSAGE})"),
        (5, f"[{PASSAGE}] {generate_text(5, 100)}"),
        (6, " ".join([*ITEM[20:], generate_text(6, 50), *ITEM[:20]])),
    ]
    rows = stage_cases + build_edge_case_documents()
    quality_filtered = [row for row in rows if row[0] not in (2, 903, 907) and row[1]]
    deduplicated = [row for row in set(quality_filtered) if row[0] != 3]
    without_repeats = [
        (doc_id, text.replace(PASSAGE, "")) for doc_id, text in deduplicated
    ]
    decontaminated = [row for row in without_repeats if row[0] != 6]

    docs_df = documents(spark, rows, "kept", "spans").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [quality_filtered, deduplicated, without_repeats, decontaminated],
    ):
        result_df = materialise(stage(spark, docs_df, source))
        assert result_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(result_df, "doc_id", "text", "n_chars") == sort_rows(
            (*row, len(row[1])) for row in expected
        )
        docs_df = result_df

    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, source), "doc_id", "piece", "ids"
    )
    ids = np.frombuffer(b"".join(piece[2] for piece in pieces), "<u4").tolist()
    # The end-of-document token (ID 0) decodes to an exclamation mark.
    texts = Tokenizer.from_file(default_tokenizer_file()).decode(ids).split("!")[:-1]
    assert sorted(texts) == sorted(text for _, text in decontaminated)


def test_pipeline_supports_string_ids_end_to_end(spark, source, tmp_path):
    rows = [
        ("b", generate_text(1, 90)),
        ("a", generate_text(1, 90)),
        ("7", generate_text(1, 90) + " too"),
        ("c", f"{generate_text(2, 30)} {PASSAGE}"),
    ]
    rows += [
        ("d", f"{PASSAGE} {generate_text(3, 30)}"),
        ("e", " ".join(ITEM)),
        ("g", generate_text(4, 40)),
        ("f", generate_text(4, 40)),
    ]
    create_dataframe(spark, "doc_id string, text string", rows).write.parquet(
        f"{source}/documents.parquet"
    )
    corpus_pipeline.main([source, str(tmp_path / "training"), "--shards", "2"])
    sequences_df = spark.read.parquet(str(tmp_path / "training"))
    assert collect_sorted_rows(sequences_df, "explode(doc_ids)") == [
        ("7",),
        ("c",),
        ("d",),
        ("f",),
    ]


def test_removes_repeats_over_50_words_regardless_of_word_length(spark, source):
    letters = " ".join(ascii_letters[:51])
    numbers = " ".join(map(str, range(60)))
    quotation = " ".join(map(str, range(100, 150)))
    rows, expected = [], []
    for passage, remainder in [(letters, ""), (numbers, ""), (quotation, quotation)]:
        for brackets in ("({})", "[{}]"):
            template = f"{generate_text(len(rows), 30)} {brackets}"
            expected.append((len(rows), template.format(remainder)))
            rows.append((len(rows), template.format(passage)))
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows), source
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected


@pytest.mark.parametrize(
    ("position", "dropped_ids"),
    [(0, [None, 901, 902, 903, 907]), (1, [906]), (2, [906, 906]), (3, []), (4, [])],
)
def test_each_stage_handles_raw_edge_case_rows(spark, source, position, dropped_ids):
    docs_df = documents(spark, build_edge_case_documents(), "piece").selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result_df = corpus_pipeline.STAGES[position][1](spark, docs_df, source)
    retained_rows = collect_sorted_rows(
        result_df.filter("start = 0") if "start" in result_df.columns else result_df,
        "doc_id",
    )
    assert Counter(doc_id for (doc_id,) in retained_rows) + Counter(
        dropped_ids
    ) == Counter(row[0] for row in build_edge_case_documents())


def test_empty_corpus_returns_no_sequences(spark, source):
    documents(spark, []).write.parquet(f"{source}/documents.parquet")
    assert corpus_pipeline.run(spark, source).collect() == []
