"""Tests for BM25 ranking, checked against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from campusmeter.llm.arrays import lengths_to_offsets
from campusmeter.llm.definitions import BENCHMARK_RANKINGS_SQL
from campusmeter.llm.lexical_search import Bm25, rank_documents
from campusmeter.llm.norm_buckets import Bucket, SparseVectors, top_products
from campusmeter.llm.queries import benchmark_rankings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    sort_rows,
    lower,
    build_edge_case_documents,
    connect_sample_tables,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    create_dataframe,
    collect_sorted_rows,
    get_sample_source,
)

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    )


def reference_bm25_ranking(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := count_terms(text))
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_length = sum(c.total() for _, c in doc_term_counts)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    ranking = []
    for query_id, text in set(queries):
        query_terms, scores = count_terms(text), []
        for doc_id, counts in doc_term_counts:
            length_norm = k1 * (
                100 - b + b * counts.total() * len(doc_term_counts) // total_length
            )
            impacts = {
                term: 10**9 * counts[term] // (1000 * counts[term] + length_norm)
                for term in query_terms.keys() & counts
            }
            scores.append(
                (
                    sum(
                        query_terms[term] * idf[term] * impact
                        for term, impact in impacts.items()
                    ),
                    doc_id,
                )
            )
        scores.sort(key=lambda entry: (-entry[0], entry[1] is None, entry[1] or 0))
        ranking += [
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score
        ]
    return sort_rows(ranking)


def generate_skewed_text(rng: Random, n_words: int) -> str:
    return " ".join(f"W{int(rng.paretovariate(0.5))}," for _ in range(n_words))


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.mark.parametrize(
    ("k", "scoring", "block_bytes"), [(10, Bm25(), 4 << 20), (3, Bm25(12, 100), 2500)]
)
def test_rankings_match_reference_regardless_of_block_size(
    spark, k, scoring, block_bytes
):
    rng = Random(1)
    docs = [
        (doc_id, generate_skewed_text(rng, rng.randint(1, 150)))
        for doc_id in range(500)
    ]
    docs += [(1000 - i, docs[0][1]) for i in range(40)] + [
        (None, docs[1][1]),
        *build_edge_case_documents(),
    ]
    queries = [
        (query_id, generate_skewed_text(rng, rng.randint(1, 20)))
        for query_id in range(20)
    ]
    queries += [
        (50, docs[0][1]),
        (51, docs[1][1]),
        (52, "unheard-of"),
        *build_edge_case_documents(),
    ]
    queries_df = with_conflicting_columns(
        create_dataframe(spark, QUERIES_SCHEMA, queries), "doc_id", "query", "block"
    )
    ranked_df = rank_documents(
        documents(spark, docs, "score", "rank"),
        queries_df,
        k,
        scoring,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(ranked_df) == reference_bm25_ranking(
        docs, queries, k, scoring.k1_tenths, scoring.b_percent
    )


def test_string_ids_keep_their_type_and_break_ties_lexicographically(spark):
    docs_df = create_dataframe(
        spark,
        "name string, body string",
        [("b", "x y"), ("a10", "x y"), ("a9", "x y"), ("c", "z")],
    )
    ranked_df = rank_documents(
        docs_df,
        docs_df.limit(1),
        2,
        doc_id="name",
        text="body",
        query_id="name",
        query_text="body",
    )
    assert collect_sorted_rows(ranked_df, "query_id", "rank", "doc_id") == [
        ("b", 1, "a10"),
        ("b", 2, "a9"),
    ]


def test_term_in_every_document_of_large_corpus_returns_no_rows(spark):
    docs_df = create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(doc_id, "the") for doc_id in range(600)]
    )
    assert (
        rank_documents(
            docs_df, create_dataframe(spark, QUERIES_SCHEMA, [(1, "the")])
        ).collect()
        == []
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    docs_df = create_dataframe(spark, DOCUMENTS_SCHEMA, [(1, "a b")])
    queries_df = create_dataframe(spark, QUERIES_SCHEMA, [(1, "a")])
    assert (
        rank_documents(docs_df.limit(0), queries_df).collect()
        == rank_documents(docs_df, queries_df.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(20))
def test_top_products_match_dense_matrix_multiplication(seed):
    rng = np.random.default_rng(seed)
    vectors = (
        rng.integers(0, 4, (400, 12))
        * (rng.random((400, 12)) < 0.3)
        * rng.integers(1, 4, (400, 1))
    )
    vectors[:, 0] += ~vectors.any(axis=1)
    queries = rng.integers(0, 5, (30, 12)) * (rng.random((30, 12)) < 0.4)
    actual = top_products(
        to_sparse_vectors(queries).heaviest_first(),
        to_sparse_vectors(vectors),
        5,
        np.ones(30, np.int64),
    )
    products = queries @ vectors.T
    top_indices = np.argsort(-products, axis=1, kind="stable")[:, :5]
    expected = [
        (row, col, products[row, col]) for row in range(30) for col in top_indices[row]
    ]
    assert list(zip(*actual)) == [match for match in expected if match[2]]


def test_bounds_prune_most_buckets_and_dot_products(monkeypatch):
    rng, stats = np.random.default_rng(0), Counter()
    vectors = (rng.random((5000, 40)) < 0.2) * np.ceil(
        rng.lognormal(3, 1, (5000, 1))
    ).astype(np.int64)
    queries = rng.integers(1, 9, (20, 40)) * (rng.random((20, 40)) < 0.3)
    original_init = Bucket.__init__
    original_products = Bucket.products
    monkeypatch.setattr(
        Bucket,
        "__init__",
        lambda *args: stats.update(listed=len(args[1].offsets) - 1)
        or original_init(*args),
    )
    monkeypatch.setattr(
        Bucket,
        "products",
        lambda *args: stats.update(rescored=len(args[2])) or original_products(*args),
    )
    top_products(
        to_sparse_vectors(queries).heaviest_first(),
        to_sparse_vectors(vectors),
        5,
        np.ones(20, np.int64),
    )
    assert stats["listed"] < 1000 and stats["rescored"] < 20 * stats["listed"] / 3


def test_sample_results_match_reference_sql(spark):
    expected = (
        connect_sample_tables("sf0.01").sql(BENCHMARK_RANKINGS_SQL).to_arrow_table()
    )
    assert_same_table(
        benchmark_rankings(spark, get_sample_source("sf0.01")).toArrow(), expected
    )
