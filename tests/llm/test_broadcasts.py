"""Broadcast values must not reference library classes, since executors may not have the library installed."""

import pickle

import pytest
from pyspark import SparkContext

from campusmeter.llm.lexical_search import rank_documents
from campusmeter.llm.spelling import near_words
from campusmeter.llm.vector_search import build_index, nearest_neighbours
from tests.support import create_dataframe

SEARCHES = {
    "ranking": lambda df: rank_documents(
        df, df, doc_id="n", text="word", query_id="n", query_text="word"
    ),
    "neighbours": lambda df: nearest_neighbours(
        build_index(df, vec_id="n"), df, query_id="n"
    ),
    "spelling": near_words,
}


@pytest.mark.parametrize("search", SEARCHES)
def test_broadcasts_do_not_reference_library_classes(spark, monkeypatch, search):
    payloads = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: payloads.append(pickle.dumps(args[1]))
        or original_broadcast(*args),
    )
    df = create_dataframe(
        spark,
        "n long, word string, embedding array<float>",
        [(1, "one", [1, 0]), (2, "once", [1, 1])],
    )
    assert SEARCHES[search](df).collect()
    assert payloads and not any(b"campusmeter" in payload for payload in payloads)
