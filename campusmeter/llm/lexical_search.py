"""Top-k lexical search with fixed-point BM25 scoring.

A score is the inner product of a query's term weights and a document's *impacts*. Queries are
broadcast in blocks of bounded size, and every task searches its own partition (see ``norm_buckets``).
Documents are never shuffled or grouped by term, so frequent terms and heavily duplicated documents
do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.llm.arrays import row_indices
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    schema_ddl,
    coalesce_batches,
    map_batches,
    iter_chunks,
)
from campusmeter.llm.norm_buckets import SparseVectors, top_products
from campusmeter.llm.texts import ALPHANUMERIC, Texts, Words, factorize
from campusmeter.operators.ordered import with_running_totals
from campusmeter.operators.shaping import union_all
from campusmeter.sinks.scratch import materialise

# Bytes of term counts that a task sorts into norm buckets at a time.
_SEARCH_BYTES = 8 << 20
# Per-query overhead counted towards the block size, in addition to the query text.
_QUERY_BYTES = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return each term's inverse document frequency, in thousandths."""
        ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self,
        counts: SparseVectors,
        doc_lengths: np.ndarray,
        n_docs: int,
        total_terms: int,
    ) -> SparseVectors:
        """Return saturated, length-normalised term frequencies, in millionths."""
        # Use Python integers because the product may overflow 64 bits before the division.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * n_docs // total_terms
        ).astype(np.int64)
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths),
            np.diff(counts.offsets),
        )
        term_freqs = counts.values.astype(np.int64)
        return counts._replace(
            values=10**9 * term_freqs // (1000 * term_freqs + length_norms)
        )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    block_bytes: int = 4 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0, as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Repeated query terms count once per occurrence. Corpus statistics cover all documents with at least
    one term, and the result is exact. The corpus is scanned once per ``block_bytes`` of queries. Only
    that much is collected or broadcast at a time, give or take one query.

    Null and empty texts have no terms and never match. Long texts are not truncated. Ties are broken
    by ascending id, nulls last, and id types are preserved. Documents with equal ids, including
    duplicate rows, are counted and ranked separately. Queries are deduplicated, and different texts
    with the same id are ranked separately. If either input is empty, no rows are returned. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = AliasedTable(docs).pick(doc_id=doc_id, text=text)
    query_blocks = _assign_query_blocks(
        AliasedTable(queries).pick(query_id=query_id, text=query_text), block_bytes
    )
    blocks = [
        block for (block,) in query_blocks.select("block").distinct().collect()
    ] or [0]
    hits = union_all(
        _search_block(corpus, query_blocks.filter(F.col("block") == block), k, scoring)
        for block in blocks
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate the queries and assign each a surrogate ``query`` key and a ``block``."""
    distinct_queries = materialise(
        queries.distinct().withColumn("query", F.monotonically_increasing_id())
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _QUERY_BYTES
    with_totals = with_running_totals(distinct_queries, [], "query", {"filled": size})
    return materialise(
        with_totals.withColumn("block", F.expr(f"filled DIV {block_bytes}"))
    )


def _search_block(
    corpus: DataFrame, queries: DataFrame, k: int, scoring: Bm25
) -> DataFrame:
    """Return per-partition candidates for one block of queries, a superset of each query's global top ``k``."""
    block = queries.select("query", "query_id", "text").toArrow()
    words = _extract_terms(block["text"])
    _, vocabulary = factorize(words.spellings)
    doc_terms = materialise(_count_terms(corpus, vocabulary))
    n_docs, total_terms = doc_terms.selectExpr("count(*)", "sum(length)").first()
    idf = scoring.weights(_holders(doc_terms, len(vocabulary)), n_docs)
    query_terms = _term_counts(words, vocabulary)
    query_weights = query_terms._replace(
        values=query_terms.values * idf[query_terms.axes]
    ).heaviest_first()
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
        (*query_weights, block.drop_columns("text"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        *columns, query_keys = broadcast_queries.value
        query_vectors = SparseVectors(*columns)
        min_scores = np.ones(len(query_keys), np.int64)
        for batch in coalesce_batches(batches, _SEARCH_BYTES):
            batch = batch.sort_by("doc_id")
            term_ids = Texts.of(batch["axes"])
            counts = Texts.of(batch["counts"])
            doc_vectors = SparseVectors(
                term_ids.data.view(np.int32),
                counts.data.view(np.int32),
                term_ids.offsets // 4,
            )
            impacts = scoring.impacts(
                doc_vectors, batch["length"].to_numpy(), n_docs, total_terms
            )
            top_k = top_products(query_vectors, impacts, k, min_scores)
            query_columns = {
                name: query_keys[name].take(top_k.query)
                for name in query_keys.column_names
            }
            yield {
                **query_columns,
                "doc_id": batch["doc_id"].take(top_k.member),
                "score": top_k.score,
            }

    schema = f"{schema_ddl(queries, 'query', 'query_id')}, {schema_ddl(corpus, 'doc_id')}, score long"
    return map_batches(doc_terms.filter("length(axes) > 0"), search_partition, schema)


def _extract_terms(column: pa.Array | pa.ChunkedArray) -> Words:
    return Words.of(Texts.of(column).lower(), ALPHANUMERIC)


def _term_counts(words: Words, vocabulary: pa.Array) -> SparseVectors:
    """Return a sparse term-frequency vector over the vocabulary for each text."""
    width = max(len(vocabulary), 1)
    term_ids = pc.index_in(words.spellings.arrow(), vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (row_indices(words.offsets) * width + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return SparseVectors(
        keys % width,
        counts,
        np.searchsorted(keys, np.arange(len(words.offsets)) * width),
    )


def _count_terms(corpus: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length`` in terms and packed vocabulary term counts of each document with at least one term."""
    broadcast_vocabulary = corpus.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            words = _extract_terms(chunk["text"])
            *arrays, offsets = _term_counts(words, broadcast_vocabulary.value)
            term_ids, counts = (
                Texts(array.astype(np.int32).tobytes(), 4 * offsets).arrow()
                for array in arrays
            )
            yield {
                "doc_id": chunk["doc_id"],
                "length": words.counts,
                "axes": term_ids,
                "counts": counts,
            }

    schema = f"{schema_ddl(corpus, 'doc_id')}, length long, axes binary, counts binary"
    return map_batches(corpus, vectorise_partition, schema).filter("length > 0")


def _holders(doc_terms: DataFrame, width: int) -> np.ndarray:
    """Return the document frequency of each vocabulary term, pre-aggregating within each partition."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(width, np.int64)
        for batch in batches:
            counts += np.bincount(
                Texts.of(batch["axes"]).data.view(np.int32), minlength=width
            )
        yield {"axis": np.flatnonzero(counts), "holders": counts[counts > 0]}

    partial_counts = map_batches(
        doc_terms.select("axes"), count_doc_freqs, "axis int, holders long"
    )
    totals = (
        partial_counts.groupBy("axis").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(width, np.int64)
    doc_freqs[totals["axis"].to_numpy()] = totals["holders"].to_numpy()
    return doc_freqs
