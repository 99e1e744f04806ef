"""Pack documents into training sequences by best-fit vector bin packing, splitting only oversized documents."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campusmeter.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    schema_ddl,
    map_batches,
    iter_chunks,
)
from campusmeter.llm.texts import Texts
from campusmeter.llm.tokenising import Encoder
from campusmeter.sinks.scratch import materialise


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the heuristic for choosing among the sequences that fit a piece.

    Attention stays within a piece, so a piece costs the square of its length. ``attention`` caps a
    sequence's cost as a fraction of the cost of one full-length piece; lower it to even out step
    times. ``rule`` is ``residual_norm`` (smallest weighted remaining capacity) or ``dot_product``
    (remaining capacity best aligned with the piece's demand); see Panigrahy, Talwar, Uyeda and Wieder,
    "Heuristics for vector bin packing", 2011. ``weights`` are for tokens, documents and attention.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    rule: str = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention, *self.weights) <= 0:
            raise ValueError("capacities and weights must be positive")
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown rule {self.rule!r}")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    *,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. When a document is split, its first piece
    holds the remainder and the others are full. ``ids`` holds little-endian unsigned 32-bit integers.
    The tokenizer file, in the JSON format of the ``tokenizers`` library, is read on the driver.

    A null or empty text produces one piece containing only ``end_id``, and long texts are not truncated.
    The document id is passed through with its original type, so rows with null or duplicate ids each get
    their own pieces. Empty input returns no rows. Other columns are ignored.
    """
    aliased = AliasedTable(docs)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark gives each task one core, but by default the tokenizer starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in iter_chunks(batches, "text"):
            encoder = encoder or Encoder(broadcast_tokenizer.value)
            ids, offsets = encoder.encode(Texts.of(chunk["text"]))
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_tokens)
            row = row_indices(lengths_to_offsets(piece_counts))
            piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = token_counts[row] - (piece_counts[row] - 1 - piece) * max_tokens
            lengths = np.minimum(ends, max_tokens)
            yield {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece,
                "start": ends - lengths,
                "length": lengths,
                "ids": Texts(
                    ids.astype("<u4").tobytes(), 4 * lengths_to_offsets(lengths)
                ).arrow(),
            }

    texts_df = aliased.rows.selectExpr(
        f"{aliased[doc_id]} AS doc_id", f"make_valid_utf8({aliased[text]}) AS text"
    )
    return map_batches(
        texts_df,
        tokenise_and_split,
        f"{schema_ddl(texts_df, 'doc_id')}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), *, pool_pieces: int = 8192
) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces are hash-partitioned by ``doc_id``, ``piece`` and ``length`` into pools of about ``pool_pieces``,
    so every pool follows the corpus's length distribution regardless of source. Each pool is packed
    best-fit decreasing, opening a new sequence when none can fit the piece within all three capacities.

    Ties go to the lower id (nulls last) and the earlier sequence. Duplicate rows are packed like any
    others. A piece that exceeds a capacity by itself gets its own sequence, and a null length counts
    as 0. Empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    aliased = AliasedTable(pieces)
    doc_id = aliased["doc_id"]
    piece = aliased["piece"]
    length = aliased["length"]
    materialised_df = materialise(aliased.rows, compression="zstd")
    num_pools = max(-(-materialised_df.count() // pool_pieces), 1)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(length, "descending"), (doc_id, "ascending"), (piece, "ascending")]
        )
        sequence_ids, offsets = best_fit(pool[length].fill_null(0).to_numpy(), capacity)
        with_sequence_ids = pool.append_column(
            "sequence_id", pa.array(sequence_ids * num_pools + key[0].as_py())
        )
        return with_sequence_ids.append_column("offset", pa.array(offsets))

    pooled_df = materialised_df.withColumn(
        "pool", F.pmod(F.xxhash64(doc_id, piece, length), F.lit(num_pools))
    )
    schema = StructType(
        [*pooled_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return aliased.restore(
        pooled_df.groupBy("pool").applyInArrow(pack_pool, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("ids", ids)
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool's pieces in the given order and return the sequence id and offset of each."""
    limits = np.array(
        [
            [capacity.tokens],
            [capacity.documents],
            [capacity.attention * capacity.tokens**2],
        ],
        float,
    )
    scale = np.array(capacity.weights)[:, None] / limits
    # The first ``open_count`` columns hold the remaining capacity of the open sequences, oldest first.
    remaining = np.empty((3, len(lengths)))
    open_ids = np.empty(len(lengths), np.int64)
    sequence_ids = np.empty_like(open_ids)
    offsets = np.empty_like(open_ids)
    open_count = sequence_count = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]], float)
        candidates = np.flatnonzero((remaining[:, :open_count] >= demand).all(axis=0))
        if len(candidates):
            slot = candidates[
                _fit_cost(
                    scale * remaining[:, candidates], scale * demand, capacity.rule
                ).argmin()
            ]
        else:
            slot = open_count
            open_count = open_count + 1
            sequence_count = sequence_count + 1
            remaining[:, slot], open_ids[slot] = limits[:, 0], sequence_count - 1
        sequence_ids[index], offsets[index] = (
            open_ids[slot],
            capacity.tokens - remaining[0, slot],
        )
        remaining[:, slot] -= demand[:, 0]
        if remaining[:, slot].min() <= 0:
            open_count -= 1
            remaining[:, slot:open_count] = remaining[:, slot + 1 : open_count + 1]
            open_ids[slot:open_count] = open_ids[slot + 1 : open_count + 1]
    return sequence_ids, offsets


def _fit_cost(remaining: np.ndarray, demand: np.ndarray, rule: str) -> np.ndarray:
    if rule == "dot_product":
        return -(remaining * demand).sum(axis=0) / np.linalg.norm(remaining, axis=0)
    return np.square(remaining - demand).sum(axis=0)
