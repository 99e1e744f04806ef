"""Approximate nearest neighbours by inner product over balanced posting lists (based on SPANN, Chen et al., 2021).

Each vector is assigned to its nearest centroid, or replicated to several near a cluster boundary. A
query traverses the centroid graph and probes the lists within a given ratio of the nearest centroid's
distance. The ratio is tuned to the minimum that reaches the target recall against brute-force search
on a sample of the queries. An extra dimension projects all vectors onto a sphere, where the nearest
neighbour is also the one with the largest inner product (Bachrach et al., 2014).

The posting lists are concatenated and partitioned into equal-sized cells, each processed by one task.
A skewed list therefore spans several cells and is never truncated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    mix64,
)
from campusmeter.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    closure,
    unit,
)
from campusmeter.llm.frames import (
    AliasedTable,
    Columns,
    bounded_sample,
    schema_ddl,
    coalesce_batches,
    to_list_array,
    map_batches,
    map_cells,
)
from campusmeter.llm.posting_lists import PostingLists
from campusmeter.operators.ranking import get_top_k
from campusmeter.sinks.scratch import materialise

log = logging.getLogger(__name__)

# Evaluates to null if any component is null, and is non-finite if any component is non-finite.
_SQUARED_NORM = (
    "aggregate(vector, 0D, (total, each) -> total + double(each) * double(each))"
)
_TIE_BREAK_ORDER = [("id", "ascending"), ("row", "ascending")]
# Minimum number of sampled vectors per centroid.
_SAMPLED_PER_LIST = 8
# Batch size in bytes for the brute-force search.
_SCAN_BYTES = 16 << 20


@dataclass(frozen=True)
class IndexConfig:
    """Sizing and replication settings for a vector index.

    Posting lists hold about ``list_size`` vectors. Each vector is assigned to up to ``replicas`` lists
    whose centroids are within a factor ``closure`` of its nearest centroid's distance.

    Centroids are fitted to a sample of at most ``sample_numbers`` vector components in total. This
    limits how much data is collected and broadcast; larger tables get longer lists instead. Each task
    holds at most roughly ``cell_numbers`` components.
    """

    list_size: int = 128
    replicas: int = 4
    closure: float = 1.05
    sample_numbers: int = 1 << 22
    cell_numbers: int = 1 << 23


class VectorIndex(NamedTuple):
    """Materialised ``vectors`` with their ``lists``, the centroid graph, list ``sizes`` and max norm (``longest``)."""

    vectors: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    longest: float
    layout: IndexConfig

    @property
    def width(self) -> int:
        return self.graph.centroids.shape[1] - 1


class ProbeConfig(NamedTuple):
    """Distance ratio limits for graph traversal (``reach``) and probing (``ratio``), and their measured ``recall``."""

    ratio: float
    reach: float
    recall: float | None = None


# Probes every posting list, so the results are exact.
EXHAUSTIVE = ProbeConfig(math.inf, math.inf, 1.0)


def build_index(
    vectors: DataFrame,
    config: IndexConfig = IndexConfig(),
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> VectorIndex:
    """File every vector in its posting lists, stored under ``spark.checkpoint.dir``.

    Vectors that are null, empty or zero, or have a null or non-finite component, take no part. Those
    shorter than the longest are padded with zeros. Rows with null or equal ids, repeated rows too, are
    separate vectors. An empty table gives an index in which nothing is found. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, embedding)
    max_exprs = [
        "coalesce(max(size(vector)), 1)",
        f"coalesce(sqrt(max({_SQUARED_NORM})), 1)",
    ]
    num_vectors, width, max_norm = valid_df.selectExpr("count(*)", *max_exprs).first()
    sample = bounded_sample(
        valid_df, num_vectors, max(config.sample_numbers // width, 1)
    ).toArrow()
    points = _project_to_sphere(
        _to_matrix(sample["vector"], width) if len(sample) else np.zeros((1, width)),
        max_norm,
    )
    num_lists = max(
        min(
            math.ceil(num_vectors / config.list_size), len(points) // _SAMPLED_PER_LIST
        ),
        1,
    )
    centroids = vectors.sparkSession.sparkContext.broadcast(
        fit_balanced_centroids(points, num_lists)
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            projected = _project_to_sphere(_to_matrix(batch["vector"], width), max_norm)
            assignments = closure(
                projected, centroids.value, config.replicas, config.closure
            )
            list_ids = to_list_array(
                assignments[assignments >= 0],
                lengths_to_offsets((assignments >= 0).sum(axis=1)),
            )
            yield {"id": batch["id"], "vector": batch["vector"], "lists": list_ids}

    assigned_df = map_batches(
        valid_df,
        assign_lists,
        f"{schema_ddl(valid_df, 'id', 'vector')}, lists array<int>",
    )
    indexed_df = materialise(
        assigned_df.withColumn("row", F.monotonically_increasing_id())
    )
    postings_df = indexed_df.selectExpr("posexplode(lists) AS (choice, list)")
    list_counts = (
        postings_df.groupBy("list")
        .agg(F.expr("count_if(choice = 0)"), F.count("*"))
        .toArrow()
    )
    primary_counts, sizes = np.zeros((2, len(centroids.value)), np.int64)
    non_empty_ids = list_counts[0].to_numpy()
    primary_counts[non_empty_ids], sizes[non_empty_ids] = (
        list_counts[1].to_numpy(),
        list_counts[2].to_numpy(),
    )
    return VectorIndex(
        indexed_df,
        CentroidGraph.of(centroids.value, primary_counts),
        sizes,
        max_norm,
        config,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    probe_config: ProbeConfig | None = None,
    *,
    query_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    If ``probe_config`` is omitted, it is chosen by ``tune_probing``. Scores are summed in double precision
    in component order, and ties are broken by ascending id, nulls last. Fewer than ``k`` results are returned
    only if the index has too few vectors. A query's own row, matched by id and vector, is excluded.

    Queries are validated like the vectors in ``build_index`` and then deduplicated. Different vectors
    that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_df = materialise(
        _filter_valid_vectors(queries, query_id, embedding).distinct()
    )
    probe_config = probe_config or tune_probing(
        index, valid_df, k, query_id="id", embedding="vector"
    )
    offsets = lengths_to_offsets(index.sizes)
    width = index.width
    spark = queries.sparkSession
    postings_per_task = math.ceil(offsets[-1] / spark.sparkContext.defaultParallelism)
    cell_size = max(min(index.layout.cell_numbers // width, postings_per_task), 1)
    routing_broadcast = spark.sparkContext.broadcast((tuple(index.graph), offsets))

    def route_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        _, offsets = routing_broadcast.value
        for batch in batches:
            row, list_ids = _list_entries(batch["lists"])
            salts = (
                mix64(batch["row"].to_numpy().view(np.uint64)) >> np.uint64(1)
            ).view(np.int64)
            yield _explode_by_cell(
                batch,
                row,
                list_ids,
                (offsets[list_ids] + salts[row] % np.diff(offsets)[list_ids])
                // cell_size,
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        graph = CentroidGraph(*routing_broadcast.value[0])
        offsets = routing_broadcast.value[1]
        for batch in batches:
            for probes in graph.search(
                _project_queries(_to_matrix(batch["query"], width)),
                k + 1,
                probe_config.reach,
            ):
                row, list_ids, _ = probes.take(
                    (probes.distance <= probe_config.ratio)
                    & (np.diff(offsets)[probes.centroid] > 0)
                )
                first_cell = offsets[list_ids] // cell_size
                num_cells = (offsets[list_ids + 1] - 1) // cell_size - first_cell + 1
                yield _explode_by_cell(
                    batch,
                    np.repeat(row, num_cells),
                    np.repeat(list_ids, num_cells),
                    concat_ranges(first_cell, num_cells),
                )

    def search_cell(
        cell_vectors: pa.Table, query_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        cell_vectors = cell_vectors.sort_by(_TIE_BREAK_ORDER)
        postings = PostingLists(
            _to_matrix(cell_vectors["vector"], width),
            *_list_entries(cell_vectors["lists"]),
            k + 1,
        )
        for batch in query_batches:
            hits = postings.nearest(
                _to_matrix(batch["query"], width), *_list_entries(batch["lists"])
            )
            query_cols = {
                name: batch[name].take(hits.query) for name in ("query_id", "key")
            }
            neighbour_cols = {
                name: cell_vectors[name].take(hits.member) for name in ("id", "row")
            }
            is_self_match = pc.equal(
                cell_vectors["key"].take(hits.member), query_cols["key"]
            )
            yield {
                **query_cols,
                **neighbour_cols,
                "own": is_self_match,
                "score": hits.score,
            }

    vector_df = _with_hash_key(index.vectors)
    query_df = _with_hash_key(valid_df).withColumnsRenamed(
        {"id": "query_id", "vector": "query"}
    )
    routing_schema = "key long, lists array<int>, cell long"
    routed_vectors = map_batches(
        vector_df,
        route_vectors,
        f"{schema_ddl(vector_df, 'id', 'vector', 'row')}, {routing_schema}",
    )
    routed_queries = map_batches(
        query_df,
        route_queries,
        f"{schema_ddl(query_df, 'query_id', 'query')}, {routing_schema}",
    )
    cells_df = routed_vectors.unionByName(
        routed_queries, allowMissingColumns=True
    ).withColumn("visitor", F.isnull("row"))
    hit_schema = f"{schema_ddl(query_df, 'query_id', 'key')}, {schema_ddl(vector_df, 'id', 'row')}, own boolean, score double"
    return _merge_top_k(map_cells(cells_df, search_cell, hit_schema), k)


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-cell hits into each query's top ``k``, deduplicating replicas and dropping the first self-match."""
    rank_window = Window.partitionBy("query_id", "key").orderBy(
        F.desc("score"), F.asc_nulls_last("id"), "row"
    )
    self_match_count = F.count_if("own").over(rank_window)
    candidates_df = (
        hits.repartition("key")
        .distinct()
        .withColumns(
            {"place": F.row_number().over(rank_window), "own_so_far": self_match_count}
        )
        .filter("NOT (own AND own_so_far = 1)")
    )
    ranked_df = candidates_df.selectExpr(
        "query_id", "place - int(own_so_far > 0) AS rank", "id AS vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.96,
    sample_size: int = 256,
    query_id: str = "vec_id",
    embedding: str = "embedding",
) -> ProbeConfig:
    """Find the smallest probe settings that reach the target ``recall`` on up to ``sample_size`` sampled queries.

    The ground truth comes from one brute-force scan of the index. Vectors with no cluster structure
    require probing a large fraction of the lists, in which case the index gives little speedup.
    """
    valid_df = _filter_valid_vectors(queries, query_id, embedding)
    sample = _with_hash_key(
        bounded_sample(valid_df, valid_df.count(), sample_size)
    ).toArrow()
    vectors = _to_matrix(sample["vector"], index.width)
    ground_truth = _exact_neighbours(index, vectors, k + 1)
    ground_truth = ground_truth.filter(
        pc.not_equal(ground_truth["key"], sample["key"].take(ground_truth["query"]))
    )
    if not len(ground_truth):
        return EXHAUSTIVE
    neighbour_rows, list_ids = _list_entries(ground_truth["lists"])

    def get_required_ratios(reach: float) -> np.ndarray:
        """Return, for each true neighbour, the smallest distance ratio among its lists found by the graph search."""
        ratios = np.full((len(vectors), len(index.sizes)), np.inf)
        for probes in index.graph.search(_project_queries(vectors), k + 1, reach):
            ratios[probes.query, probes.centroid] = probes.distance
        list_ratios = ratios[ground_truth["query"].to_numpy()[neighbour_rows], list_ids]
        return np.minimum.reduceat(
            list_ratios, np.flatnonzero(run_start_mask(neighbour_rows))
        )

    def get_min_ratio(required_ratios: np.ndarray) -> float:
        return max(
            float(
                np.sort(required_ratios)[math.ceil(recall * len(required_ratios)) - 1]
            ),
            1.0,
        )

    reach = get_min_ratio(get_required_ratios(math.inf))
    while math.isinf(
        ratio := get_min_ratio(required_ratios := get_required_ratios(reach))
    ):
        reach += max(reach - 1, 0.01) / 4
    probe_config = ProbeConfig(ratio, reach, float(np.mean(required_ratios <= ratio)))
    log.info(
        "%d sampled queries of %d posting lists: %s",
        len(sample),
        len(index.sizes),
        probe_config,
    )
    return probe_config


def _exact_neighbours(index: VectorIndex, queries: np.ndarray, k: int) -> pa.Table:
    """Return the ``key`` and ``lists`` of the exact ``k`` nearest neighbours for each ``query`` index in a sample."""
    query_broadcast = index.vectors.sparkSession.sparkContext.broadcast(queries)
    width = index.width

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_rows = np.arange(len(query_broadcast.value))
        for chunk in coalesce_batches(batches, _SCAN_BYTES):
            chunk, vector_rows = chunk.sort_by(_TIE_BREAK_ORDER), np.arange(len(chunk))
            flat_index = PostingLists(
                _to_matrix(chunk["vector"], width),
                vector_rows,
                np.zeros_like(vector_rows),
                k,
            )
            hits = flat_index.nearest(
                query_broadcast.value, query_rows, np.zeros_like(query_rows)
            )
            neighbour_cols = {
                name: chunk[name].take(hits.member)
                for name in ("id", "row", "key", "lists")
            }
            yield {**neighbour_cols, "query": hits.query, "score": hits.score}

    vector_df = _with_hash_key(index.vectors)
    hits_df = map_batches(
        vector_df,
        search_partition,
        f"{schema_ddl(vector_df, 'id', 'row', 'key', 'lists')}, query int, score double",
    )
    top_k_df = get_top_k(
        hits_df, ["query"], [F.desc("score"), F.asc_nulls_last("id"), F.asc("row")], k
    )
    return top_k_df.select("query", "key", "lists").toArrow()


def _filter_valid_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Keep vectors with a finite, non-zero norm. Spark orders NaN above infinity, so one comparison excludes both."""
    vectors = AliasedTable(table).pick(id=vec_id, vector=embedding)
    return vectors.filter(f"ln({_SQUARED_NORM}) < double('infinity')")


def _with_hash_key(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "key",
        F.xxhash64(F.col("id").cast("string"), F.col("vector").cast("array<double>")),
    )


def _list_entries(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    return (
        row_indices(lengths_to_offsets(pc.list_value_length(column).to_numpy())),
        pc.list_flatten(column).to_numpy(),
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``width``, which does not affect scores."""
    sizes = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix[:, :width]


def _project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    ).astype(np.float32)


def _project_queries(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([unit(vectors), np.zeros(len(vectors))]).astype(np.float32)


def _explode_by_cell(
    batch: pa.RecordBatch, row: np.ndarray, list_ids: np.ndarray, cell: np.ndarray
) -> Columns:
    """Return one record per (row, cell) pair, with the row's posting ``lists`` in that cell."""
    order = np.lexsort((cell, row))
    row, cell = row[order], cell[order]
    starts = np.flatnonzero(run_start_mask(row) | run_start_mask(cell))
    input_cols = {name: batch[name].take(row[starts]) for name in batch.column_names}
    return {
        **input_cols,
        "lists": to_list_array(list_ids[order], np.append(starts, len(row))),
        "cell": cell[starts],
    }
