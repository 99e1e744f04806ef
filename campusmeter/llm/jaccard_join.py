"""An exact n-gram Jaccard self-join that groups near duplicates, with R-trees of count vectors.

Signatures (see ``Similarity``) tell which sets could be similar at all, and bring those together in
*neighbourhoods* without losing a pair. In each, the sets are indexed as points of a ``CountTree``,
and only the pairs that survive its bound are verified. Pairs already known to be connected are
skipped, so a group of copies costs about one verification per member rather than one per pair.
Texts that share a template, but each have too much of their own, never enter its neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)
from campusmeter.llm.bloom import split_by_bloom_filter
from campusmeter.llm.frames import (
    ROW_KEY,
    AliasedTable,
    Columns,
    batch_builder,
    schema_ddl,
    to_list_array,
    map_batches,
    row_key,
    iter_chunks,
)
from campusmeter.llm.rtree import CountTree
from campusmeter.llm.shingles import FREQUENCY_TABLE_SIZE, ShingleSets, Similarity
from campusmeter.llm.texts import Texts
from campusmeter.operators.graph import find_connected_components
from campusmeter.operators.joins import skew_join
from campusmeter.sinks.scratch import materialise

# The shingles that one R-tree takes: 2 MB of hashes. Each set counts as if it had ``_SET_OVERHEAD`` more.
TILE_SHINGLES = 1 << 18
_SET_OVERHEAD = 64

_PROFILE_SCHEMA = "digest binary, n_shingles long, n_signatures long, least_shared long, cell int, repeats long"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tile_shingles: int = TILE_SHINGLES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, and the ``component_id`` and ``component_size`` of its group.

    Similar documents are linked, a pair exactly at the threshold included. A group is all that links
    reach, and is named by its least id. Words are runs without ASCII white space, A-Z in lower case,
    and shingles are compared by 64-bit hashes. A neighbourhood of over ``tile_shingles`` is joined in
    tiles by many tasks, with the same result.

    A null or wordless text has no shingle and is a group of its own; a long one is compared whole.
    Rows with null or equal ids are separate documents, so repeated rows are copies of each other. A
    null id names a group only if it has no other. Ids keep their type. An empty table gives none. Other
    columns are ignored.
    """
    carried = AliasedTable(docs)
    members = _group_documents(
        carried.rows, carried[doc_id], carried[text], similarity, tile_shingles
    )
    return members.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The row with the least id from each of the ``near_duplicate_groups``, with the columns it came with.

    Of several rows with the same id and text, one stays, chosen by a hash of their other columns.
    """
    carried = AliasedTable(docs)
    members = materialise(
        _group_documents(
            carried.rows, carried[doc_id], carried[text], similarity, TILE_SHINGLES
        )
    )
    keyed = carried.rows.withColumns(row_key(carried[doc_id], carried[text]))
    contested, unique = split_by_bloom_filter(
        keyed, members.filter("component_size > 1 OR n_shingles = 0"), ROW_KEY
    )
    firsts = members.filter("id = first.id AND mark = first.mark").select(*ROW_KEY)
    others = F.struct(*(name for name in carried.rows.columns if name != carried[text]))
    order = [F.asc_nulls_last(carried[doc_id]), F.xxhash64(others.cast("string"))]
    turn = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*order))
    winners = (
        contested.withColumn("turn", turn)
        .filter("turn = 1")
        .join(firsts.distinct(), ROW_KEY, "left_semi")
    )
    return carried.restore(winners.drop("turn").unionByName(unique))


def _group_documents(
    rows: DataFrame, doc_id: str, text: str, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Each document's key and size, with the ``first`` document and the ``component_size`` of its group."""
    keyed = rows.withColumns(row_key(doc_id, text))
    docs = keyed.selectExpr(*ROW_KEY, f"{doc_id} AS doc_id", f"{text} AS text")
    schema = f"{schema_ddl(docs, *ROW_KEY, 'doc_id')}, {_PROFILE_SCHEMA}"
    census = materialise(
        map_batches(docs, partial(_profile_documents, similarity=similarity), schema)
    )
    members = census.filter("cell IS NULL")
    commonness = rows.sparkSession.sparkContext.broadcast(
        _build_frequency_table(census.filter("cell IS NOT NULL"))
    )
    sets = _candidate_sets(docs.select("id", "text"), members, similarity, commonness)
    labels = _find_components(sets, similarity.percent, tile_shingles)

    itself = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    copies = members.groupBy("digest").agg(
        F.min(itself).alias("first"), F.count("*").alias("component_size")
    )
    linked = (
        sets.join(labels, "node")
        .groupBy("digest")
        .agg(F.min("component").alias("component"))
    )
    classes = materialise(
        copies.filter("digest IS NOT NULL").join(linked, "digest", "left")
    )
    joined = classes.filter("component IS NOT NULL")
    alone = classes.filter("component IS NULL")
    totals = joined.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("component_size").alias("component_size")
    )
    groups = alone.unionByName(
        skew_join(joined.select("digest", "component"), totals, "component", "inner")
    )
    return skew_join(
        members.select(*ROW_KEY, "doc_id", "n_shingles", "digest"), groups, "digest"
    ).withColumns(
        {
            "first": F.coalesce("first", itself),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def _profile_documents(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[Columns]:
    """A row for each document, and a row for each hash cell whose shingles recur between nearby documents."""
    repeats = np.zeros(FREQUENCY_TABLE_SIZE, np.uint32)
    for slab in iter_chunks(batches, "text"):
        sets = ShingleSets.of_texts(Texts.of(slab["text"]), similarity.words)
        ordered = np.sort(sets.values)
        np.add.at(
            repeats,
            ordered[~run_start_mask(ordered)] % np.uint64(FREQUENCY_TABLE_SIZE),
            np.uint32(1),
        )
        yield {
            "digest": sets.digests(),
            "n_shingles": sets.sizes,
            "n_signatures": similarity.prefix_lengths(sets.sizes),
            "least_shared": similarity.least_shared(sets.sizes),
            **{name: slab[name] for name in (*ROW_KEY, "doc_id")},
        }
    cells = np.flatnonzero(repeats)
    yield {"cell": cells, "repeats": repeats[cells]}


def _build_frequency_table(repeats: DataFrame) -> np.ndarray:
    """A fixed-size table that puts boilerplate last in the order of shingles, and so keeps it out of signatures."""
    level = (F.floor(F.log2(F.sum("repeats"))) + 1).cast("byte")
    cells = repeats.groupBy("cell").agg(level.alias("level")).toArrow()
    table = np.zeros(FREQUENCY_TABLE_SIZE, np.uint8)
    table[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    return table


def _candidate_sets(
    docs: DataFrame, members: DataFrame, similarity: Similarity, commonness: Broadcast
) -> DataFrame:
    """One ``node`` for each distinct set that shares enough signatures with the corpus to have a partner."""

    def signed(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, ShingleSets, ShingleSets]]:
        for slab in iter_chunks(batches, "text"):
            sets = ShingleSets.of_texts(Texts.of(slab["text"]), similarity.words)
            yield slab, sets, similarity.signatures(sets, commonness.value)

    def list_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for slab, _, signatures in signed(batches):
            yield {
                "signature": signatures.values,
                "id": np.repeat(slab["id"].to_numpy(), signatures.sizes),
            }

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, sets, signatures in signed(batches):
            yield {
                "digest": sets.digests(),
                "size": sets.sizes,
                "least_shared": similarity.least_shared(sets.sizes),
                "extension": similarity.extension(sets.sizes),
                "signatures": to_list_array(
                    signatures.values.view(np.int64), signatures.offsets
                ),
                "shingles": sets.pack(),
            }

    # Counting the signatures that nobody shares needs no join, and leaves nothing of a hot signature but a count.
    listed = map_batches(docs, list_signatures, "signature long, id long")
    holders = listed.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("id").alias("id")
    )
    unshared = (
        holders.filter("holders = 1").groupBy("id").agg(F.count("*").alias("unshared"))
    )
    same_id = Window.partitionBy("id")
    counted = members.join(unshared, "id", "left").withColumn(
        "shared", F.sum("n_signatures").over(same_id) - F.coalesce("unshared", F.lit(0))
    )
    hopeful = counted.filter("n_shingles > 0 AND shared >= least_shared")
    chosen = materialise(
        hopeful.groupBy("digest").agg(F.min("id").alias("id")).select("id")
    )
    schema = "digest binary, size long, least_shared long, extension long, signatures array<long>, shingles binary"
    possible, _ = split_by_bloom_filter(docs, chosen, ["id"])
    sets = map_batches(
        possible.join(chosen, "id", "left_semi"), describe, schema
    ).filter("size > 0")
    return materialise(sets.withColumn("node", F.monotonically_increasing_id()))


def _assign_pivots(sets: DataFrame, percent: int) -> DataFrame:
    """Each ``node`` under the ``pivot`` of every neighbourhood it could visit, and its ``largest_partner`` there.

    The holders of a signature go to its least node. Near copies share most signatures, and so make
    the journey only a few times. The first few shingles that similar sets share, from ``least_shared``
    up to ``extension`` of them, are signatures of both, and the sets need only meet at the rarest of
    those. So each may skip one fewer than ``least_shared`` of its commonest. And of its shingles before
    the one at which they meet, only the commoner can be shared, which limits the partner's size.
    """
    signatures = F.posexplode("signatures").alias("place", "signature")
    postings = sets.select("node", "size", "least_shared", "extension", signatures)
    blocks = postings.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("node").alias("pivot")
    )
    commonest_first = Window.partitionBy("node").orderBy(F.desc("holders"), "signature")
    overlap = "size - place + least(place, rank - 1, extension - 1)"
    return materialise(
        skew_join(postings, blocks.filter("holders > 1"), "signature", "inner")
        .withColumn("rank", F.row_number().over(commonest_first))
        .filter("rank >= least_shared")
        .groupBy("pivot", "node", "size")
        .agg(
            F.expr(
                f"max({overlap}) * {100 + percent} DIV {percent} - size AS largest_partner"
            )
        )
    )


def _build_neighbourhoods(
    sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """The visits that can lead to a link, and the ``tiles`` that their neighbourhood needs.

    A set ``leads`` if it could be the smaller one of a pair there. Any other needs a leader that suits it.
    """
    visits = _assign_pivots(sets, percent).withColumn(
        "leads", F.expr("largest_partner >= size")
    )
    leaders = visits.filter("leads").groupBy("pivot")
    limits = leaders.agg(
        F.min("size").alias("smallest"), F.max("largest_partner").alias("largest")
    )
    suited = skew_join(visits, limits, "pivot", "inner").filter(
        "size <= largest AND largest_partner >= smallest"
    )
    tiles = F.least(
        F.ceil(F.sum(F.col("size") + _SET_OVERHEAD) / tile_shingles),
        F.floor(F.count("*") / 2),
    )
    sizes = materialise(
        suited.groupBy("pivot").agg(tiles.alias("tiles")).filter("tiles > 0")
    )
    return skew_join(suited.select("pivot", "node", "leads"), sizes, "pivot", "inner")


def _find_components(sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """The ``component`` of each ``node`` that has a link."""
    visits = _build_neighbourhoods(sets, percent, tile_shingles)
    # A large neighbourhood is dealt into tiles twice over, so that the links of its tiles hang together.
    second = F.when(F.col("tiles") > 1, F.col("tiles") + _assign_tile("tiles", seed=1))
    seats = visits.withColumn(
        "cell",
        F.explode(F.array_compact(F.array(_assign_tile("tiles", seed=0), second))),
    )
    links = _join_cells(
        seats.selectExpr("pivot", "cell", "node", "node AS label", "leads AS probes"),
        sets,
        percent,
    )
    labels = find_connected_components(links)
    tiled = visits.filter("tiles > 1")
    if tiled.isEmpty():
        return labels

    further = find_connected_components(
        _join_cells(_assign_remaining_cells(tiled, labels), sets, percent)
    ).toDF("label", "component")
    known = (
        sets.select("node")
        .join(labels, "node", "left")
        .selectExpr("node", "coalesce(component, node) AS label")
    )
    return skew_join(known, further, "label").selectExpr(
        "node", "coalesce(component, label) AS component"
    )


def _assign_tile(tiles: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("pivot", "node", F.lit(seed)), F.col(tiles))


def _assign_remaining_cells(tiled: DataFrame, labels: DataFrame) -> DataFrame:
    """Cells in which some sets of a neighbourhood meet all the others there.

    Every missing link has a leader at one end, and a set outside the largest component at one end. So
    either kind will do, and the scarcer is taken. That keeps a huge group of near copies, or a crowd
    around a few leaders, from costing the square of its size.
    """
    label = F.coalesce("component", "node").alias("label")
    visits = materialise(
        tiled.join(labels, "node", "left").select(
            "pivot", "node", "tiles", "leads", label
        )
    )
    largest = F.max(F.struct("count", "label"))
    outside = F.sum("count") - largest["count"]
    leading = F.sum("leaders")
    outer_tiles = F.ceil(F.least(outside, leading) / F.sum("count") * F.max("tiles"))
    unsettled = (
        visits.groupBy("pivot", "tiles", "label")
        .agg(F.count("*").alias("count"), F.count_if("leads").alias("leaders"))
        .groupBy("pivot")
        .agg(
            F.when(outside <= leading, largest["label"]).alias("settled"),
            outer_tiles.alias("outer_tiles"),
        )
        .filter("outer_tiles > 0")
    )

    def across(tiles: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))

    present = skew_join(visits, materialise(unsettled), "pivot", "inner")
    seekers = present.filter("coalesce(label <> settled, leads)").withColumn(
        "inner", across("tiles")
    )
    probing = seekers.withColumns(
        {"outer": _assign_tile("outer_tiles", seed=2), "probes": F.lit(True)}
    )
    indexed = present.withColumn("outer", across("outer_tiles"))
    seats = probing.unionByName(
        indexed.withColumns(
            {"inner": _assign_tile("tiles", seed=3), "probes": F.lit(False)}
        )
    )
    # Once their size is known, a few seats can go to the sets instead of all the sets being shuffled again.
    return materialise(
        seats.selectExpr(
            "pivot", "outer * tiles + inner AS cell", "node", "label", "probes"
        )
    )


def _join_cells(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` between labels, enough of them to connect all that is similar within each cell."""
    build = batch_builder("a long, b long")

    def join(cell: pa.Table) -> pa.Table:
        found = _link(
            ShingleSets.unpack(cell["shingles"]),
            cell["label"].to_numpy(),
            cell["probes"].to_numpy(),
            percent,
        )
        ends = np.array(list(found), np.int64).reshape(-1, 2)
        return pa.Table.from_batches([build({"a": ends[:, 0], "b": ends[:, 1]})])

    seated = seats.join(sets.select("node", "shingles"), "node")
    return materialise(
        seated.groupBy("pivot", "cell").applyInArrow(join, "a long, b long").distinct()
    )


def _link(
    sets: ShingleSets, labels: np.ndarray, probes: np.ndarray, percent: int
) -> set[tuple[int, int]]:
    """Search one R-tree with each probing set, and tie every label to the least one it gets connected with."""
    sizes, count = sets.sizes, len(labels)
    numbers = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    shared = np.bincount(numbers)[numbers] > 1
    # With about one shingle to a group the bound is tight, yet far cheaper than a verification.
    groups = max(len(sets.values) // count, 1)
    coordinates = row_indices(sets.offsets) * groups + (
        sets.values % np.uint64(groups)
    ).view(np.int64)
    points = (
        np.bincount(coordinates[shared], minlength=count * groups)
        .astype(np.int32)
        .reshape(count, groups)
    )
    lone = sizes - points.sum(axis=1)
    tree = CountTree(points, lone)
    holder = np.full(len(numbers), -1, np.int32)

    merged = labels.copy()
    unsearched = np.ones(count, bool)
    for probe in np.flatnonzero(probes):
        unsearched[probe] = False
        wanted = unsearched & (merged != merged[probe])
        if not wanted.any():
            continue
        holder[numbers[sets.offsets[probe] : sets.offsets[probe + 1]]] = probe
        survivors = tree.search(points[probe], percent, wanted, lone[probe])
        at_once = 4
        while len(survivors):
            tried = survivors[:at_once]
            survivors = survivors[at_once:]
            held = (
                holder[numbers[concat_ranges(sets.offsets[tried], sizes[tried])]]
                == probe
            )
            overlaps = row_sums(held, lengths_to_offsets(sizes[tried]))
            similar = tried[
                100 * overlaps >= percent * (sizes[probe] + sizes[tried] - overlaps)
            ]
            if len(similar):
                joined = np.append(merged[similar], merged[probe])
                merged[np.isin(merged, joined)] = joined.min()
                survivors = survivors[merged[survivors] != merged[probe]]
            at_once *= 4
    moved = merged != labels
    return set(zip(merged[moved].tolist(), labels[moved].tolist()))
