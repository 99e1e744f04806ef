"""Algorithms for graphs in which nodes are neighbours when they share an attribute.

A graph is given as ``links_df``, a bipartite edge list of distinct pairs of ``node`` and ``via`` (the attribute).
A single ``via`` can link most of the nodes, so the node pairs that share it are never fully enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusmeter.operators.joins import skew_join
from campusmeter.operators.shaping import union_all
from campusmeter.sinks.scratch import materialise


def find_connected_groups(links_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its group's minimum node as ``group_id`` and its counts of ``nodes`` and ``vias``."""
    links_df = materialise(links_df)
    anchors_df = links_df.groupBy("via").agg(F.min("node").alias("anchor"))
    # Connecting each node to the minimum node of each of its vias preserves connectivity with one edge per link.
    star_edges_df = materialise(
        skew_join(links_df, anchors_df, "via", "inner").select("node", "anchor")
    )
    members_df = materialise(
        star_edges_df.groupBy("node")
        .agg(F.count_if(F.col("node") == F.col("anchor")).alias("anchored"))
        .join(
            find_connected_components(
                star_edges_df.selectExpr("anchor AS a", "node AS b").filter("a <> b")
            ),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("nodes"),
        F.sum("anchored").alias("vias"),
    )
    return skew_join(members_df, groups_df, "component", "inner").select(
        "node", "group_id", "nodes", "vias"
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the neighbour with the smallest hash, which shrinks any
    graph, even a long chain, by a constant factor in expectation. This repeats until no edges
    remain, which takes a logarithmic number of iterations.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialise(_select_representatives(edges_df, seed=len(mappings)))
        for endpoint in ("a", "b"):
            edges_df = skew_join(
                edges_df,
                mapping_df.toDF(endpoint, f"from_{endpoint}"),
                endpoint,
                "inner",
            )
        contracted_df = edges_df.selectExpr(
            "least(from_a, from_b) AS a", "greatest(from_a, from_b) AS b"
        ).filter("a <> b")
        edges_df = materialise(contracted_df.distinct())
        mappings.append(mapping_df)

    labels_df = mappings.pop().toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = skew_join(
            mapping_df, labels_df.toDF("leader", "component"), "leader"
        )
        labels_df = materialise(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels_df


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the node with the smallest hash among itself and its neighbours.

    Seed 0 compares node IDs instead of hashes, which contracts every star to its anchor in one iteration.
    """

    def build_sort_key(node_col: str) -> Column:
        node_hash = F.xxhash64(node_col, F.lit(seed)) if seed else F.lit(0)
        return F.struct(node_hash.alias("hash"), F.col(node_col).alias("holder"))

    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return adjacency_df.groupBy("node").agg(
        F.least(build_sort_key("node"), F.min(build_sort_key("neighbour")))[
            "holder"
        ].alias("leader")
    )


def propagate_labels(links_df: DataFrame, seeds_df: DataFrame, waves: int) -> DataFrame:
    """Propagate labels from the seed nodes for up to ``waves`` iterations.

    Returns each ``node`` reached, its ``label`` and the ``wave`` that assigned it (0 for seeds).
    In each wave, an unlabelled node takes the most common label among its neighbours; ties go to the smallest.
    Only the previous wave's nodes are counted, since an earlier neighbour would already have labelled the node.
    """
    counter = NeighbourLabelCounter(links_df)
    frontiers = [materialise(seeds_df.select("node", "label", F.lit(0).alias("wave")))]
    while len(frontiers) <= waves and not frontiers[-1].isEmpty():
        votes_df = (
            counter.votes(frontiers[-1], union_all(frontiers))
            .groupBy("node", "label")
            .sum("votes")
        )
        labels_df = votes_df.groupBy("node").agg(
            F.min(F.struct(-F.col("sum(votes)"), "label"))["label"].alias("label")
        )
        frontiers.append(
            materialise(labels_df.withColumn("wave", F.lit(len(frontiers))))
        )
    return union_all(frontiers)


class NeighbourLabelCounter:
    """Counts each node's distinct neighbours by label, without enumerating the node pairs of high-degree vias.

    Labelled nodes are counted per via. This double-counts a neighbour that shares two vias with a node, so
    inclusion-exclusion is applied: counts for pairs of vias are subtracted, those for triples added, and so on.
    With a node's vias ranked by descending degree, the via at rank ``r`` costs ``2 ** r`` such subsets. The vias
    for which this is cheaper than enumerating their nodes are the node's ``tallied`` vias. Each link therefore
    costs the cheaper of the two methods, and the work is linear as long as each node has few high-degree vias.
    """

    def __init__(self, links_df: DataFrame):
        links_df = materialise(links_df)
        shared_df = materialise(
            skew_join(
                links_df,
                links_df.groupBy("via").count().filter("count > 1"),
                "via",
                "inner",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "via")
        )
        # No count reaches 2^63. The explicit rank limit lets tasks prune a high-degree node's vias before the shuffle.
        tallied_df = (
            shared_df.withColumn("rank", rank)
            .filter("rank <= 63")
            .filter("shiftleft(1L, rank - 1) < count")
        )
        self._nodes = materialise(
            tallied_df.groupBy("node").agg(
                F.sort_array(F.collect_list("via")).alias("tallied")
            )
        )
        joined_df = skew_join(shared_df.drop("count"), self._nodes, "node", "inner")
        self._links = materialise(
            joined_df.withColumn("singly", ~F.array_contains("tallied", F.col("via")))
        )
        subset_masks_sql = (
            "explode(sequence(1L, shiftleft(1L, size(tallied)) - 1)) AS choice"
        )
        self._subsets = materialise(
            self._nodes.select("tallied")
            .distinct()
            .selectExpr("tallied", subset_masks_sql)
            .selectExpr(
                "tallied",
                "filter(tallied, (via, bit) -> getbit(choice, bit) = 1) AS subset",
            )
        )

    def votes(self, frontier_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
        """Return partial ``votes`` that sum to each unlabelled ``node``'s frontier neighbour count per ``label``."""
        pairs_df = self.meetings(frontier_df, labelled_df).filter(
            "NOT arrays_overlap(tallied, theirs)"
        )
        pair_votes_df = (
            pairs_df.select("node", "voter", "label")
            .distinct()
            .selectExpr("node", "label", "1L AS votes")
        )
        tallied_votes_df = (
            self.corrections(frontier_df)
            .groupBy("tallied", "label")
            .agg(F.sum("votes").alias("votes"))
        )
        unlabelled_df = self._nodes.join(labelled_df, "node", "left_anti")
        return pair_votes_df.unionByName(
            skew_join(
                unlabelled_df, materialise(tallied_votes_df), "tallied", "inner"
            ).drop("tallied")
        )

    def corrections(self, frontier_df: DataFrame) -> DataFrame:
        """Return the inclusion-exclusion terms: signed ``votes`` for each subset of each list of ``tallied`` vias."""
        label_counts_df = (
            self._nodes.join(frontier_df, "node").groupBy("tallied", "label").count()
        )
        subset_counts_df = (
            label_counts_df.join(self._subsets, "tallied")
            .groupBy("subset", "label")
            .agg(F.sum("count").alias("count"))
        )
        terms_df = skew_join(
            self._subsets, materialise(subset_counts_df), "subset", "inner"
        )
        return terms_df.selectExpr(
            "tallied", "label", "if(size(subset) % 2 = 1, count, -count) AS votes"
        )

    def meetings(self, frontier_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
        """Pair each unlabelled ``node`` with each frontier ``voter`` on shared vias not ``tallied`` by both."""
        targets_df = self._links.join(labelled_df, "node", "left_anti")
        sources_df = materialise(
            self._links.join(frontier_df, "node").selectExpr(
                "via", "node AS voter", "label", "tallied AS theirs", "singly"
            )
        )
        pairs_df = skew_join(
            targets_df.filter("NOT singly"),
            sources_df.filter("singly").drop("singly"),
            "via",
            "inner",
        )
        return pairs_df.unionByName(
            skew_join(
                sources_df.drop("singly"), targets_df.filter("singly"), "via", "inner"
            )
        )
