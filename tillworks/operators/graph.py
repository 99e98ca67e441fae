"""Iterative algorithms on undirected graphs, given as tables of ``src`` and ``dst`` node ids."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.joins import lookup_join
from tillworks.operators.ordered import OrderedRows, total
from tillworks.sources.scratch import materialize, rolling_table

ITERATIONS_PER_TABLE = 5
FINAL_EDGES = 500_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.select(inline(array(struct("src", "dst"), reverse)), *other_columns)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its ``leader``."""
    for endpoint in ("src", "dst"):
        joined = edges.join(leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.withColumn(endpoint, col("leader")).select(*edges.columns)
    return edges


def _label_groups(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Compose the ``node`` to ``leader`` mappings and add each group's minimum node id and size."""

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("leader", "onward"), "leader", "left")
        return joined.withColumn("leader", coalesce("onward", "leader")).select(
            *earlier.columns
        )

    # Later mappings are smaller, so compose them first.
    mappings = [nodes.withColumn("leader", col("node")), *merges]
    groups = materialize(reduce(compose_mappings, reversed(mappings)), "groups")
    labels = groups.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(groups, labels, ["leader"], "inner").drop("leader")


def _final_merges(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum id as ``leader``. Edges must fit in one task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, endpoints = np.unique(
            pa.Table.from_batches(batches).columns, return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch([nodes, nodes[roots]], ["src", "dst"])

    return edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "leader")


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_final_edges: int = FINAL_EDGES
) -> DataFrame:
    """Label each ``node`` with its component's ``group_id`` (minimum node id) and ``group_size``.

    Each iteration merges a node into the lowest-hash node in its neighbourhood. The graph shrinks
    by a constant factor regardless of shape, so an n-node chain takes about log n iterations
    (Bögeholz et al., "In-database connected component analysis", 2020). The last iterations
    would each launch several jobs for only a few rows, so a single task finishes with union-find
    once at most ``max_final_edges`` edges remain.
    """
    merges = []
    with rolling_table(edges.sparkSession, "edges") as write_edges:
        for seed in count():
            non_loop_edges = edges.where(col("src") != col("dst"))
            edges = non_loop_edges.select(
                least("src", "dst"), greatest("src", "dst")
            ).toDF("src", "dst")
            edges = write_edges(edges.distinct())
            if (edge_count := edges.count()) <= max_final_edges:
                merges += (
                    [materialize(_final_merges(edges), "leaders")] if edge_count else []
                )
                break
            src_hash, dst_hash = (
                xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
            )
            min_neighbours = (
                symmetrize_edges(edges)
                .groupBy("src")
                .agg(min_by("dst", dst_hash).alias("dst"))
            )
            leader = when(dst_hash < src_hash, col("dst")).otherwise(col("src"))
            leaders = min_neighbours.select("src", leader).toDF("node", "leader")
            merges.append(materialize(leaders, "leaders"))
            edges = _contract_edges(edges, merges[-1])
    return _label_groups(nodes, merges)


def communities(edges: DataFrame) -> DataFrame:
    """Return each linked ``node``, its ``degree`` and its community's minimum id as ``group_id``.

    Greedily optimizes modularity with many merges per iteration (based on Schuetz and Caflisch,
    "Efficient modularity optimization by multistep greedy algorithm", 2008). Each iteration
    contracts the graph and increases modularity, until no merge of two communities would improve it.
    """
    spark, merges = edges.sparkSession, []
    links = symmetrize_edges(edges.select("src", "dst", "weight"))
    degrees = links.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = degrees = materialize(degrees, "degrees")
    total_weight = float(nodes.agg(F.sum("degree")).first()[0] or 1)
    with (
        rolling_table(spark, "links") as write_links,
        rolling_table(spark, "wishes") as write_proposals,
        rolling_table(spark, "degrees") as write_degrees,
    ):
        for seed in count():
            proposals = write_proposals(
                _propose_merges(links, degrees, total_weight, seed)
            )
            if proposals.isEmpty():
                break
            assignments = degrees.join(
                _select_compatible_merges(proposals, total_weight, seed), "node", "left"
            )
            leaders = assignments.select(
                "node", coalesce("leader", "node").alias("leader")
            )
            merges.append(materialize(leaders, "leaders"))
            contracted = _contract_edges(links, merges[-1]).groupBy("src", "dst")
            links = write_links(contracted.agg(F.sum("weight").alias("weight")))
            degrees = write_degrees(
                links.groupBy("src").sum("weight").toDF(*nodes.columns)
            )
    return _label_groups(nodes, merges)


def _propose_merges(
    links: DataFrame, degrees: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return each node's highest-gain edge, if the gain is positive and ``dst`` has higher degree.

    Ties are broken by hashes reseeded on each iteration, so a chain of equal-degree nodes merges
    along its entire length.
    """

    def degree_sort_key(endpoint: str) -> Column:
        return struct(f"{endpoint}_degree", xxhash64(lit(seed), endpoint), endpoint)

    candidates = links.where(col("src") != col("dst"))
    for endpoint in ("src", "dst"):
        candidates = candidates.join(
            degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    gain = (
        col("weight")
        - col("src_degree").cast("double") * col("dst_degree") / total_weight
    )
    gain_sort_key = struct(
        gain, xxhash64(lit(seed), least("src", "dst"), greatest("src", "dst"))
    )
    best = (
        candidates.where(gain > 0)
        .groupBy("src")
        .agg(max_by(struct("*"), gain_sort_key).alias("best"))
    )
    return best.select("best.*").where(degree_sort_key("dst") > degree_sort_key("src"))


def _select_compatible_merges(
    proposals: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Select one or more non-conflicting merge proposals, returned as ``node`` and ``leader``.

    A node can only merge into a target that is not itself moving. A hash decides whether a target
    drops its own proposal. Each leader accepts its most tightly connected nodes first, as long as
    each merge still increases modularity.
    """
    is_pinned = xxhash64(lit(~seed), "dst") > 0
    pinned_nodes = proposals.where(is_pinned).select(col("dst").alias("src")).distinct()
    candidates = proposals.join(pinned_nodes, "src", "left_anti")
    merges = lookup_join(
        candidates, candidates.select(col("src").alias("dst")), ["dst"], "left_anti"
    )
    merges = merges.withColumn("looseness", col("src_degree") / col("weight"))
    ordered_merges = OrderedRows.of(
        merges, ["dst"], ["looseness", "src"], sized_by=proposals
    )
    with_running_degree = ordered_merges.before(taken=total(col("src_degree"))).rows
    expected_weight = (
        col("src_degree").cast("double")
        * (col("dst_degree") + col("taken"))
        / total_weight
    )
    return (
        with_running_degree.where(col("weight") > expected_weight)
        .select("src", "dst")
        .toDF("node", "leader")
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each linked ``node``, its ``link_count`` and PageRank ``score`` after ``iterations``.

    Each node distributes its score to its neighbours in proportion to edge ``weight``.
    """
    links = symmetrize_edges(edges)
    nodes = links.groupBy("src").agg(
        F.sum("weight").alias("out"), F.count("*").alias("link_count")
    )
    nodes = materialize(nodes, "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = links.join(nodes, "src").select(
        "src", "dst", col("weight") / col("out")
    )
    transitions = materialize(transitions.toDF("src", "dst", "share"), "shares")

    scores = nodes.select("src", lit(uniform_score).alias("score"))
    incoming_score = F.sum(col("score") * col("share"))
    for iteration in range(1, iterations + 1):
        # Use a sort-merge join: a broadcast would collect all scores on the driver every iteration.
        contributions = lookup_join(transitions, scores.hint("merge"), ["src"], "inner")
        scores = contributions.groupBy("dst").agg(
            (1 - damping) * uniform_score + damping * incoming_score
        )
        scores = scores.toDF("src", "score")
        if iteration % ITERATIONS_PER_TABLE == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "src").select(
        col("src").alias("node"), "link_count", "score"
    )
