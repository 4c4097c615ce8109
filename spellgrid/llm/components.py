"""Cluster near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellgrid.llm.frames import LookupTable, SizedTable, materialize

# Graphs whose edges point to a group's smallest id nearly always converge within this many passes.
_PLAIN_PASSES = 3


def connected_components(links: DataFrame) -> LookupTable:
    """Given edges ``(a, b)``, map each ``node`` to its ``leader``, the smallest reachable id.

    Leaders themselves may be absent from the result. Each pass merges every node into its smallest
    neighbour. From the fourth on, every other pass ranks the neighbours by a new hash instead,
    which contracts even long chains by a constant factor. High-degree nodes are handled by partial
    aggregation and broadcast or salted joins.
    """
    merges: list[LookupTable] = []
    edges = _normalize_edges(links)
    while True:
        iteration = len(merges)
        rank_by_hash = (
            iteration >= _PLAIN_PASSES and (iteration - _PLAIN_PASSES) % 2 == 0
        )
        rank_a, rank_b = (
            F.xxhash64(endpoint, F.lit(iteration)) if rank_by_hash else F.col(endpoint)
            for endpoint in "ab"
        )
        candidates = edges.select(
            F.when(rank_a < rank_b, F.col("b")).otherwise(F.col("a")).alias("node"),
            F.when(rank_a < rank_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("neighbour"),
            F.least(rank_a, rank_b).alias("rank"),
        )
        parents = candidates.groupBy("node").agg(
            F.min_by("neighbour", "rank").alias("leader")
        )
        merges.append(LookupTable(parents, ["node"]))
        contracted = relabel(relabel(edges, "a", merges[-1], "b"), "b", merges[-1], "a")
        remaining = SizedTable(_normalize_edges(contracted))
        if not remaining.count:
            break
        edges = remaining.table

    if len(merges) == 1:
        return merges[0]
    merged_nodes = reduce(
        DataFrame.union, [merge.table.select("node") for merge in merges]
    ).distinct()
    nodes = merged_nodes.withColumn("leader", F.col("node"))
    for merge in merges:
        nodes = relabel(
            nodes if merge.small else materialize(nodes), "leader", merge, "node"
        )
    leaders = LookupTable(nodes, ["node"])
    if iteration < _PLAIN_PASSES:
        return leaders
    roots = leaders.table.select(F.col("leader").alias("node")).distinct()
    roots = roots.join(leaders.table, "node", "anti").select("node", "node")
    members = materialize(leaders.table.union(roots))
    min_ids = LookupTable(
        members.groupBy("leader").min("node").toDF("node", "leader"), ["node"]
    )
    return LookupTable(relabel(members, "leader", min_ids, "node"), ["node"])


def relabel(
    rows: DataFrame, column: str, leaders: LookupTable, salt_by: str
) -> DataFrame:
    """Replace each id in ``column`` with its leader, leaving unmatched ids unchanged."""
    joined = leaders.attach(rows, [column], "merged", salt_by)
    return joined.withColumn(column, F.coalesce("merged.leader", column)).drop("merged")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, computed within a single task."""
    leaders = np.arange(num_nodes)
    while len(left):
        np.minimum.at(leaders, np.maximum(left, right), np.minimum(left, right))
        while (leaders != (next_leaders := leaders[leaders])).any():
            leaders = next_leaders
        left, right = leaders[left], leaders[right]
        left, right = left[left != right], right[left != right]
    return leaders


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()
