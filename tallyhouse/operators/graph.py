"""Directed graph traversals using iterative joins. They terminate on any graph, including cyclic ones.

Edges have the columns ``source`` and ``target``. Every few iterations, both traversals checkpoint
only their new rows to the shared workspace. This keeps query plans small and limits recomputation
after an executor failure to those few iterations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tallyhouse.operators.skew import lookup_join, materialize_for_join
from tallyhouse.sources.workspace import materialize, materialize_and_observe

STEPS_PER_CHECKPOINT = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ``source`` and ``target`` of each edge."""
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, dead_ends: DataFrame | None = None
) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, with its minimum hop count as ``distance``.

    Additional columns in ``start_nodes`` must be non-null and identify independent breadth-first searches,
    which run together. Nodes in ``dead_ends``, which has the same columns, can be visited but are not expanded.
    """
    keys = start_nodes.columns
    out_edges = materialize_for_join(
        edges.select(col("source").alias("node"), "target")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        if dead_ends is not None:
            frontier = frontier.join(dead_ends, keys, "left_anti")
        return (
            lookup_join(frontier, out_edges, "node", "inner")
            .withColumn("node", col("target"))
            .select(keys)
            .distinct()
        )

    frontier, depth = start_nodes.distinct(), 0
    frontiers = [frontier.withColumn("distance", lit(0))]
    visited = frontiers[0].filter("false")
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            frontier, depth = expand_frontier(frontier), depth + 1
            frontiers.append(frontier.withColumn("distance", lit(depth)))
        new_nodes = (
            reduce(DataFrame.union, frontiers)
            .groupBy(keys)
            .agg(F.min("distance").alias("distance"))
        )
        is_frontier = col("distance") == depth
        new_nodes, frontier_size = materialize_and_observe(
            new_nodes.join(visited, keys, "left_anti"), count_if(is_frontier)
        )
        visited = visited.union(new_nodes)
        if not frontier_size:
            return visited
        frontier, frontiers = new_nodes.filter(is_frontier).select(keys), []


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the longest paths from the root nodes to each of ``nodes`` (``node``, ``cost``).

    ``depth`` is the maximum hop count, ``total_cost`` is the maximum path cost including the node's
    own, and ``via`` is the predecessor on the highest-cost path (ties go to the smallest). Nodes in
    or downstream of a cycle have no longest path and are omitted.
    """
    pending = materialize(
        lookup_join(nodes, edges.withColumnRenamed("target", "node"), "node")
    )

    def resolve_ready_nodes(resolved: DataFrame) -> DataFrame:
        """Compute paths for the pending nodes whose predecessors are all resolved."""
        predecessors = resolved.select(
            col("node").alias("source"), "depth", "total_cost"
        )
        return (
            lookup_join(
                pending.filter(col("source").isNotNull()), predecessors, "source"
            )
            .groupBy("node", "cost")
            .agg(
                (F.count("source") == F.count("depth")).alias("_ready"),
                (F.max("depth") + 1).alias("depth"),
                (col("cost") + F.max("total_cost")).alias("total_cost"),
                F.min(struct(-col("total_cost"), "source"))["source"].alias("via"),
            )
            .filter("_ready")
            .drop("cost", "_ready")
        )

    resolved = pending.filter(col("source").isNull()).select(
        "node",
        lit(0).alias("depth"),
        col("cost").alias("total_cost"),
        col("source").alias("via"),
    )
    for depth in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        new_nodes = resolve_ready_nodes(resolved)
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            new_nodes = resolve_ready_nodes(resolved.union(new_nodes))
        new_nodes, frontier_size = materialize_and_observe(
            new_nodes, count_if(col("depth") == depth)
        )
        resolved = resolved.union(new_nodes)
        if not frontier_size:
            return resolved
        pending = materialize(
            lookup_join(pending, new_nodes.select("node"), "node", "left_anti")
        )
