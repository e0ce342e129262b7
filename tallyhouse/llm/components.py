"""Connected components of a graph whose edges and components may each be too large for one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyhouse.llm.batches import iter_bounded_slices, ship_package_to_executors
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

_LINKS_PER_SLICE = 2**20


def find_connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each bigint ``node`` to its component's minimum node, ``root``, given possibly partial ``neighbours`` lists.

    Roots have no output row. Each task first reduces its edges to a spanning forest, so a dense cluster
    yields one edge per node rather than per pair. Small-star and large-star steps then alternate until
    only stars remain; the number of iterations is logarithmic in the graph's diameter.
    Each step is a partial aggregate and a splittable join, so no node's neighbours are ever collected.
    """
    ship_package_to_executors(adjacency.sparkSession)
    edges = materialize(
        adjacency.select("node", "neighbours").mapInArrow(
            _build_spanning_forests, "high bigint, low bigint"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), "high", "inner")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), count("*").alias("degree")
    )
    return degrees.filter("downward > 0 AND degree > 1").isEmpty()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for adjacency in iter_bounded_slices(batches, _LINKS_PER_SLICE, "neighbours"):
        sources = np.repeat(
            adjacency["node"].to_numpy(),
            pc.list_value_length(adjacency["neighbours"]).to_numpy(),
        )
        yield _contract_to_stars(sources, adjacency["neighbours"].flatten().to_numpy())


def _contract_to_stars(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Replace the given edges with one edge from each non-root node to the minimum node of its local component."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[children], "low": nodes[parents[children]]})
