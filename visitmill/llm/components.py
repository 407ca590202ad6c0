"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def compact_edges(
    edge_batches: Iterable[Edges], buffer_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Within a task, buffer about ``buffer_size`` edges at a time and reduce them to a spanning forest."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        if len(edges[0]):
            buffer.append(edges)
            n_buffered += len(edges[0])
        if n_buffered >= buffer_size:
            yield _build_star_edges(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edge_batches: list[Edges]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(edge_batches).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` holds the endpoints in the same two columns, in either order, and should be materialised because it is
    read twice. Each iteration first contracts edges within each task, then attaches every node to its smallest
    neighbour, applies path compression and keeps only edges between different trees. The number of remaining
    endpoints at least halves every two iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compact_edges(
            ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
            links_per_task,
        )

    roots = None
    while n_edges := edges.count():
        star_edges = checkpoint(
            edges.coalesce(ceil(n_edges / links_per_task)).mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        forest = _compress_paths(
            checkpoint(star_edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = (
            forest
            if roots is None
            else checkpoint(
                _replace_with_parent(roots, "root", forest).drop("moved").union(forest)
            )
        )
        contracted = _replace_with_parent(
            _replace_with_parent(star_edges, "root", forest).drop("moved"),
            "node",
            forest,
        )
        edges = checkpoint(
            contracted.filter("node != root").select("node", "root").distinct()
        )
    return edges if roots is None else roots


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, forest: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its parent in ``forest``. ``moved`` flags whether it had a parent."""
    parents = forest.select(
        col("node").alias(endpoint_col), col("root").alias("parent")
    )
    updated = skew_aware_left_join(
        edges, parents, [endpoint_col], ["node", "root"]
    ).withColumn(endpoint_col, coalesce("parent", endpoint_col))
    return updated.select("node", "root", col("parent").isNotNull().alias("moved"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping. Each iteration halves the tree height."""
    while True:
        updated = checkpoint(_replace_with_parent(forest, "root", forest))
        forest = updated.drop("moved")
        if not updated.filter("moved").count():
            return forest
