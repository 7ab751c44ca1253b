"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trapline.operators import joins
from trapline.session import materialize

LINKS = "node long, root long"

# Approximate number of edges a task buffers before reducing and emitting them.
LINKS_IN_MEMORY = 1_000_000


def _link_to_local_roots(links: list[np.ndarray]) -> pa.RecordBatch:
    """Link each node directly to the smallest node reachable through the given edges."""
    nodes, endpoints = np.unique(np.hstack(links).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def reduce_to_spanning_forests(links: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges, given as 2 x N arrays, to forests with the same connectivity."""
    buffer, edge_count = [], 0
    for chunk in links:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count >= LINKS_IN_MEMORY:
            yield _link_to_local_roots(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield _link_to_local_roots(buffer)


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient edges from the larger id (``node``) to the smaller (``root``), dropping self-loops and duplicates."""
    oriented = links.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return oriented.filter("node != root").distinct()


def _run_large_small_star(
    links: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to its minimum neighbour. The edge count never grows."""
    min_neighbours = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    links = join(links, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    return _canonicalize_edges(
        join(links, min_neighbours, "node").selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its component, given edges as the long columns ``node`` and ``root``.

    The smallest node of a component has no output row. Each iteration is materialized to shared storage, and the
    iteration count is logarithmic in the size of the largest component. Joins are salted when a high-degree node
    could overload a task.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_forests(
            np.array([batch["node"], batch["root"]]) for batch in batches
        )

    links = materialize(_canonicalize_edges(links).mapInArrow(reduce_partition, LINKS))
    while not _is_star_forest(links):
        join = (
            joins.salted_join
            if links.count() > joins.ROWS_PER_TASK
            else type(links).join
        )
        links = materialize(_run_large_small_star(links, join))
    return links
