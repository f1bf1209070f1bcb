"""Distributed connected components for graphs of any size.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in a polylogarithmic number of iterations regardless of graph diameter. Each step is
an aggregation and a lookup join, so a high-degree node's neighbours are never collected. Between iterations each
task also applies path compression to its local edges, which never adds an edge and saves most of the iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from depotbooks.operators.joins import lookup
from depotbooks.sinks.scratch import materialize

# Number of Arrow batches a task buffers for path compression, about a million edges.
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    parent_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    parent_edges = _compress_paths(parent_edges.filter("node != root"))
    while not _is_star_forest(parent_edges):
        parent_edges = _compress_paths(_small_star(_large_star(parent_edges)))
    return parent_edges


def _min_root_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour."""
    next_roots = _min_root_by_node(edges).withColumnRenamed("node", "root")
    return lookup(edges, next_roots, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node with multiple roots, attach the other roots to the smallest one."""
    with_min_root = lookup(edges, _min_root_by_node(edges), ["node"])
    return with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        bool_or("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root AND links > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    # Rebalancing co-locates each root's edges, but splits partitions skewed by a high-degree node.
    rebalanced = edges.hint("rebalance", "root")
    # Path compression is more effective on larger partitions, so use at most one task per core.
    coalesced = rebalanced.coalesce(edges.sparkSession.sparkContext.defaultParallelism)
    return materialize(
        coalesced.mapInArrow(_find_local_components, edges.schema.toNullable())
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the buffered edges with one edge from each non-root node to the smallest node in its local component."""
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pa.Table.from_batches(buffered_batches)
        node_ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        node_indices = np.arange(len(node_ids))
        roots = node_indices.copy()
        while not np.array_equal(*roots[endpoints]):
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        has_root = roots != node_indices
        yield pa.record_batch(
            [node_ids[has_root], node_ids[roots[has_root]]], schema=edges.schema
        )
