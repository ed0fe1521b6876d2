"""Connected components by iterative graph contraction.

In each iteration, tasks compute local components over their own slices of the edges. Nodes that
appear in several slices link those components, and the links form the next, much smaller, graph.
Slices are ranges of sorted edges, which preserves locality while splitting high-degree nodes
across tasks.

The root of each local component is its node with the lowest hash. Regardless of node ids, each
iteration is then expected to remove a constant fraction of a path, so the number of iterations
grows only logarithmically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    size,
    struct,
)

from offerscope.operators.joins import lookup_join
from offerscope.workspace import materialize

EDGES_PER_SLICE = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the id of one member node.

    ``edges`` must have two non-null columns of the same type, integer or string. Self-loops and
    duplicate edges are allowed.
    """
    levels = []
    edges = materialize(edges.toDF("node", "other"))
    while True:
        # Use fewer slices as the graph shrinks, since small slices would merge very few nodes.
        num_slices = math.ceil(2 * edges.count() / edges_per_slice)
        roots = materialize(_find_roots_by_slice(edges, num_slices, edges_per_slice))
        min_root = array_min("roots")
        levels.append(roots.select("node", min_root.alias("component")))
        if num_slices <= 1:
            break
        edges = (
            roots.where(size("roots") > 1)
            .select(explode("roots").alias("node"), min_root.alias("other"))
            .where(col("node") != col("other"))
            .distinct()
        )

    labels = levels.pop()
    for level in reversed(levels):
        parents = labels.toDF("component", "merged_into")
        labels = lookup_join(
            level, parents, ["component"], spread_by="node", how="left"
        ).select("node", coalesce("merged_into", "component").alias("component"))
    return labels


def _find_roots_by_slice(
    edges: DataFrame, num_slices: int, edges_per_slice: int
) -> DataFrame:
    """Collect each node's distinct local roots across the slices that contain it."""
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = edges.select(
        inline(array(struct("node", "other"), reversed_edge))
    )
    if num_slices > 1:
        partitioned = symmetric_edges.repartitionByRange(num_slices, "node", "other")
    else:
        partitioned = symmetric_edges.repartition(1)
    return (
        # Sorting also keeps slice boundaries deterministic across task retries.
        partitioned.sortWithinPartitions("node", "other")
        .mapInArrow(
            _make_slice_merger(edges_per_slice), f"node {node_type}, root {node_type}"
        )
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


def _make_slice_merger(edges_per_slice: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package."""

    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.Table.from_batches(batches).columns
        nodes = pc.unique(
            pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
        ).sort()
        hashes = pd.util.hash_array(
            nodes.to_numpy(zero_copy_only=False), categorize=False
        )
        nodes = nodes.take(np.argsort(hashes, kind="stable"))
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
        root = np.arange(len(nodes))
        # Link each root to its lowest adjacent root, then apply path compression.
        while (root[src] != root[dst]).any():
            edge_roots = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, edge_roots[1], edge_roots[0])
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def merge_slices(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), edges_per_slice):
                buffer.append(batch.slice(start, edges_per_slice))
                if sum(map(len, buffer)) >= edges_per_slice:
                    yield union_find(buffer)
                    buffer = []
        if buffer:
            yield union_find(buffer)

    return merge_slices
