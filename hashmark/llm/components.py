"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.scratch import ScratchSpace
from hashmark.numerics import roots_of
from hashmark.operators.joins import left_join_lookup
from hashmark.runtime import estimate_num_tasks

EDGE_SCHEMA = "node long, parent long"

_BATCHES_PER_CONTRACTION = 64
_NODES_PER_TASK = 500_000


def connected_components(scratch: ScratchSpace, edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge. The component id is its smallest node, which gets no row.

    Each iteration contracts the edges within every partition and then points each node to its grandparent, halving
    path lengths. Edges are partitioned by their larger endpoint, which avoids skew from very large components.

    Args:
        edges: ``node`` and a smaller ``parent``, as returned by ``contract_edges`` and ``spanning_edges``.
    """
    edges = scratch.store(edges)
    num_nodes = edges.count()
    while True:
        # Larger partitions let each task contract more edges.
        partitioned_edges = edges.repartition("node").coalesce(
            estimate_num_tasks(edges.sparkSession, num_nodes, _NODES_PER_TASK)
        )
        forest = scratch.store(
            contract_edges(partitioned_edges.sortWithinPartitions("node"))
        )
        num_nodes, num_unconverged = _count_nodes(forest)
        if not num_unconverged:
            return forest.withColumnRenamed("parent", "component")
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = left_join_lookup(forest, grandparents, ["parent"]).select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def contract_edges(pairs: DataFrame) -> DataFrame:
    """Reduce the node pairs in each partition to their ``spanning_edges``, without a shuffle."""
    return pairs.toDF("node", "parent").mapInArrow(_contract_batches, EDGE_SCHEMA)


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the ``component`` of the id in the ``node`` column. An isolated node is its own component."""
    joined_df = left_join_lookup(rows, components.toDF(node, "_root"), [node])
    return joined_df.withColumn("component", F.coalesce("_root", node)).drop("_root")


def spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([left, right]).astype(np.int64), return_inverse=True
    )
    roots = roots_of(endpoints.reshape(2, -1), len(nodes))
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def minimum_spanning_forest(endpoints: np.ndarray) -> np.ndarray:
    """Return a mask of the edges in the minimum spanning forest, weighted by input order, using Boruvka's algorithm.

    Args:
        endpoints: a (2, num_edges) array of small integer node ids.
    """
    in_forest = np.zeros(endpoints.shape[1], bool)
    edge_ids = np.arange(endpoints.shape[1])
    num_nodes = endpoints.max(initial=0) + 1
    while len(edge_ids):
        min_edges = np.full(num_nodes, len(edge_ids))
        positions = np.arange(len(edge_ids))
        for node_ids in endpoints:
            np.minimum.at(min_edges, node_ids, positions)
        min_edges = min_edges[min_edges < len(edge_ids)]
        in_forest[edge_ids[min_edges]] = True
        endpoints = roots_of(endpoints[:, min_edges], num_nodes)[endpoints]
        is_cross_edge = endpoints[0] != endpoints[1]
        endpoints = endpoints.compress(is_cross_edge, axis=1)
        edge_ids = edge_ids[is_cross_edge]
    return in_forest


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        yield spanning_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _count_nodes(forest: DataFrame) -> tuple[int, int]:
    """Count all nodes and the unconverged ones, which have multiple parents or both a parent and a child."""
    endpoints = forest.select(
        F.posexplode(F.array("parent", "node")).alias("as_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("as_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.selectExpr("count(*)", "count_if(parents > 0 AND links > 1)").first()
