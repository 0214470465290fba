"""Tests that the work on a large, dense connected component scales linearly with its node count."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from hashmark.llm import components
from hashmark.llm.scratch import ScratchSpace


def test_first_pass_contracts_dense_component(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    original_count_nodes = components._count_nodes
    edge_counts = []
    monkeypatch.setattr(
        components,
        "_count_nodes",
        lambda edges: edge_counts.append(edges.count()) or original_count_nodes(edges),
    )
    paths = (Random(seed).sample(range(2000), 2000) for seed in range(7))
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for path in paths for pair in pairwise(path)],
        components.EDGE_SCHEMA,
    )
    with ScratchSpace(spark) as scratch:
        assert dict(
            components.connected_components(scratch, edges).collect()
        ) == dict.fromkeys(range(1, 2000), 0)
    assert max(edge_counts) < 2 * 2000, edge_counts
