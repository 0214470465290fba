"""All-pairs comparison within dense clusters of lines, skipping pairs already connected by verified edges.

Each cluster is partitioned into tiles of bounded size, and each tile pair is compared by one task. Near-duplicates
are mostly connected beforehand and are cheap. A cluster of lines just below the threshold takes quadratic time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.components import EDGE_SCHEMA, spanning_edges
from hashmark.llm.hamming_join import hamming_radius
from hashmark.llm.line_pairs import LinePairs
from hashmark.llm.lines import normalise_lines
from hashmark.llm.scratch import ScratchSpace
from hashmark.llm.vectors import flatten_bytes
from hashmark.numerics import roots_of
from hashmark.operators.joins import left_join_lookup
from hashmark.runtime import estimate_num_tasks

TILE_WEIGHT = 2**21

# A line's weight is its length plus this overhead, which limits a tile to about a thousand lines.
_LINE_WEIGHT = 2048
# The nearest pairs often connect most of a tile, so the batches start small and double.
_FIRST_PAIRS, _PAIRS_AT_ONCE = 2**10, 2**14
_DISTANCES_PER_CHUNK = 2**15
_TILE_PAIRS_PER_TASK = 64


def find_dense_cluster_edges(
    scratch: ScratchSpace, members: DataFrame, percent: int
) -> DataFrame:
    """Return edges connecting components that have similar lines in the same cluster, within the Hamming radius.

    Args:
        members: a materialised DataFrame with one row per ``line``, with its ``crowd`` (the dense cluster id),
            ``component``, ``size`` and ``signature``.
    """
    tiled = scratch.store(_assign_tiles(members, percent))
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    tiles = tiled.groupBy("tile").agg(sole_component)
    first = F.col("first")
    second = F.col("second")
    same_component = F.coalesce(
        F.col("first_only") == F.col("second_only"), F.lit(False)
    )
    join_condition = (
        (first.crowd == second.crowd)
        & (first <= second)
        & (second.band - first.band <= 1)
        & ~same_component
    )
    tile_pairs = tiles.toDF("first", "first_only").join(
        tiles.toDF("second", "second_only"), join_condition
    )
    tile_pairs = scratch.store(
        tile_pairs.select(
            F.monotonically_increasing_id().alias("meeting"), first, second
        )
    )
    num_tasks = estimate_num_tasks(
        members.sparkSession, tile_pairs.count(), _TILE_PAIRS_PER_TASK
    )
    sides = tile_pairs.select(
        "meeting",
        F.posexplode(F.array_distinct(F.array(first, second))).alias("side", "tile"),
    )
    partitioned = (
        tiled.join(sides, "tile").drop("tile").repartition(num_tasks, "meeting")
    )
    return partitioned.groupBy("meeting").applyInArrow(
        lambda lines: _compare_tiles(lines, percent), EDGE_SCHEMA
    )


def _assign_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Assign each line a ``tile``. Similar lines are at most one ``band`` apart; large components get dedicated tiles."""
    band = F.floor(F.log("size") / math.log(101 / percent))
    lines = members.withColumns({"band": band, "weight": F.col("size") + _LINE_WEIGHT})
    large_components = (
        lines.groupBy("component")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") > TILE_WEIGHT)
    )
    lines = left_join_lookup(
        lines,
        large_components.select("component", F.col("component").alias("owner")),
        ["component"],
    )
    key_cols = ["crowd", "band", "owner"]
    lines = left_join_lookup(
        lines.withColumn("group", F.struct(*key_cols)),
        lines.groupBy(F.struct(*key_cols).alias("group")).agg(
            F.ceil(F.sum("weight") / TILE_WEIGHT).alias("parts")
        ),
        ["group"],
    )
    tile = F.struct(*key_cols, F.pmod(F.xxhash64("line"), F.col("parts")).alias("part"))
    return lines.select(tile.alias("tile"), "component", "size", "signature", "line")


def _compare_tiles(lines: pa.Table, percent: int) -> pa.Table:
    """Return the edges between two tiles or within one. Pairs are verified nearest first, unless already connected."""
    component_ids, groups = np.unique(
        lines["component"].to_numpy(), return_inverse=True
    )
    pairs = _find_candidate_pairs(lines, groups, percent)
    if pairs.size:
        is_candidate = np.bincount(pairs.ravel()) > 0
        line_pairs = LinePairs(
            normalise_lines(
                lines["line"].take(np.flatnonzero(is_candidate)).combine_chunks()
            ),
            percent,
        )
        compact_indices = np.cumsum(is_candidate) - 1
        batch_size = _FIRST_PAIRS
        while pairs.size:
            batch = pairs[:, :batch_size]
            pairs = pairs[:, batch_size:]
            batch_size = min(2 * batch_size, _PAIRS_AT_ONCE)
            similar = line_pairs.similar(compact_indices[batch])
            if similar.any():
                groups = roots_of(groups[batch[:, similar]], len(component_ids))[groups]
                pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
    return pa.Table.from_batches(
        [spanning_edges(lines["component"].to_numpy(), component_ids[groups])]
    )


def _find_candidate_pairs(
    lines: pa.Table, groups: np.ndarray, percent: int
) -> np.ndarray:
    """Return the pairs from different groups that pass the length and Hamming distance filters, nearest first."""
    sides = lines["side"].to_numpy()
    sizes = lines["size"].to_numpy()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    words = (
        flatten_bytes(lines["signature"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(lines), -1)
        .T
    )
    distances = _hamming_distance_matrix(
        words.take(left, axis=1), words.take(right, axis=1)
    )
    in_radius = np.flatnonzero(distances <= hamming_radius(percent))
    left = left[in_radius // len(right)]
    right = right[in_radius % len(right)]
    mask = (100 * sizes[left] >= percent * sizes[right]) & (
        100 * sizes[right] >= percent * sizes[left]
    )
    mask &= (
        groups[left] != groups[right] if sides.any() else groups[left] < groups[right]
    )
    return np.stack([left[mask], right[mask]])[
        :, np.argsort(distances.take(in_radius[mask]), kind="stable")
    ]


def _hamming_distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between two sets of signatures, each with one row per 64-bit word."""
    distances = np.zeros((left.shape[1], right.shape[1]), np.uint16)
    step = _DISTANCES_PER_CHUNK // right.shape[1] + 1
    for start in range(0, len(distances), step):
        for left_words, right_words in zip(left[:, start : start + step, None], right):
            distances[start : start + step] += np.bitwise_count(
                left_words ^ right_words
            )
    return distances
