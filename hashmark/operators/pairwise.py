"""Ridge regression ratings from pairwise comparisons.

Each comparison is an observed difference between the ratings of ``first`` and ``second``.
The ratings minimize the sum of squared residuals plus ``penalty`` times the sum of squared ratings. The
normal equations have one entry per compared pair, which Spark aggregates. Small systems are solved
in a single task; larger ones use a distributed solver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.numerics import MAX_CG_ITERATIONS, conjugate_gradient
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.operators.sides import stack_sides
from hashmark.runtime import materialize

# Maximum number of edges in a system solved by a single task (about 200 MB).
MAX_TASK_EDGES = 2_000_000

# Maximum absolute rating error for either solver. The matrix is diagonally dominant with a margin equal to
# the penalty, so it is sufficient that every residual is within TOLERANCE * penalty.
TOLERANCE = 1e-8


def pairwise_ratings(
    comparisons: DataFrame,
    group_keys: Sequence[str],
    penalty: float,
    max_task_links: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Compute the ``rating`` of each ``node``, solving an independent system per ``group_keys`` value.

    Each row of ``comparisons`` aggregates ``weight`` comparisons of ``first`` and ``second`` whose
    differences sum to ``difference``. The result also includes each node's total ``weight`` and
    ``rival_rating``, the weighted mean rating of its opponents.
    """
    edge_cols = {
        "node": ("first", "second"),
        "rival": ("second", "first"),
        "difference": (F.col("difference"), -F.col("difference")),
    }
    edges = materialize(
        stack_sides(comparisons, edge_cols, keep=[*group_keys, "weight"])
        .groupBy(*group_keys, "node", "rival")
        .agg(
            F.sum("weight").cast("double").alias("weight"),
            F.sum("difference").cast("double").alias("difference"),
        )
    )
    large_groups = (
        edges.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > max_task_links)
        .select(*group_keys)
    )
    if large_groups.isEmpty():
        nodes = _solve_in_tasks(edges, group_keys, penalty)
    else:
        large_groups = broadcast_if_small(materialize(large_groups))
        nodes = _solve_in_tasks(
            edges.join(large_groups, list(group_keys), "anti"), group_keys, penalty
        ).unionByName(
            _solve_distributed(
                materialize(edges.join(large_groups, list(group_keys), "semi")),
                group_keys,
                penalty,
            )
        )
    # Each node's normal equation gives the weighted sum of its opponents' ratings, which avoids another join.
    opponent_rating = (
        (F.col("weight") + penalty) * F.col("rating") - F.col("difference")
    ) / F.col("weight")
    return nodes.select(
        *group_keys, "node", "weight", "rating", opponent_rating.alias("rival_rating")
    )


def _solve_in_tasks(
    edges: DataFrame, group_keys: Sequence[str], penalty: float
) -> DataFrame:
    def solve_group(table: pa.Table) -> pa.Table:
        nodes = table.group_by([*group_keys, "node"]).aggregate(
            [("weight", "sum"), ("difference", "sum")]
        )
        node_index, opponent_index = (
            pc.index_in(table[name], nodes["node"]).to_numpy()
            for name in ("node", "rival")
        )
        weight = table["weight"].to_numpy()
        diagonal = nodes["weight_sum"].to_numpy() + penalty
        ratings = conjugate_gradient(
            lambda v: diagonal * v
            - np.bincount(node_index, weight * v[opponent_index]),
            diagonal,
            nodes["difference_sum"].to_numpy(),
            TOLERANCE * penalty,
        )
        nodes = nodes.rename_columns(
            {"weight_sum": "weight", "difference_sum": "difference"}
        )
        return nodes.append_column("rating", pa.array(ratings))

    schema = edges.drop("rival").withColumn("rating", F.col("weight")).schema
    return edges.groupBy(*group_keys).applyInArrow(solve_group, schema)


def _solve_distributed(
    edges: DataFrame, group_keys: Sequence[str], penalty: float
) -> DataFrame:
    """Run conjugate gradient with one row per node, using a join, a sum and a few scalar aggregates per iteration."""
    node_key = [*group_keys, "node"]
    diagonal, residual, direction, product = map(
        F.col, ("diagonal", "residual", "direction", "product")
    )
    nodes = (
        edges.groupBy(*node_key)
        .agg(F.sum("weight").alias("weight"), F.sum("difference").alias("difference"))
        .withColumns(
            {
                "diagonal": F.col("weight") + penalty,
                "rating": F.lit(0.0),
                "residual": F.col("difference"),
            }
        )
        .withColumn("direction", residual / diagonal)
    )
    for _ in range(MAX_CG_ITERATIONS):
        nodes = materialize(_apply_system_matrix(nodes, edges, group_keys))
        error, curvature, max_residual = nodes.agg(
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.max(F.abs(residual)),
        ).first()
        if max_residual <= TOLERANCE * penalty:
            return nodes.select(*node_key, "weight", "difference", "rating")
        step_size = error / curvature
        nodes = nodes.withColumns(
            {
                "rating": F.col("rating") + step_size * direction,
                "residual": residual - step_size * product,
            }
        )
        (next_error,) = nodes.agg(F.sum(residual * residual / diagonal)).first()
        nodes = nodes.withColumn(
            "direction", residual / diagonal + next_error / error * direction
        )
    raise ArithmeticError(f"the ratings did not converge in {MAX_CG_ITERATIONS} steps")


def _apply_system_matrix(
    nodes: DataFrame, edges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Multiply the system matrix by the ``direction`` vector and store the result in ``product``."""
    node_key = [*group_keys, "node"]
    diagonal_terms = nodes.withColumn("product", F.col("diagonal") * F.col("direction"))
    off_diagonal_terms = left_join_lookup(
        edges, nodes.select(*node_key, "direction"), node_key
    ).select(
        *group_keys,
        F.col("rival").alias("node"),
        (-F.col("weight") * F.col("direction")).alias("product"),
    )
    terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
    return terms.groupBy(*node_key).agg(
        *(F.sum(name).alias(name) for name in diagonal_terms.drop(*node_key).columns)
    )
