"""Distributed solver for the team effects, using block-Jacobi preconditioned conjugate gradients (PCG).

Each task solves one block of teams with the other blocks held fixed. The solutions are combined and the
blocks are re-solved on the residual until convergence. Teams that play each other share a block where possible,
so few iterations are needed, and a single block is solved exactly in one pass. Only aggregates reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hashmark.functions.arrays import dot
from hashmark.models.equations import EQUATION_KEY, sum_equations, equation_size
from hashmark.models.indicators import INDICATOR_COLUMNS
from hashmark.models.newton import (
    BLOCK_SCHEMA,
    DenseTerms,
    NewtonState,
    TeamSums,
    solve_block_correction,
    solve_initial_block_step,
)
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.runtime import materialize

# Approximate number of entries in one block's equations: 80 MB, or about 50,000 teams.
MAX_BLOCK_ENTRIES = 10_000_000
MAX_SWEEPS = 2000

# CG stops when the remaining improvement falls to this fraction of the loss. A logistic fit's Newton step is
# corrected by the next one anyway, so it may also stop at a fraction of its own initial improvement.
_LOSS_TOLERANCE = 1e-17
_STEP_TOLERANCE = 1e-6


class BlockPlan(NamedTuple):
    """The number of blocks and, if there is more than one, the ``block`` assigned to each ``indicator``."""

    count: int = 1
    members: DataFrame | None = None


def plan_blocks(
    games: DataFrame, game_count: int, width: int, block_numbers: int
) -> BlockPlan:
    """Partition the team indicators into blocks, co-locating teams that often play each other."""
    home, away = INDICATOR_COLUMNS
    # Only count teams if there are enough games to overflow a single block.
    if (
        home not in games.columns
        or equation_size(2 * game_count, game_count, width) <= block_numbers
    ):
        return BlockPlan()
    matchups = materialize(games.select(home, away).distinct())
    indicator_count = F.count_distinct(home) + F.count_distinct(away)
    (entry_count,) = matchups.agg(
        equation_size(indicator_count, F.count("*"), width)
    ).first()
    if entry_count <= block_numbers:
        return BlockPlan()

    labels = propagate_indicator_labels(matchups)
    members = (
        labels[home]
        .union(labels[away])
        .toDF("indicator", "label", "opponents")
        .where("indicator IS NOT NULL")
    )
    members = members.withColumn("numbers", equation_size(1, F.col("opponents"), width))
    members = materialize(members.withColumn("label", F.coalesce("label", "indicator")))
    splits = members.groupBy("label").agg(
        F.ceil(F.sum("numbers") / block_numbers).alias("parts")
    )
    block_count = -(-entry_count // block_numbers)
    block = F.pmod(
        F.xxhash64("label", F.pmod(F.xxhash64("indicator"), F.col("parts"))),
        F.lit(block_count),
    )
    members = materialize(
        left_join_lookup(members, splits, ["label"]).select(
            "indicator", block.alias("block")
        )
    )
    return BlockPlan(block_count, broadcast_if_small(members))


def propagate_indicator_labels(matchups: DataFrame) -> dict[str, DataFrame]:
    """Run label propagation and return, per side, each indicator's community ``label`` and number of ``opponents``.

    The sides alternate in adopting their opponents' most common label, which quickly converges within a league.
    ``matchups`` must hold the distinct indicator pairs and be materialized.
    """
    home, away = INDICATOR_COLUMNS
    labels = {away: matchups.groupBy(away).agg(F.min(home).alias("label"))}
    for side, other_side in [(home, away), (away, home)] * 2:
        opponents = left_join_lookup(
            matchups, labels[other_side].select(other_side, "label"), [other_side]
        ).groupBy(side)
        labels[side] = opponents.agg(
            F.mode("label", True).alias("label"), F.count("*").alias("opponents")
        )
    return labels


def sum_equations_by_partition(equations: DataFrame, num_partitions: int) -> DataFrame:
    """Sum partial equations, hash-partitioning each fit's keys into ``num_partitions`` groups."""
    rows = equations.withColumn(
        "part", F.pmod(F.xxhash64(*EQUATION_KEY), F.lit(num_partitions))
    )
    return rows.groupBy("fit", "part").applyInArrow(
        lambda group: sum_equations(group.drop_columns("part")), equations.schema
    )


def solve_steps(
    equations: DataFrame, searches: Mapping[int, NewtonState], blocks: BlockPlan
) -> tuple[DataFrame, dict[int, DenseTerms], dict[int, TeamSums]]:
    """Return the team rows with their Newton ``step``, plus each fit's dense terms and the sums for that step.

    The equations may be partial (not yet summed), provided that each block's rows fit in one task.
    """
    rows = _assign_blocks(equations, blocks)
    is_single_block = blocks.count == 1
    teams, sums = _solve_blocks(
        rows,
        lambda block, fit: solve_initial_block_step(
            sum_equations(block), searches[fit], is_single_block
        ),
    )
    dense, steps = {}, {}
    for fit, state in searches.items():
        steps[fit], dense_sums = state.team_sums(sums[fit])
        dense[fit] = state.dense_terms(dense_sums)
    if blocks.count > 1:
        teams, steps = _run_block_pcg(teams, searches, dense, steps)
    return teams, dense, steps


def lookup_by_fit(values: Mapping[int, object], data_type: str = "double") -> Column:
    """Look up each row's value by ``fit``. One JSON literal is much faster to build than one literal per number."""
    value_list = [
        np.asarray(values.get(fit)).tolist() for fit in range(max(values) + 1)
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(value_list)), f"array<{data_type}>"), "fit"
    )


def _assign_blocks(equations: DataFrame, blocks: BlockPlan) -> DataFrame:
    """Add a ``block`` column, replicating dense rows to every block."""
    if blocks.members is None:
        return equations.withColumn("block", F.lit(0).cast("long"))
    rows = left_join_lookup(
        equations, blocks.members.toDF("indicator", "own"), ["indicator"]
    )
    all_blocks = F.sequence(F.lit(0), F.lit(blocks.count - 1))
    block = F.explode(F.when(F.isnull("term"), F.array("own")).otherwise(all_blocks))
    return rows.select(*equations.columns, block.alias("block"))


def _solve_blocks(
    rows: DataFrame, solve: Callable[[pa.Table, int], pa.Table]
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Solve each block of each fit. Return the team rows, and each fit's other rows summed by term and flattened."""
    grouped = rows.groupBy("fit", "block")
    schema = from_arrow_schema(BLOCK_SCHEMA)
    solved = materialize(
        grouped.applyInArrow(lambda key, block: solve(block, key[0].as_py()), schema)
    )
    entries = solved.where("term IS NOT NULL").select(
        "fit", "term", F.posexplode("sums")
    )
    sums = (
        entries.groupBy("fit", "term", "pos").agg(F.sum("col").alias("total")).toArrow()
    )
    sums = sums.sort_by([("term", "ascending"), ("pos", "ascending")])
    fits = sums["fit"].to_numpy()
    totals = sums["total"].to_numpy()
    return solved.where("term IS NULL"), {
        fit: totals[fits == fit] for fit in set(fits.tolist())
    }


def _run_block_pcg(
    teams: DataFrame,
    searches: Mapping[int, NewtonState],
    dense: Mapping[int, DenseTerms],
    initial_sums: Mapping[int, TeamSums],
) -> tuple[DataFrame, dict[int, TeamSums]]:
    """Run conjugate gradients for all fits in lockstep, using the per-block solves as the preconditioner."""

    def needs_iteration(fit: int, residual: TeamSums) -> bool:
        step_tolerance = (
            0.0
            if searches[fit].problem.c is None
            else _STEP_TOLERANCE * initial_sums[fit].descent
        )
        return dense[fit].fittable and residual.descent > max(
            _LOSS_TOLERANCE * dense[fit].loss, step_tolerance
        )

    # Materialize the pairs once: Spark's size estimate multiplies with each use of ``teams`` in an iteration's joins.
    pairs = teams.select(
        "fit",
        "indicator",
        F.inline(F.arrays_zip("partners", "meetings")).alias("partner", "weight"),
    )
    pairs = materialize(pairs.where("partner IS NOT NULL"))
    teams = teams.withColumn("step", F.lit(0.0))
    zeros_by_fit = dict.fromkeys(searches, 0.0)
    steps = {
        fit: sums._replace(descent=0.0, pull=0 * sums.pull)
        for fit, sums in initial_sums.items()
    }
    directions = {
        fit: sums for fit, sums in initial_sums.items() if needs_iteration(fit, sums)
    }
    for _ in range(MAX_SWEEPS):
        if not directions:
            return teams, steps
        dense_steps = {
            fit: np.append(-dense[fit].solve(sums.pull), 0.0)
            for fit, sums in directions.items()
        }
        teams = materialize(
            _apply_hessian(
                teams, pairs.where(F.col("fit").isin(*directions)), dense_steps
            )
        )
        curvatures = dict(
            teams.groupBy("fit")
            .agg(F.sum(F.col("direction") * F.col("product")))
            .collect()
        )
        alphas = {
            fit: sums.descent / curvatures[fit] for fit, sums in directions.items()
        }
        for fit, alpha in alphas.items():
            previous, direction = steps[fit], directions[fit]
            steps[fit] = previous._replace(
                descent=previous.descent + alpha * direction.descent,
                pull=previous.pull + alpha * direction.pull,
            )

        alpha = lookup_by_fit(zeros_by_fit | alphas)
        teams = teams.withColumn("step", F.col("step") + alpha * F.col("direction"))
        teams = teams.withColumn(
            "residual", F.col("residual") - alpha * F.zeroifnull("product")
        ).drop("product")
        teams, sums = _solve_blocks(
            teams, lambda block, fit: solve_block_correction(block, dense[fit].root)
        )
        residuals = {fit: searches[fit].team_sums(sums[fit])[0] for fit in directions}
        betas = {
            fit: sums.descent / directions[fit].descent
            for fit, sums in residuals.items()
            if needs_iteration(fit, sums)
        }
        teams = teams.withColumn(
            "direction",
            F.col("correction")
            + lookup_by_fit(zeros_by_fit | betas) * F.col("direction"),
        )
        couplings = {
            fit: residuals[fit].pull + beta * directions[fit].pull
            for fit, beta in betas.items()
        }
        directions = {
            fit: residuals[fit]._replace(pull=coupling)
            for fit, coupling in couplings.items()
        }
    raise ArithmeticError(f"the team effects did not converge in {MAX_SWEEPS} sweeps")


def _apply_hessian(
    teams: DataFrame, pairs: DataFrame, dense_steps: Mapping[int, np.ndarray]
) -> DataFrame:
    """Add ``product``, the Hessian-vector product of each team's row with ``direction`` and the induced dense steps."""
    join_keys = ["fit", "indicator"]
    both_directions = F.array(
        F.array("indicator", "partner"), F.array("partner", "indicator")
    )
    edges = pairs.select("fit", "weight", F.explode(both_directions).alias("ends"))
    edges = left_join_lookup(
        edges.withColumn("indicator", F.col("ends")[0]),
        teams.select(*join_keys, "direction"),
        join_keys,
    )
    off_diagonal = edges.groupBy("fit", F.col("ends")[1].alias("indicator"))
    off_diagonal = off_diagonal.agg(
        F.sum(F.col("weight") * F.col("direction")).alias("product")
    )
    local_product = F.col("diagonal") * F.col("direction") + dot(
        F.col("sums"), lookup_by_fit(dense_steps, "array<double>")
    )
    return teams.join(off_diagonal, join_keys, "left").withColumn(
        "product", local_product + F.zeroifnull("product")
    )
