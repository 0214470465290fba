"""Fit a model by taking Newton steps on summed equations. Least squares needs one step, logistic regression a few.

The intercept and the features are the dense terms. Given a step for the team effects, the optimal dense step takes
only one small linear solve, so the dense terms are eliminated first and the effects are solved separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.models.equations import (
    EQUATION_SCHEMA,
    FitProblem,
    extract_team_pairs,
    sums_matrix,
)
from hashmark.numerics import conjugate_gradient
from hashmark.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Block rows extend the equation rows with each team's solver state.
TEAM_STATE_COLUMNS = (
    "effect",
    "last_step",
    "diagonal",
    "residual",
    "correction",
    "direction",
    "step",
)
BLOCK_SCHEMA = pa.schema(
    [
        *EQUATION_SCHEMA,
        ("block", pa.int64()),
        *((name, pa.float64()) for name in TEAM_STATE_COLUMNS),
    ]
)
SUMMARY_TERM = -2

# The dense terms of a fitted model. A model that could not be fitted has a null intercept, so it predicts null.
TERMS_SCHEMA = pa.schema(
    {
        "fit": pa.string(),
        "train_rows": pa.int64(),
        "intercept": pa.float64(),
        "features": pa.list_(pa.string()),
        "weights": pa.list_(pa.float64()),
    }
)

MAX_PASSES = 200

# Every difference feature is collinear with two others. This small ridge, relative to each term's Hessian
# diagonal, selects one of the equivalent least-squares solutions without changing any prediction.
RIDGE_JITTER = 1e-11

# A fit converges once a step's gain is within both tolerances. The remaining error is about the step size squared.
_GAIN_TOLERANCE = 1e-2
_RELATIVE_GAIN_TOLERANCE = 1e-6

# A relative increase in the objective below this is treated as rounding error rather than overshoot.
_ROUNDING_TOLERANCE = 1e-12


class DenseTerms(NamedTuple):
    """A fit's totals, the gradient of its dense terms, and the inverse Cholesky factor (``root``) of their Hessian.

    ``local_teams`` counts the teams eliminated within their chunks, which add ``local_descent`` to any step's descent.
    """

    train_rows: int
    fittable: bool
    loss: float
    local_teams: float
    local_descent: float
    gradient: np.ndarray
    root: np.ndarray

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Multiply a vector by the inverse Hessian."""
        return self.root.T @ (self.root @ vector)


class TeamSums(NamedTuple):
    """Aggregates over a fit's teams for a given update to their effects.

    ``descent`` is the dot product of the update and the residual. ``pull`` is the amount the update subtracts from
    the dense terms' gradient.
    """

    teams: float
    squared_effects: float
    descent: float
    pull: np.ndarray


class NewtonState:
    """The optimiser state of one fit, excluding its team effects."""

    def __init__(self, problem: FitProblem, means: Mapping[str, float | None]) -> None:
        self.problem = problem._replace(
            origin=[means[name] or 0.0 for name in problem.features]
        )
        self.penalty = 0.0 if problem.c is None else 1 / problem.c
        self.weights = np.zeros(problem.width)
        self.last_step = None
        self.objective_before_step = math.inf
        self.train_rows = 0
        self.teams = 0
        self.done = False

    def dense_terms(self, sums: np.ndarray) -> DenseTerms:
        """Build ``DenseTerms`` from the concatenated sums of the totals row and the term rows."""
        (train_rows, label_sum, *totals), term_sums = sums[:5], sums[5:].reshape(
            self.problem.width, -1
        )
        fittable = train_rows > 0 and (
            self.problem.c is None or 0 < label_sum < train_rows
        )
        hessian = term_sums[:, :-1]
        penalty = np.append(0.0, np.full(len(term_sums) - 1, self.penalty))
        hessian = hessian + np.diag(penalty + RIDGE_JITTER * (np.diag(hessian) + 1))
        inv_cholesky = (
            np.linalg.inv(np.linalg.cholesky(hessian))
            if fittable
            else np.zeros_like(hessian)
        )
        return DenseTerms(
            int(train_rows),
            fittable,
            *totals,
            term_sums[:, -1] - penalty * self.weights,
            inv_cholesky,
        )

    def team_curvature(self, sums: np.ndarray) -> np.ndarray:
        """Return each indicator's Hessian diagonal: its cross term with the intercept, plus regularization."""
        return sums[:, 0] + self.penalty + RIDGE_JITTER * (sums[:, 0] + 1)

    def team_sums(self, sums: np.ndarray) -> tuple[TeamSums, np.ndarray]:
        """Parse the leading summary row into ``TeamSums`` and return it with the remaining sums."""
        summary_size = 3 + self.problem.width
        return TeamSums(*sums[:3], sums[3:summary_size]), sums[summary_size:]

    def advance(self, dense: DenseTerms, team_sums: TeamSums) -> tuple[float, float]:
        """Take a Newton step, or backtrack if the objective increased.

        Returns the fraction of the new step to apply to the team effects and the fraction of the last step to undo.
        """
        self.train_rows, self.teams = dense.train_rows, int(
            team_sums.teams + dense.local_teams
        )
        if not dense.fittable:
            self.done = True
            return 0.0, 0.0
        objective = (
            dense.loss
            + self.penalty
            * ((self.weights[1:] ** 2).sum() + team_sums.squared_effects)
            / 2
        )
        if objective > self.objective_before_step * (1 + _ROUNDING_TOLERANCE):
            self.last_step = self.last_step / 2
            self.weights = self.weights - self.last_step
            return 0.0, 0.5
        self.last_step = dense.solve(dense.gradient - team_sums.pull)
        self.weights, self.objective_before_step = (
            self.weights + self.last_step,
            objective,
        )
        gain = (
            dense.gradient @ dense.solve(dense.gradient)
            + dense.local_descent
            + team_sums.descent
        ) / 2
        self.done = self.problem.c is None or gain <= min(
            _GAIN_TOLERANCE, _RELATIVE_GAIN_TOLERANCE * objective
        )
        return 1.0, 0.0

    def terms(self) -> dict:
        """Return the fit's dense terms as a ``TERMS_SCHEMA`` row."""
        row = {
            "fit": self.problem.name,
            "train_rows": self.train_rows,
            "features": self.problem.features,
        }
        if self.last_step is None:
            return row
        intercept = self.weights[0]
        weights = self.weights[1:]
        return row | {
            "intercept": intercept - weights @ self.problem.origin,
            "weights": weights,
        }


def iterate_passes(states: Sequence[NewtonState]) -> Iterator[dict[int, NewtonState]]:
    """Yield the unfinished states, keyed by fit ID, once per pass until all are done.

    Raises:
        ArithmeticError: if any fit has not converged after ``MAX_PASSES``.
    """
    for _ in range(MAX_PASSES):
        yield {state.problem.fit: state for state in states if not state.done}
        if all(state.done for state in states):
            return
    raise ArithmeticError(f"the models did not converge in {MAX_PASSES} passes")


def solve_initial_block_step(
    rows: pa.Table, state: NewtonState, is_only_block: bool = True
) -> pa.Table:
    """Solve for the ``step`` of one block's teams from its team and dense equations, holding all other teams fixed.

    Returns the team rows and a summary row, plus the dense rows for block 0. If ``is_only_block`` is set, no
    correction is needed, so the teams' equation columns are set to null.
    """
    dense_rows = rows.filter(pc.field("term").is_valid())
    dense = state.dense_terms(flatten_term_sums(dense_rows))
    teams = filter_team_rows(rows)
    sums = sums_matrix(teams, state.problem.width + 1)
    effects = teams["effect"].to_numpy()
    diagonal = state.team_curvature(sums)
    residual = (
        sums[:, -1]
        - state.penalty * effects
        - sums[:, :-1] @ dense.solve(dense.gradient)
    )
    teams, summary = _solve_block(
        to_block_schema(teams, diagonal=diagonal, residual=residual),
        state.problem.fit,
        dense.root,
    )
    teams = to_block_schema(
        teams, direction=teams["correction"], step=teams["correction"]
    )
    if is_only_block:
        teams = to_block_schema(teams.drop_columns(["sums", "partners", "meetings"]))
    return pa.concat_tables(
        [teams, summary, to_block_schema(dense_rows.filter(pc.field("block") == 0))]
    )


def solve_block_correction(rows: pa.Table, inv_cholesky: np.ndarray) -> pa.Table:
    """Solve one block for the ``correction`` that would zero its teams' ``residual``, and append a summary row."""
    return pa.concat_tables(
        _solve_block(filter_team_rows(rows), rows["fit"][0].as_py(), inv_cholesky)
    )


def filter_team_rows(rows: pa.Table) -> pa.Table:
    """Return only the team indicator rows. Batches that contain no other rows are not copied."""
    team_batches = (
        (
            batch.filter(batch["term"].is_null())
            if batch["indicator"].null_count
            else batch
        )
        for batch in rows.to_batches()
    )
    return pa.Table.from_batches(
        [batch for batch in team_batches if len(batch)], rows.schema
    )


def flatten_term_sums(rows: pa.Table) -> np.ndarray:
    """Concatenate the sums of the rows with a non-null ``term``, ordered by ``term``."""
    return pc.list_flatten(
        rows.filter(pc.field("term").is_valid()).sort_by("term")["sums"]
    ).to_numpy()


def to_block_schema(rows: pa.Table, **columns: Sequence) -> pa.Table:
    """Cast the rows to ``BLOCK_SCHEMA``, setting the given columns and filling missing ones with nulls."""
    merged_columns = dict(zip(rows.column_names, rows.columns)) | columns
    return pa.table(
        {
            name: merged_columns.get(name, pa.nulls(len(rows)))
            for name in BLOCK_SCHEMA.names
        }
    ).cast(BLOCK_SCHEMA)


def _solve_block(
    teams: pa.Table, fit_id: int, inv_cholesky: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    ((home, away), edge_weights), cross_terms = (
        extract_team_pairs(teams),
        sums_matrix(teams, len(inv_cholesky) + 1)[:, :-1],
    )
    effects, diagonal, residual = (
        teams[name].to_numpy() for name in ("effect", "diagonal", "residual")
    )
    scaled_cross_terms = cross_terms @ inv_cholesky.T

    def matvec(v: np.ndarray) -> np.ndarray:
        edge_product = np.bincount(home, edge_weights * v[away], len(v)) + np.bincount(
            away, edge_weights * v[home], len(v)
        )
        return (
            diagonal * v + edge_product - scaled_cross_terms @ (v @ scaled_cross_terms)
        )

    self_loops = np.bincount(home[home == away], edge_weights[home == away], len(teams))
    correction = conjugate_gradient(matvec, diagonal + 2 * self_loops, residual)
    sums = [
        len(teams),
        effects @ effects,
        residual @ correction,
        *(correction @ cross_terms),
    ]
    summary = pa.table({"fit": [fit_id], "term": [SUMMARY_TERM], "sums": [sums]})
    return to_block_schema(teams, correction=correction), to_block_schema(summary)
