"""Eliminate local teams, whose games all fall in one chunk, within the task that processes that chunk.

A local team's equation is complete within its chunk. Local teams that play each other form a front. Eliminating a
front leaves a Schur complement over the dense terms and the front's border (its non-local opponents), and only
those equations are shuffled. Once they are solved, back substitution recovers the front's steps. The resulting
Newton step is the same as without fronts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.models.equations import (
    equation_size,
    extract_team_pairs,
    build_adjacency_lists,
    sums_matrix,
)
from hashmark.models.newton import (
    RIDGE_JITTER,
    NewtonState,
    flatten_term_sums,
    filter_team_rows,
)
from hashmark.numerics import roots_of
from hashmark.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NO_FRONT = -1
# Maximum number of indicators in a front and its border, whose Hessian is stored as a dense matrix.
MAX_FRONT_SIZE = 512

# Smaller connected components are merged into fronts of about this size.
_TYPICAL_FRONT_SIZE = 64


class _Front(NamedTuple):
    """A factorized front: team indices, the Cholesky ``factor`` of the ``inner`` teams' Hessian, and their equations.

    ``scaled`` holds the equations premultiplied by the inverse of ``factor``. Its columns correspond to the
    ``border`` teams, the dense terms and the gradient.
    """

    inner: np.ndarray
    border: np.ndarray
    factor: np.ndarray
    scaled: np.ndarray


def find_fronts(
    game_indices: np.ndarray, is_local: np.ndarray, width: int
) -> tuple[np.ndarray, int]:
    """Return the front of each indicator in a chunk, and an upper bound on the team equation entries that remain.

    A group that is too large, or whose fill-in would outweigh the entries eliminated, does not form a front and is
    solved with the remaining teams.

    Args:
        game_indices: two rows with the indices of each game's indicators; -1 for a baseline team.
    """
    num_indicators, (home, away) = len(is_local), game_indices[
        :, (game_indices >= 0).all(axis=0)
    ].astype(np.int64)
    edges = np.stack(np.divmod(np.unique(home * num_indicators + away), num_indicators))
    components = roots_of(edges[:, is_local[edges].all(axis=0)], num_indicators)
    fronts = np.where(
        is_local,
        (
            np.cumsum(np.bincount(components[is_local], minlength=num_indicators))
            // _TYPICAL_FRONT_SIZE
        )[components],
        NO_FRONT,
    )

    edge_fronts = fronts[edges].max(axis=0)
    border_fronts = (
        np.unique((edge_fronts * num_indicators + edges)[~is_local[edges]])
        // num_indicators
    )
    max_fronts = num_indicators // _TYPICAL_FRONT_SIZE + 1
    inner_counts, edge_counts, border_counts = (
        np.bincount(ids[ids != NO_FRONT], minlength=max_fronts)
        for ids in (fronts, edge_fronts, border_fronts)
    )
    saved_entries = equation_size(
        inner_counts, edge_counts - border_counts * (border_counts + 1) // 2, width
    )
    is_selected = (saved_entries > 0) & (inner_counts + border_counts <= MAX_FRONT_SIZE)
    remaining_entries = (
        equation_size(num_indicators, edges.shape[1], width)
        - saved_entries[is_selected].sum()
    )
    return np.where(is_local & is_selected[fronts], fronts, NO_FRONT), int(
        remaining_entries
    )


def eliminate_fronts(rows: pa.Table, state: NewtonState) -> pa.Table:
    """Eliminate the teams that have a ``front`` from one fit's equations in a chunk, and return the reduced system."""
    teams = filter_team_rows(rows).combine_chunks()
    width = state.problem.width
    is_retained = teams["front"].to_numpy() == NO_FRONT
    if is_retained.all():
        return rows
    sums, (edges, weights) = sums_matrix(teams, width + 1).copy(), extract_team_pairs(
        teams
    )
    is_retained_edge = is_retained[edges].all(axis=0)
    weighted_edges = [(edges[:, is_retained_edge], weights[is_retained_edge])]
    dense_update = np.zeros((width + 1, width + 1))
    for _, border, _, scaled in _factorize_fronts(teams, state):
        schur_update = scaled.T @ scaled
        border_size = len(border)
        dense_update += schur_update[border_size:, border_size:]
        sums[border] -= schur_update[:border_size, border_size:]
        # A team's Hessian diagonal no longer equals its intercept cross term. Store the difference as a self-loop.
        self_loops = (
            (1 + RIDGE_JITTER) * schur_update[:border_size, border_size]
            - np.diag(schur_update)[:border_size]
        ) / 2
        fill_in = np.diag(self_loops) - np.triu(
            schur_update[:border_size, :border_size], 1
        )
        weighted_edges.append(
            (border[np.stack(np.nonzero(fill_in))], fill_in[fill_in != 0])
        )
    (sources, targets), weights = map(np.hstack, zip(*weighted_edges))
    adjacency = build_adjacency_lists(
        len(teams), sources, teams["indicator"].chunk(0), targets, weights
    )
    teams = _replace_columns(
        teams,
        sums=pa.FixedSizeListArray.from_arrays(sums.ravel(), width + 1),
        **adjacency,
    )

    term_rows = rows.filter(pc.field("term").is_valid()).sort_by("term")
    local_effects = teams["effect"].to_numpy()[~is_retained]
    totals, dense_sums = np.split(flatten_term_sums(term_rows), [-width * (width + 1)])
    totals = totals + [
        0,
        0,
        state.penalty * (local_effects @ local_effects) / 2,
        len(local_effects),
        dense_update[-1, -1],
    ]
    # Keep the ridge jitter relative to the Hessian diagonal before elimination.
    dense_sums = (
        dense_sums.reshape(width, -1)
        - (dense_update - RIDGE_JITTER * np.diag(np.diag(dense_update)))[:-1]
    )
    return pa.concat_tables(
        [
            _replace_columns(term_rows, sums=pa.array([totals, *dense_sums])),
            teams.filter(is_retained),
        ]
    )


def back_substitute(
    rows: pa.Table, state: NewtonState, dense_step: np.ndarray
) -> pa.Table:
    """Return the teams that ``eliminate_fronts`` removes from ``rows``, solving their ``step`` from all other steps."""
    teams = filter_team_rows(rows)
    steps = teams["step"].to_numpy().copy()
    for inner, border, factor, scaled in _factorize_fronts(teams, state):
        steps[inner] = np.linalg.solve(
            factor.T, scaled @ np.concatenate([-steps[border], -dense_step, [1.0]])
        )
    return _replace_columns(teams, step=pa.array(steps)).filter(
        pc.field("front") != NO_FRONT
    )


def _factorize_fronts(teams: pa.Table, state: NewtonState) -> Iterator[_Front]:
    sums = sums_matrix(teams, state.problem.width + 1)
    fronts = teams["front"].to_numpy()
    gradient, (edges, weights) = sums[:, -1] - state.penalty * teams[
        "effect"
    ].to_numpy(), extract_team_pairs(teams)
    edge_fronts = fronts[edges].max(axis=0)
    local_indices = np.empty(len(teams), np.intp)
    for front in np.unique(fronts[fronts != NO_FRONT]):
        inner = np.flatnonzero(fronts == front)
        front_edges = edges[:, edge_fronts == front]
        border = np.unique(front_edges[fronts[front_edges] == NO_FRONT])
        inner_size = len(inner)
        local_indices[inner], local_indices[border] = np.arange(
            inner_size
        ), inner_size + np.arange(len(border))
        hessian = np.zeros((inner_size + len(border),) * 2)
        hessian[tuple(local_indices[front_edges])] = weights[edge_fronts == front]
        hessian = (hessian + hessian.T)[:inner_size]
        factor = np.linalg.cholesky(
            hessian[:, :inner_size] + np.diag(state.team_curvature(sums[inner]))
        )
        rhs = np.column_stack(
            [hessian[:, inner_size:], sums[inner, :-1], gradient[inner]]
        )
        yield _Front(inner, border, factor, np.linalg.solve(factor, rhs))


def _replace_columns(rows: pa.Table, **columns: pa.Array) -> pa.Table:
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns).cast(
        rows.schema
    )
