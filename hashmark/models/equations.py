"""Compute a batch of games' contribution to a regression's normal equations. Runs inside Spark tasks.

The equations are sums over games, so partial results from any number of batches can be summed by ``EQUATION_KEY``.
They are stored sparsely, with these row types:

* ``term`` -1 holds the game count, the label sum and the loss, followed by the number of
  teams eliminated by ``fronts`` and their ``descent``;
* ``term`` 0 and up is the intercept or a feature: its Hessian entries for the dense terms, then its gradient;
* an ``indicator`` row holds the same for a team indicator. A home team's row also lists its away
  opponents in ``partners`` and the corresponding Hessian entries in ``meetings``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hashmark.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOTALS_TERM = -1
EQUATION_KEY = ["fit", "term", "indicator"]
EQUATION_SCHEMA = pa.schema(
    {
        "fit": pa.int32(),
        "term": pa.int32(),
        "indicator": pa.string(),
        "sums": pa.list_(pa.float64()),
        "partners": pa.list_(pa.string()),
        "meetings": pa.list_(pa.float64()),
    }
)

_ROWS_PER_BATCH = 4096

# Storage overhead of a row's key, measured in numeric entries.
_KEY_OVERHEAD_ENTRIES = 4


class FitProblem(NamedTuple):
    """A fit specified by column names, so that it can be serialized and sent to a task.

    ``fit`` is its index among the fits trained together, and setting ``c`` selects logistic regression. Features are
    centred on ``origin``, which affects only the intercept and preserves precision for large values like the season.
    """

    fit: int
    name: str
    label: str
    features: Sequence[str]
    indicator_columns: Sequence[str]
    c: float | None
    origin: Sequence[float] = ()

    @property
    def selector(self) -> str:
        """The name of the boolean column that flags the training games."""
        return f"_trains{self.fit}"

    @property
    def width(self) -> int:
        """The number of dense terms: the intercept and the features, excluding team indicators."""
        return 1 + len(self.features)


def build_partial_equations(
    games: pa.Table, problem: FitProblem, weights: np.ndarray, team_scores: np.ndarray
) -> pa.Table:
    """Build the equations for the training games, evaluated at the dense ``weights`` and each game's summed effects."""
    is_training = games[problem.selector].fill_null(False).to_numpy()
    games = games.select(
        [problem.label, *problem.features, *problem.indicator_columns]
    ).filter(is_training)
    label = games[problem.label].to_numpy()
    x = np.ones((problem.width, len(games)))
    for row, feature, origin in zip(
        x[1:], problem.features, problem.origin, strict=True
    ):
        np.subtract(games[feature].to_numpy(), origin, out=row)
    encoded_sides = [
        _dictionary_encode(games[column]) for column in problem.indicator_columns
    ]

    score = weights @ x + team_scores[is_training]
    if problem.c is None:
        fitted = score
        curvature = np.ones(len(games))
        loss = (label - score) ** 2 / 2
    else:
        fitted = np.exp(-np.logaddexp(0.0, -score))
        curvature = fitted * (1 - fitted)
        loss = np.logaddexp(0.0, np.where(label == 1, -score, score))
    contributions = np.vstack([x * curvature, label - fitted])

    parts = [
        _build_equation_rows(
            problem.fit,
            np.array([[len(games), label.sum(), loss.sum(), 0, 0]]),
            term=[TOTALS_TERM],
        ),
        _build_equation_rows(
            problem.fit, x @ contributions.T, term=range(problem.width)
        ),
    ]
    if encoded_sides:
        (home_names, home_codes), (away_names, away_codes) = encoded_sides
        adjacency = build_adjacency_lists(
            len(home_names), home_codes, away_names, away_codes, curvature
        )
        parts.append(
            _build_equation_rows(
                problem.fit,
                _sum_by_code(home_codes, contributions),
                indicator=home_names,
                **adjacency,
            )
        )
        parts.append(
            _build_equation_rows(
                problem.fit,
                _sum_by_code(away_codes, contributions),
                indicator=away_names,
            )
        )
    return pa.concat_tables(parts)


def sum_equations(rows: pa.Table) -> pa.Table:
    """Sum one fit's partial equations into one row per key. Any extra columns must be constant within a key."""
    terms, indicators = (
        pc.unique(rows[name]).drop_null() for name in ("term", "indicator")
    )
    is_totals = pc.equal(terms, TOTALS_TERM)
    key_groups = [
        ("term", terms.filter(is_totals)),
        ("term", terms.filter(pc.invert(is_totals))),
        ("indicator", indicators),
    ]
    return pa.concat_tables(
        [
            _sum_rows_by_code(rows, find_indicator_positions(rows[name], keys))
            for name, keys in key_groups
            if len(keys)
        ]
    )


def find_indicator_positions(names: pa.Array, indicators: pa.Array) -> np.ndarray:
    """Return the index of each name in ``indicators``, or -1 if it is missing (e.g. a baseline team)."""
    return pc.index_in(names, indicators).fill_null(-1).to_numpy()


def equation_size(
    indicator_count: int | Column, pair_count: int | Column, width: int
) -> int | Column:
    """Return the number of entries in the equations for the given numbers of indicators and indicator pairs."""
    return indicator_count * (width + 1 + _KEY_OVERHEAD_ENTRIES) + pair_count * (
        1 + _KEY_OVERHEAD_ENTRIES
    )


def sums_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Return the ``sums`` column as a matrix. Every row must have ``width`` entries."""
    return pc.list_flatten(rows["sums"]).to_numpy().reshape(len(rows), width)


def extract_team_pairs(teams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the matchups within ``teams`` as a 2 x N array of row indices, and the curvature of each."""
    away_indices = find_indicator_positions(
        pc.list_flatten(teams["partners"]), teams["indicator"]
    )
    home_indices = np.repeat(
        np.arange(len(teams)), pc.list_value_length(teams["partners"]).fill_null(0)
    )
    is_matched = away_indices >= 0
    return (
        np.stack([home_indices[is_matched], away_indices[is_matched]]),
        pc.list_flatten(teams["meetings"]).to_numpy()[is_matched],
    )


def build_adjacency_lists(
    home_count: int,
    home_codes: np.ndarray,
    away_names: pa.Array,
    away_codes: np.ndarray,
    curvature: np.ndarray,
) -> dict[str, pa.Array]:
    """Return each home team's distinct opponents (``partners``) and the summed curvature per pair (``meetings``)."""
    pair_keys = home_codes.astype(np.int64) * len(away_names) + away_codes
    order = np.argsort(pair_keys, kind="stable")
    pair_keys = pair_keys[order]
    starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    pair_keys = pair_keys[starts]
    sums = np.add.reduceat(curvature[order], starts)
    offsets = np.searchsorted(pair_keys, np.arange(home_count + 1) * len(away_names))
    flat_columns = {
        "partners": away_names.take(pair_keys % len(away_names)),
        "meetings": sums,
    }
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }


def _dictionary_encode(names: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct names, including null, and each game's index into them."""
    encoded = names.combine_chunks().dictionary_encode("encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _sum_by_code(codes: np.ndarray, quantities: Sequence[np.ndarray]) -> np.ndarray:
    """Group by code and sum each quantity, returning one row per code."""
    return np.column_stack([np.bincount(codes, quantity) for quantity in quantities])


def _sum_rows_by_code(rows: pa.Table, codes: np.ndarray) -> pa.Table:
    """Sum rows by code, skipping code -1. Works in batches to avoid copying the whole ``sums`` column."""
    valid_indices = np.flatnonzero(codes >= 0)
    first_indices = valid_indices[np.unique(codes[valid_indices], return_index=True)[1]]
    sums = np.zeros((len(first_indices), len(rows["sums"][first_indices[0]])))
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch_codes = codes[start : start + _ROWS_PER_BATCH]
        values = pc.list_flatten(
            rows["sums"].slice(start, len(batch_codes)).filter(batch_codes >= 0)
        ).to_numpy()
        flat_indices = batch_codes[batch_codes >= 0, None].astype(
            np.int64
        ) * sums.shape[1] + np.arange(sums.shape[1])
        np.add.at(sums.ravel(), flat_indices.ravel(), values)

    partners, meetings = (
        pc.list_flatten(rows[name]) for name in ("partners", "meetings")
    )
    away_names = pc.unique(partners)
    home_codes = np.repeat(codes, pc.list_value_length(rows["partners"]).fill_null(0))
    aggregated = build_adjacency_lists(
        len(first_indices),
        home_codes,
        away_names,
        find_indicator_positions(partners, away_names),
        meetings.to_numpy(),
    )
    aggregated["sums"] = pa.ListArray.from_arrays(
        np.arange(len(first_indices) + 1) * sums.shape[1], sums.ravel()
    )
    columns = {
        name: aggregated[name] if name in aggregated else rows[name].take(first_indices)
        for name in rows.column_names
    }
    return pa.table(columns).cast(rows.schema)


def _build_equation_rows(
    fit: int, sums: np.ndarray, **column_values: Sequence
) -> pa.Table:
    """Build equation rows from the given columns, dropping the rows of baseline teams."""
    columns = {
        name: column_values.get(name, pa.nulls(len(sums)))
        for name in EQUATION_SCHEMA.names
    }
    columns["fit"] = pa.repeat(fit, len(sums))
    columns["sums"] = pa.FixedSizeListArray.from_arrays(sums.ravel(), sums.shape[1])
    rows = pa.table(columns).cast(EQUATION_SCHEMA)
    return (
        rows.filter(rows["indicator"].is_valid())
        if "indicator" in column_values
        else rows
    )
