"""Fit linear models on Spark using Newton's method, regardless of data size.

Cross-validation, backtests and hyperparameter searches need dozens of fits on the same games, so ``fit_models``
trains them together. In each pass, tasks aggregate their games into partial equations for all pending fits and
eliminate the teams that ``hashmark.models.fronts`` can solve locally. ``hashmark.models.blocks`` sums and solves
the remaining equations. Least squares takes one pass and logistic regression about four, whereas MLlib's optimiser
takes a hundred or more per fit.

Team effects are stored as DataFrame rows throughout, so there is no limit on the number of teams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from copy import copy
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hashmark.functions.values import any_of
from hashmark.models.blocks import (
    MAX_BLOCK_ENTRIES,
    BlockPlan,
    sum_equations_by_partition,
    lookup_by_fit,
    plan_blocks,
    solve_steps,
)
from hashmark.models.chunks import CHUNK_GAMES, GameChunks, in_chunks, rebatch_to_tables
from hashmark.models.equations import (
    EQUATION_SCHEMA,
    FitProblem,
    build_partial_equations,
    find_indicator_positions,
)
from hashmark.models.fronts import NO_FRONT, eliminate_fronts, back_substitute
from hashmark.models.indicators import INDICATOR_COLUMNS
from hashmark.models.newton import (
    TERMS_SCHEMA,
    NewtonState,
    flatten_term_sums,
    iterate_passes,
    solve_initial_block_step,
    filter_team_rows,
    to_block_schema,
)
from hashmark.models.specs import Fit, distinct_specs
from hashmark.operators.joins import MAX_BROADCAST_BYTES
from hashmark.runtime import (
    materialize,
    create_empty_df,
    run_concurrently,
    register_pickle_by_value,
    estimate_num_tasks,
)

register_pickle_by_value(__name__)

# Maximum number of games that ``fit_models_by`` fits in a single task (about 40 MB of features).
MAX_TASK_GAMES = 100_000

# Limits the number of effects that each chunk of games needs in a pass.
_FITS_PER_PASS = 32

_GAMES_PER_TASK = 200_000

# Estimated broadcast size of one effect, including its fit and indicator names.
_EFFECT_BYTES = 128

_STATE_COLUMNS = ("effect", "last_step")
_PARTIAL_SCHEMA = pa.schema(
    [*EQUATION_SCHEMA, *((name, pa.float64()) for name in _STATE_COLUMNS)]
)
_STEP_SCHEMA = pa.schema(
    {"fit": pa.int32(), "indicator": pa.string()}
    | dict.fromkeys([*_STATE_COLUMNS, "step"], pa.float64())
)
_MODEL_SCHEMA = pa.schema(
    [*TERMS_SCHEMA, ("indicator", pa.string()), ("effect", pa.float64())]
)


class FittedModels(NamedTuple):
    """Fitted models: one row of dense ``terms`` per ``fit``, and one ``effect`` per fit and team ``indicator``."""

    terms: DataFrame
    effects: DataFrame

    @classmethod
    def from_rows(cls, rows: DataFrame) -> FittedModels:
        """Rebuild the models from a DataFrame produced by ``FittedModels.rows``."""
        terms_df = rows.where("indicator IS NULL").drop("indicator", "effect")
        return cls(
            terms_df, rows.where("indicator IS NOT NULL").drop(*TERMS_SCHEMA.names[1:])
        )

    def rows(self) -> DataFrame:
        """Union the terms and effects into one DataFrame so they can be saved in a single write."""
        return self.terms.unionByName(self.effects, allowMissingColumns=True)

    def usable(self) -> FittedModels:
        """Return the models that could be fitted: those with training games, including both classes for a classifier."""
        return self._replace(terms=self.terms.where("intercept IS NOT NULL"))


def fit_models(
    games: DataFrame, fits: Sequence[Fit], block_numbers: int = MAX_BLOCK_ENTRIES
) -> FittedModels:
    """Fit one or more models. ``games`` is read several times, so materialize it first.

    ``block_numbers`` controls how many equation entries one task holds. It does not affect predictions, but it can
    change the team effects of a least-squares fit, which are not unique.

    Raises:
        ArithmeticError: if a fit does not converge.
    """
    spark = games.sparkSession
    design_df = _select_design_columns(games, fits)
    numeric_columns = _numeric_input_columns(fits)
    design_df = design_df.where(
        any_of(F.col(problem.selector) for problem in _build_problems(fits))
    )
    game_count, *means = design_df.selectExpr(
        "count(*)", *(f"avg(`{name}`)" for name in numeric_columns)
    ).first()
    states = [
        NewtonState(problem, dict(zip(numeric_columns, means)))
        for problem in _build_problems(fits)
    ]
    effects_df = create_empty_df(spark, "fit int, indicator string, effect double")
    if game_count:
        num_tasks = estimate_num_tasks(spark, game_count, _GAMES_PER_TASK)
        width = len(numeric_columns)
        coalesced_df = design_df.coalesce(num_tasks)
        has_indicators = INDICATOR_COLUMNS[0] in design_df.columns
        with (
            in_chunks(coalesced_df, game_count, num_tasks, width)
            if has_indicators
            else nullcontext(coalesced_df)
        ) as chunks:
            team_entries = chunks.team_numbers if has_indicators else 0
            blocks = (
                plan_blocks(design_df, game_count, width, block_numbers)
                if team_entries > block_numbers
                else BlockPlan()
            )
            partial_entries = (
                team_entries + (game_count // CHUNK_GAMES + num_tasks) * width**2
            )
            num_partitions = max(blocks.count, -(-partial_entries // block_numbers))
            for state_batch in batched(states, _FITS_PER_PASS):
                effects_df = reduce(
                    DataFrame.union,
                    _iterate_until_converged(
                        chunks, state_batch, blocks, num_partitions
                    ),
                    effects_df,
                )
    effects_df = effects_df.withColumn(
        "fit",
        lookup_by_fit({fit_id: fit.name for fit_id, fit in enumerate(fits)}, "string"),
    )
    terms_df = spark.createDataFrame(
        pa.Table.from_pylist([state.terms() for state in states], TERMS_SCHEMA)
    )
    return FittedModels(
        terms_df, F.broadcast(effects_df) if _can_broadcast(states) else effects_df
    )


def fit_models_by(
    games: DataFrame,
    group: str,
    fits: Sequence[Fit],
    max_task_games: int = MAX_TASK_GAMES,
) -> FittedModels:
    """Fit the models separately for each value of the ``group`` column.

    Groups are fitted in parallel, each within a single task. A group that is too large for one task runs the same
    algorithm across the cluster through ``fit_models``.
    """
    problems = _build_problems(fits)
    numeric_columns = _numeric_input_columns(fits)

    def fit_small_group(rows: pa.Table) -> pa.Table:
        means = {name: pc.mean(rows[name]).as_py() for name in numeric_columns}
        model_rows = [
            row
            for problem in problems
            for row in _fit_in_task(rows, NewtonState(problem, means))
        ]
        return pa.Table.from_pylist(model_rows, _MODEL_SCHEMA).append_column(
            group, pa.repeat(rows[group][0], len(model_rows))
        )

    def fit_large_group(key: int | str) -> DataFrame:
        return (
            fit_models(materialize(games.where(F.col(group) == key)), fits)
            .rows()
            .withColumn(group, F.lit(key))
        )

    large_group_keys = [
        key
        for key, _ in games.groupBy(group)
        .count()
        .where(F.col("count") > max_task_games)
        .collect()
    ]
    schema = from_arrow_schema(_MODEL_SCHEMA).add(games.schema[group])
    small_groups = _select_design_columns(
        games.where(~F.col(group).isin(large_group_keys)), fits, keep=[group]
    ).groupBy(group)
    large_group_dfs = run_concurrently(
        games.sparkSession, [partial(fit_large_group, key) for key in large_group_keys]
    )
    models_df = reduce(
        DataFrame.unionByName,
        large_group_dfs,
        small_groups.applyInArrow(fit_small_group, schema),
    )
    return FittedModels.from_rows(materialize(models_df))


def _numeric_input_columns(fits: Sequence[Fit]) -> list[str]:
    """Return the distinct label and feature columns used by the fits."""
    return list(
        dict.fromkeys(
            name
            for spec in distinct_specs(fits)
            for name in (spec.label, *spec.features)
        )
    )


def _build_problems(fits: Sequence[Fit]) -> list[FitProblem]:
    return [
        FitProblem(
            fit=fit_id,
            name=fit.name,
            label=fit.spec.label,
            features=fit.spec.features,
            indicator_columns=INDICATOR_COLUMNS if fit.spec.team_indicators else (),
            c=fit.spec.c,
        )
        for fit_id, fit in enumerate(fits)
    ]


def _select_design_columns(
    games: DataFrame, fits: Sequence[Fit], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and those referenced by the problems from ``_build_problems``."""
    trainable_by_spec = {spec: spec.is_trainable() for spec in distinct_specs(fits)}
    return games.select(
        *keep,
        *(F.col(name).cast("double") for name in _numeric_input_columns(fits)),
        *(
            INDICATOR_COLUMNS
            if any(spec.team_indicators for spec in trainable_by_spec)
            else ()
        ),
        *(
            (fit.train & trainable_by_spec[fit.spec]).alias(problem.selector)
            for fit, problem in zip(fits, _build_problems(fits))
        ),
    )


def _iterate_until_converged(
    games: GameChunks | DataFrame,
    states: Sequence[NewtonState],
    blocks: BlockPlan,
    parts: int,
) -> Iterator[DataFrame]:
    """Run Newton iterations for all fits together, yielding each fit's effects as it finishes.

    ``parts`` is the number of partitions for a fit's partial equations. With a single partition, the task that
    solves the equations also sums them.
    """
    spark = (games.rosters if isinstance(games, GameChunks) else games).sparkSession
    teams_df = create_empty_df(spark, from_arrow_schema(_STEP_SCHEMA)).drop("step")
    for pending in iterate_passes(states):
        equations_df = _compute_partial_equations(games, teams_df, pending)
        solved_df, dense_terms, team_sums = solve_steps(
            (
                sum_equations_by_partition(equations_df, parts)
                if parts > 1
                else equations_df
            ),
            pending,
            blocks,
        )
        solved_df = solved_df.select(*_STEP_SCHEMA.names)
        dense_steps = {
            fit_id: dense.solve(dense.gradient - team_sums[fit_id].pull)
            for fit_id, dense in dense_terms.items()
            if dense.local_teams
        }
        teams_df = (
            solved_df.union(
                _back_substitute_local_steps(
                    games, teams_df, solved_df, pending, dense_steps
                )
            )
            if dense_steps
            else solved_df
        )
        step_sizes_by_fit = {
            fit_id: state.advance(dense_terms[fit_id], team_sums[fit_id])
            for fit_id, state in pending.items()
        }
        step_sizes = lookup_by_fit(step_sizes_by_fit, "array<double>")
        update = step_sizes[0] * F.col("step")
        backtrack = step_sizes[1] * F.col("last_step")
        teams_df = teams_df.select(
            "fit",
            "indicator",
            (F.col("effect") + update - backtrack).alias("effect"),
            (update + backtrack).alias("last_step"),
        )
        if finished_ids := [fit_id for fit_id, state in pending.items() if state.done]:
            yield teams_df.where(F.col("fit").isin(finished_ids)).drop("last_step")
            teams_df = teams_df.where(~F.col("fit").isin(finished_ids))


def _compute_partial_equations(
    games: GameChunks | DataFrame, teams: DataFrame, pending: Mapping[int, NewtonState]
) -> DataFrame:
    """Compute the partial equations of the pending fits, with each team's current ``effect`` and ``last_step``.

    ``games`` is a plain DataFrame if no fit has team indicators.
    """

    def aggregate_chunk(chunk: pa.Table, team_state: pa.Table) -> pa.Table:
        tables = (
            eliminate_fronts(
                _build_equations_with_state(chunk, team_state, state), state
            )
            for state in pending.values()
        )
        return pa.concat_tables(
            table.select(_PARTIAL_SCHEMA.names) for table in tables
        ).combine_chunks()

    def aggregate_without_teams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_to_tables(batches):
            yield from aggregate_chunk(
                chunk, _STEP_SCHEMA.append(pa.field("front", pa.int64())).empty_table()
            ).to_batches()

    if isinstance(games, GameChunks):
        return games.apply(
            aggregate_chunk, teams.withColumn("step", F.lit(0.0)), _PARTIAL_SCHEMA
        )
    return games.mapInArrow(aggregate_without_teams, from_arrow_schema(_PARTIAL_SCHEMA))


def _back_substitute_local_steps(
    games: GameChunks,
    teams: DataFrame,
    solved_df: DataFrame,
    pending: Mapping[int, NewtonState],
    dense_steps: Mapping[int, np.ndarray],
) -> DataFrame:
    """Compute the ``step`` of the teams in fronts from the state of all ``teams`` and the steps in ``solved_df``."""

    def back_substitute_chunk(chunk: pa.Table, team_state: pa.Table) -> pa.Table:
        # A solved team has two rows. Lookups use the first match, so the row with a non-null step must sort first.
        team_state = team_state.sort_by("step")
        tables = []
        for fit_id, dense_step in dense_steps.items():
            projected_games, state = _project_onto_step(
                chunk, pending[fit_id], dense_step
            )
            tables.append(
                back_substitute(
                    _build_equations_with_state(projected_games, team_state, state),
                    state,
                    np.array([0.0, 0.0, 1.0]),
                )
            )
        return pa.concat_tables(tables).select(_STEP_SCHEMA.names).combine_chunks()

    return materialize(
        games.apply(
            back_substitute_chunk,
            solved_df.unionByName(teams, allowMissingColumns=True),
            _STEP_SCHEMA,
        )
    )


def _project_onto_step(
    games: pa.Table, state: NewtonState, dense_step: np.ndarray
) -> tuple[pa.Table, NewtonState]:
    """Project the games and fit onto the two features back substitution needs: the dense score and its change in a step."""
    problem = state.problem
    coefficients = np.stack([state.weights, dense_step])
    projected_state = copy(state)
    scores = np.repeat(coefficients[:, :1], len(games), axis=1)
    for weights, name, origin in zip(
        coefficients.T[1:], problem.features, problem.origin, strict=True
    ):
        scores += np.outer(weights, games[name].to_numpy() - origin)
    projected_state.problem, projected_state.weights = (
        problem._replace(features=("_score", "_change"), origin=(0, 0)),
        np.eye(3)[1],
    )
    return (
        games.append_column("_score", pa.array(scores[0])).append_column(
            "_change", pa.array(scores[1])
        ),
        projected_state,
    )


def _build_equations_with_state(
    games: pa.Table, teams: pa.Table, state: NewtonState
) -> pa.Table:
    """Build one fit's partial equations with each team's state, ``step`` and ``front``. ``teams`` covers all fits."""

    def lookup_values(
        rows: pa.Table, name: str, indicators: pa.ChunkedArray, default: float = 0.0
    ) -> np.ndarray:
        return (
            rows[name]
            .take(pc.index_in(indicators, rows["indicator"]))
            .fill_null(default)
            .to_numpy()
        )

    fit_teams = teams.filter(pc.equal(teams["fit"], state.problem.fit))
    indicator_columns = state.problem.indicator_columns
    team_scores = sum(
        (
            lookup_values(fit_teams, "effect", games[column])
            for column in indicator_columns
        ),
        np.zeros(len(games)),
    )
    equations = build_partial_equations(
        games, state.problem, state.weights, team_scores
    )
    for name in (*_STATE_COLUMNS, "step"):
        equations = equations.append_column(
            name, pa.array(lookup_values(fit_teams, name, equations["indicator"]))
        )
    return equations.append_column(
        "front",
        pa.array(lookup_values(teams, "front", equations["indicator"], NO_FRONT)),
    )


def _can_broadcast(states: Iterable[NewtonState]) -> bool:
    return sum(state.teams for state in states) * _EFFECT_BYTES <= MAX_BROADCAST_BYTES


def _fit_in_task(games: pa.Table, state: NewtonState) -> list[dict]:
    """Fit one model in memory, solving all teams as a single block, and return its term and effect rows."""
    indicator_names, effects, last_step = pa.array([], pa.string()), np.empty(0), 0.0

    def lookup_effects(indicators: pa.ChunkedArray) -> np.ndarray:
        return np.append(effects, 0.0)[
            find_indicator_positions(indicators, indicator_names)
        ]

    for _ in iterate_passes([state]):
        team_scores = sum(
            (
                lookup_effects(games[column])
                for column in state.problem.indicator_columns
            ),
            np.zeros(len(games)),
        )
        rows = build_partial_equations(games, state.problem, state.weights, team_scores)
        rows = solve_initial_block_step(
            to_block_schema(
                rows,
                effect=lookup_effects(rows["indicator"]),
                block=np.zeros(len(rows)),
            ),
            state,
        )
        (team_sums, dense_sums), teams = state.team_sums(
            flatten_term_sums(rows)
        ), filter_team_rows(rows)
        step_size, backtrack_size = state.advance(
            state.dense_terms(dense_sums), team_sums
        )
        update = step_size * teams["step"].to_numpy()
        backtrack = backtrack_size * last_step
        indicator_names, effects, last_step = (
            teams["indicator"],
            teams["effect"].to_numpy() + update - backtrack,
            update + backtrack,
        )
    fit_name = state.problem.name
    named_effects = zip(indicator_names.to_pylist(), effects)
    return [
        state.terms(),
        *(
            {"fit": fit_name, "indicator": name, "effect": effect}
            for name, effect in named_effects
        ),
    ]
