"""Tests that chunked multi-league fits shuffle about one equation per team and converge to the same optimum."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hashmark.models import chunks
from hashmark.models.equations import FitProblem, sum_equations, build_partial_equations
from hashmark.models.fitting import fit_models
from hashmark.models.scoring import predict
from tests.test_fitting import (
    CLASSIFIER_SPEC,
    REGRESSION_SPEC,
    assert_optimal,
    make_fits,
    generate_games,
    to_encoded_df,
)


def test_interleaved_leagues_are_colocated_and_converge_to_optimum(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_GAMES", 400)
    games = generate_games(4000)
    for team_col in ("team_home_id", "team_away_id"):
        games[team_col] += (games.id % 20).astype(str)
    df = to_encoded_df(spark, games)
    fits = make_fits(CLASSIFIER_SPEC, REGRESSION_SPEC)
    (n_equations,) = (
        chunks.pack_games(df, len(games), 2).agg(F.sum(F.size("indicators"))).first()
    )
    assert n_equations < 1.5 * (
        games.team_home_id.nunique() + games.team_away_id.nunique()
    )
    assert_optimal(predict(df, fit_models(df, fits), fits).toPandas(), games, 1e-5)


def test_partial_equations_aggregate_to_one_row_per_team():
    games = pa.Table.from_pandas(generate_games(300).round().assign(_trains0=True))
    problem = FitProblem(
        0, "margin", "margin", ["gap"], ["team_home_id", "guest"], None, [0.0]
    )
    games = games.append_column(
        "guest", pa.array([name.lower() for name in games["team_away_id"].to_pylist()])
    )

    def build_equations(batch: pa.Table) -> pa.Table:
        return build_partial_equations(
            batch, problem, np.zeros(2), np.zeros(len(batch))
        )

    def to_dict(equations: pa.Table) -> dict:
        return {
            (row["term"], row["indicator"]): (
                row["sums"],
                sorted(zip(row["partners"] or [], row["meetings"] or [])),
            )
            for row in equations.to_pylist()
        }

    aggregated = sum_equations(
        pa.concat_tables(
            build_equations(games.slice(start, 50)) for start in range(0, 300, 50)
        )
    )
    assert len(aggregated) == 3 + 12
    assert to_dict(aggregated) == to_dict(build_equations(games))
