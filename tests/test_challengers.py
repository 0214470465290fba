"""Tests that challenger models are fitted concurrently with the logistic model."""

from __future__ import annotations

from threading import Barrier

from hashmark.dataset import Dataset
from hashmark.models import challengers
from hashmark.models.fitting import fit_models


def test_logistic_and_challenger_models_are_fitted_concurrently(
    spark, sample_dir, monkeypatch
):
    barrier = Barrier(2, timeout=60)

    def with_barrier(fit_fn):
        def wrapper(*args):
            barrier.wait()
            return fit_fn(*args)

        return wrapper

    monkeypatch.setattr(challengers, "fit_models", with_barrier(fit_models))
    families = {"tree": with_barrier(challengers.decision_tree)}
    rows = challengers.score_challengers(
        Dataset(spark, sample_dir).model_games, 2022, families
    ).collect()
    assert rows and all(
        0 < row.tree_probability < 1 and 0 < row.logistic_probability < 1
        for row in rows
    )
