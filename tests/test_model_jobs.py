"""Tests that the model jobs match dense reference solutions."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.jobs import evaluation, forecasts, stored_frame
from hashmark.models import challengers
from tests import by_hand
from tests.by_hand import (
    GAME_KEY,
    PREDICTION_COLUMNS,
    assert_column_matches,
    inputs,
    compute_expected_predictions,
    table,
    load_training_games,
)
from tests.comparing import assert_same_rows, run_reference_query

get_cached_dataset = cache(Dataset)


@pytest.fixture(autouse=True)
def build_model_frame_once(monkeypatch):
    for module in (evaluation, forecasts):
        monkeypatch.setattr(module, "Dataset", get_cached_dataset)
        monkeypatch.setattr(module, "open_dataset", get_cached_dataset)


def expected_weekly_predictions(folder, model, target_week="2022_Conference"):
    games = inputs(folder, model)
    train = games[
        (games.season_week != target_week) & games.complete & games.label.notna()
    ]
    return compute_expected_predictions(
        train, games[games.season_week == target_week], table(folder, "game_features")
    )


def held_out(folder, model, folds):
    games = load_training_games(folder, model).merge(folds[[*GAME_KEY, "fold"]])
    encoding_games = table(folder, "game_features")
    return pd.concat(
        compute_expected_predictions(games[games.fold != fold], test, encoding_games)
        for fold, test in games.groupby("fold")
    )


def expected_last_season_predictions(folder, model, encoding_games=None, **fit_kwargs):
    games = load_training_games(folder, model)
    return compute_expected_predictions(
        games[games.schedule_season < 2022],
        games[games.schedule_season == 2022],
        encoding_games,
        **fit_kwargs,
    )


@cache
def walked_forward(folder):
    games = load_training_games(folder, "win")
    season_predictions = []
    for season, test in games.groupby("schedule_season"):
        train = games[games.schedule_season < season]
        season_predictions.append(
            compute_expected_predictions(
                train, test, table(folder, "game_features")
            ).assign(train_rows=len(train))
        )
    return pd.concat(season_predictions).dropna(subset="expected")


def assert_board_matches(board, expected_by_model):
    win_predictions = expected_by_model["win"]
    assert_column_matches(
        board,
        "win_probability",
        win_predictions.assign(
            expected=np.maximum(win_predictions.expected, 1 - win_predictions.expected)
        ),
    )
    picks = board.merge(win_predictions[[*GAME_KEY, "expected"]])
    expected_winners = picks.team_home_id.where(
        picks.expected > 0.5, picks.team_away_id
    ).where(picks.expected.notna(), None)
    assert picks.predicted_winner.to_list() == expected_winners.to_list()
    for model in expected_by_model.keys() - {"win"}:
        assert_column_matches(
            board, PREDICTION_COLUMNS[model], expected_by_model[model]
        )


def predict_from_coefficients(terms, games):
    coefficients = terms.set_index("term").coefficient
    numeric_cols = [name for name in coefficients.index if name in games.columns]
    team_effects = sum(
        (f"{side}_" + games[f"team_{side}_id"]).map(coefficients).fillna(0)
        for side in ("home", "away")
    )
    return (
        coefficients["intercept"]
        + games[numeric_cols] @ coefficients[numeric_cols]
        + team_effects
    )


def count_team_indicators(folder):
    return (
        table(folder, "team_indicators")[["home_indicator", "away_indicator"]]
        .nunique()
        .sum()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_weekly_forecast(spark, request, tables):
    folder = request.getfixturevalue(tables)
    board = forecasts.weekly_forecast(spark, folder).toPandas()
    assert board.predicted_over_under_line.notna().any()
    assert_board_matches(
        board,
        {
            model: expected_weekly_predictions(folder, model)
            for model in PREDICTION_COLUMNS
        },
    )
    assert_column_matches(
        board, "over_under_line", expected_weekly_predictions(folder, "total"), "label"
    )


def test_forecast_from_external_csv_files(spark, sample_dir, tmp_path):
    features = run_reference_query(sample_dir, "game_features").to_pandas(
        integer_object_nulls=True
    )
    features.to_csv(tmp_path / "games.csv", index=False, lineterminator="\r\n")
    for season, plays in pd.read_parquet(f"{sample_dir}/plays.parquet").groupby(
        "season"
    ):
        reordered_plays = (
            plays.assign(stadium="unused")
            .drop(columns="loaded_at")
            .sample(frac=1, axis=1, random_state=season)
        )
        reordered_plays.to_csv(
            tmp_path / f"plays_{season}.csv.gz", index=False, na_rep="NA"
        )
    board = forecasts.forecast_from_files(
        spark, str(tmp_path), "2022_Conference", "games.csv", "plays_{season}.csv.gz"
    )
    assert_board_matches(
        board.toPandas(),
        {
            model: expected_weekly_predictions(sample_dir, model)
            for model in PREDICTION_COLUMNS
        },
    )


def test_winner_board_accepts_any_target_week(spark, odd_dir):
    board = forecasts.winner_board(spark, odd_dir, "2021_9").toPandas()
    expected = expected_weekly_predictions(odd_dir, "win", "2021_9")
    assert_column_matches(board, PREDICTION_COLUMNS["win"], expected)
    assert_board_matches(board, {"win": expected})


def test_week_without_games_returns_empty_board(spark, odd_dir):
    assert forecasts.winner_board(spark, odd_dir, "1950_1").isEmpty()


def test_week_beyond_play_data_warns_and_returns_no_rows(spark, odd_dir):
    with pytest.warns(UserWarning, match="up to season 2022"):
        assert forecasts.weekly_forecast(spark, odd_dir, target="2023_1").isEmpty()


def test_factor_contributions_sum_to_predicted_log_odds(spark, odd_dir):
    factors = forecasts.win_pick_factors(spark, odd_dir).toPandas()
    picks = factors.groupby(
        [*GAME_KEY, "base_log_odds", PREDICTION_COLUMNS["win"]], as_index=False
    ).contribution.sum()
    games = expected_weekly_predictions(odd_dir, "win").dropna(subset="expected")
    assert len(factors) == 7 * len(games)
    assert_column_matches(picks, PREDICTION_COLUMNS["win"], games)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-picks.base_log_odds - picks.contribution)),
        picks[PREDICTION_COLUMNS["win"]],
    )

    terms = forecasts.win_model_coefficients(spark, odd_dir).toPandas()
    patterns = {
        "elo": "elo_",
        "quarterback": "_qb_",
        "ratings": "dvoa",
        "play_form": "rush|pass",
        "spread": "spread",
    }
    for factor, pattern in {
        **patterns,
        "calendar_record": "schedule_|wins|losses",
    }.items():
        factor_terms = terms[terms.term.str.contains(f"intercept|{pattern}")]
        contribution = (
            predict_from_coefficients(factor_terms, games)
            - predict_from_coefficients(
                factor_terms, load_training_games(odd_dir, "win")
            ).mean()
        )
        assert_column_matches(
            factors[factors.factor == factor],
            "contribution",
            games.assign(expected=contribution),
        )


def test_results_from_stored_frame_match_results_from_sources(
    spark, odd_dir, tmp_path, monkeypatch
):
    cv_from_sources = evaluation.spread_model_cv(spark, odd_dir).toArrow()
    folder = str(tmp_path)
    monkeypatch.undo()
    report = stored_frame.stored_frame_report(spark, odd_dir, folder).toPandas()
    assert_same_rows(
        spark.read.parquet(f"{folder}/frame/model_frame"),
        run_reference_query(odd_dir, "model_frame"),
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/report/label_summary"),
        run_reference_query(odd_dir, "label_summary"),
    )
    assert_board_matches(
        report,
        {
            model: expected_weekly_predictions(odd_dir, model)
            for model in PREDICTION_COLUMNS
        },
    )
    assert set(report.frame_rows) == {len(table(odd_dir, "model_frame"))}
    np.testing.assert_allclose(
        report.spread_mae, cv_from_sources["mean_mae"][0].as_py(), rtol=1e-6
    )
    assert (
        report[["win_accuracy", "spread_r2", "total_mae", "total_r2"]]
        .notna()
        .all(axis=None)
    )

    assert_board_matches(
        forecasts.winner_board(spark, folder).toPandas(),
        {"win": expected_weekly_predictions(odd_dir, "win")},
    )
    assert_same_rows(
        evaluation.spread_model_cv(spark, folder), cv_from_sources, tolerance=1e-6
    )


def test_spread_board(spark, odd_dir):
    assert_board_matches(
        forecasts.spread_board(spark, odd_dir).toPandas(),
        {m: expected_weekly_predictions(odd_dir, m) for m in ("win", "spread")},
    )


def test_each_league_has_its_own_models_and_baselines(spark, odd_dir):
    expected = {model: [] for model in PREDICTION_COLUMNS}
    for _, team_ids in (
        pd.read_parquet(f"{odd_dir}/teams.parquet").groupby("league_id").team_id
    ):
        features = table(odd_dir, "game_features")
        for model, league_predictions in expected.items():
            games = inputs(odd_dir, model)[
                inputs(odd_dir, model).team_home_id.isin(team_ids)
            ]
            encoding_games = features[features.team_home_id.isin(team_ids)]
            league_predictions.append(
                compute_expected_predictions(
                    games[games.role == "train"],
                    games[games.role == "score"],
                    encoding_games,
                )
            )
    board = forecasts.league_models_forecast(spark, odd_dir).toPandas()
    assert_board_matches(
        board,
        {
            model: pd.concat(league_predictions)
            for model, league_predictions in expected.items()
        },
    )


def test_backfill_trains_only_on_earlier_games(spark, odd_dir):
    expected = {}
    for model in PREDICTION_COLUMNS:
        games = inputs(odd_dir, model)
        trainable_games = games[games.complete & games.label.notna()]
        expected[model] = pd.concat(
            compute_expected_predictions(
                trainable_games[
                    trainable_games.schedule_date < week_games.schedule_date.min()
                ],
                week_games,
                table(odd_dir, "game_features"),
            )
            for _, week_games in games[
                games.season_week.isin(forecasts.BACKFILL_TARGETS)
            ].groupby("season_week")
        )
    assert_board_matches(
        forecasts.forecast_backfill(spark, odd_dir).toPandas(), expected
    )


def test_saved_models_score_every_game(spark, odd_dir, tmp_path):
    scored = forecasts.stored_model_scoring(spark, odd_dir, str(tmp_path)).toPandas()
    rescored = forecasts.score_with_saved_models(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    for model, prediction_col in PREDICTION_COLUMNS.items():
        expected = compute_expected_predictions(
            load_training_games(odd_dir, model),
            inputs(odd_dir, model),
            table(odd_dir, "game_features"),
        )
        assert_column_matches(scored, prediction_col, expected)
        assert_column_matches(
            rescored, prediction_col, scored, prediction_col, tolerance=1e-12
        )


def test_win_coefficients_reproduce_predictions(spark, odd_dir):
    terms = forecasts.win_model_coefficients(spark, odd_dir).toPandas()
    games = load_training_games(odd_dir, "win")
    assert len(terms) == terms.term.nunique() == 1 + 42 + count_team_indicators(odd_dir)
    reconstructed = games.assign(
        probability=1 / (1 + np.exp(-predict_from_coefficients(terms, games)))
    )
    assert_column_matches(
        reconstructed,
        "probability",
        compute_expected_predictions(games, games, table(odd_dir, "game_features")),
    )


def test_line_coefficients_reproduce_predictions(spark, odd_dir):
    coefficients = forecasts.line_model_coefficients(spark, odd_dir).toPandas()
    for model, num_features in {"spread": 42, "total": 44}.items():
        terms = coefficients[coefficients.model == model]
        games = load_training_games(odd_dir, model)
        expected = compute_expected_predictions(
            games, games, table(odd_dir, "game_features")
        )
        assert len(terms) == 1 + num_features + count_team_indicators(odd_dir)
        assert set(terms.train_rows) == {len(games)}
        rmse = np.sqrt(((expected.label - expected.expected) ** 2).mean())
        np.testing.assert_allclose(terms.train_rmse, rmse, rtol=1e-6)
        assert_column_matches(
            games.assign(fitted=predict_from_coefficients(terms, games)),
            "fitted",
            expected,
        )


def test_win_cross_validation_and_calibration(spark, odd_dir):
    games = held_out(odd_dir, "win", table(odd_dir, "stratified_folds"))
    games["right"] = (games.expected > 0.5) == (games.label == 1)
    games["bin"] = (games.expected * 10).astype(int).clip(0, 9)
    fold_metrics = games.groupby("fold", as_index=False).agg(
        test_rows=("right", "size"), accuracy=("right", "mean")
    )
    scores = evaluation.win_model_cv(spark, odd_dir).toPandas()
    for name in ("test_rows", "accuracy", "mean_accuracy"):
        assert_column_matches(
            scores,
            name,
            fold_metrics.assign(mean_accuracy=fold_metrics.accuracy.mean()),
            name,
            ["fold"],
        )

    aggregations = {
        "games": ("label", "size"),
        "mean_probability": ("expected", "mean"),
        "home_win_rate": ("label", "mean"),
    }
    calibration = evaluation.win_calibration(spark, odd_dir).toPandas()
    for name in aggregations:
        assert_column_matches(
            calibration,
            name,
            games.groupby("bin", as_index=False).agg(**aggregations),
            name,
            ["bin"],
        )


def test_line_cross_validation_uses_published_folds(spark, odd_dir):
    fold_assignments = evaluation.shuffled_folds(spark, odd_dir).toPandas()
    report = evaluation.model_quality_report(spark, odd_dir).toPandas()
    for model, job in {
        "spread": evaluation.spread_model_cv,
        "total": evaluation.total_model_cv,
    }.items():
        games = held_out(
            odd_dir, model, fold_assignments[fold_assignments.model == model]
        )
        assert len(games) == len(load_training_games(odd_dir, model))
        abs_error = (games.label - games.expected).abs()
        folds = games.assign(mae=abs_error, squared=abs_error**2).groupby("fold")
        r2 = (1 - folds.squared.mean() / folds.label.var(ddof=0)).replace(
            -np.inf, by_hand.ANY_NUMBER_SENTINEL
        )
        expected = pd.DataFrame(
            {"test_rows": folds.size(), "mae": folds.mae.mean(), "r2": r2}
        ).reset_index()
        expected = expected.assign(
            mean_mae=expected.mae.mean(), mean_r2=expected.r2.mean()
        )
        scores = job(spark, odd_dir).toPandas()
        for name in expected.columns.drop("fold"):
            assert_column_matches(scores, name, expected, name, ["fold"])
        means = (
            expected[["mae", "r2"]]
            .mean()
            .rename_axis("metric")
            .reset_index(name="expected")
        )
        assert_column_matches(
            report[report.model == model], "mean", means, key=["metric"]
        )


def test_quality_report_shows_models_outperform_chance(spark, sample_dir):
    report = (
        evaluation.model_quality_report(spark, sample_dir)
        .toPandas()
        .set_index(["model", "metric"])
    )
    games = held_out(sample_dir, "win", table(sample_dir, "stratified_folds"))
    accuracy = ((games.expected > 0.5) == (games.label == 1)).groupby(games.fold).mean()
    assert len(report) == 5
    np.testing.assert_allclose(
        report.loc["win", "accuracy"], [10, accuracy.mean(), accuracy.std()]
    )
    assert accuracy.mean() > 0.55
    assert min(report["mean"][model, "r2"] for model in ("spread", "total")) > 0.7


def test_walk_forward_backtest(spark, odd_dir):
    backtest = evaluation.walk_forward_backtest(spark, odd_dir).toPandas()
    assert_column_matches(backtest, PREDICTION_COLUMNS["win"], walked_forward(odd_dir))
    assert_column_matches(backtest, "train_rows", walked_forward(odd_dir), "train_rows")


def test_win_probability_scores(spark, odd_dir):
    scores = (
        evaluation.win_probability_scores(spark, odd_dir).toPandas().set_index("season")
    )
    assert set(scores.index) == set(walked_forward(odd_dir).schedule_season)
    for season, games in walked_forward(odd_dir).groupby("schedule_season"):
        elo_probability = 1 / (1 + 10 ** (-games.matchup_h_a_delta_elo_pre / 400))
        brier, elo_brier = (
            ((p - games.label) ** 2).mean() for p in (games.expected, elo_probability)
        )
        expected = [
            len(games),
            brier,
            by_hand.log_loss(games.expected, games.label),
            elo_brier,
        ]
        np.testing.assert_allclose(scores.loc[season], expected, rtol=1e-4)


def test_weekly_track_record(spark, odd_dir):
    track_record = (
        evaluation.weekly_track_record(spark, odd_dir, season=2021)
        .toPandas()
        .set_index("week")
    )
    assert set(track_record.index) == set(
        inputs(odd_dir, "win").query("schedule_season == 2021").schedule_week
    )
    for week, row in track_record.iterrows():
        predictions = {}
        for model in PREDICTION_COLUMNS:
            games = load_training_games(odd_dir, model)
            week_offset = (
                (games.schedule_season - 2021) * 100 + games.schedule_week - week
            )
            encoding_games = table(odd_dir, "game_features")
            predictions[model] = compute_expected_predictions(
                games[week_offset < 0], games[week_offset == 0], encoding_games
            )
        win_predictions = predictions["win"]
        home_won = predictions["win"].label == 1
        accuracies = [
            ((win_predictions.expected > 0.5) == home_won).mean(),
            ((win_predictions.home_team_spread < 0) == home_won).mean(),
        ]
        maes = [
            (predictions[model].expected - predictions[model].label).abs().mean()
            for model in ("spread", "total")
        ]
        expected = [
            2021,
            len(win_predictions),
            *accuracies,
            ((win_predictions.expected - win_predictions.label) ** 2).mean(),
            *maes,
        ]
        np.testing.assert_allclose(row, expected, rtol=1e-4)


def test_betting_edge_backtest_picks_and_settles_bets(spark, odd_dir):
    bets = evaluation.betting_edge_backtest(spark, odd_dir).toPandas()
    for model, (below_line_side, opposite_side) in {
        "spread": ("home", "away"),
        "total": ("under", "over"),
    }.items():
        expected = expected_last_season_predictions(odd_dir, model)
        assert_column_matches(bets[bets.model == model], "predicted_line", expected)
        for bet in bets.merge(expected, on=["model", *GAME_KEY]).itertuples():
            cover_margin = (
                bet.score_home + bet.line - bet.score_away
                if model == "spread"
                else bet.line - bet.total
            )
            winning_side = {1: below_line_side, -1: opposite_side, 0: "push"}.get(
                np.sign(cover_margin)
            )
            assert bet.line == bet.label
            assert bet.pick == (
                below_line_side if bet.predicted_line < bet.line else opposite_side
            )
            assert bet.winning_side == winning_side
            assert bet.outcome == {None: None, "push": "push", bet.pick: "won"}.get(
                winning_side, "lost"
            )


@pytest.mark.parametrize(
    "job", [evaluation.betting_edge_backtest, evaluation.boosted_win_model]
)
def test_first_season_without_training_data_returns_no_rows(spark, odd_dir, job):
    assert load_training_games(odd_dir, "win").schedule_season.min() == 2019
    assert job(spark, odd_dir, season=2019).isEmpty()


def test_feature_set_comparison(spark, odd_dir):
    rows = evaluation.feature_set_comparison(spark, odd_dir).collect()
    assert len({(row.model, row.feature_set) for row in rows}) == len(rows) == 9
    for row in rows:
        games = expected_last_season_predictions(
            odd_dir,
            row.model,
            width={"ratings": 29, "play_form": 41, "full": None}[row.feature_set],
        )
        mae = (games.expected - games.label).abs().mean()
        assert (
            row.train_rows
            == (load_training_games(odd_dir, row.model).schedule_season < 2022).sum()
        )
        assert row.test_rows == len(games)
        loss = (
            by_hand.log_loss(games.expected, games.label) if row.model == "win" else mae
        )
        assert row.loss == pytest.approx(loss, 1e-4)


def test_win_penalty_search(spark, odd_dir):
    rows = evaluation.win_penalty_search(spark, odd_dir).collect()
    assert sorted(row.c for row in rows) == [0.001, 0.01, 0.1, 1, 10]
    for row in rows:
        games = expected_last_season_predictions(
            odd_dir, "win", table(odd_dir, "game_features"), c=row.c
        )
        assert row.log_loss == pytest.approx(
            by_hand.log_loss(games.expected, games.label), 1e-4
        )
        assert row.brier == pytest.approx(
            ((games.expected - games.label) ** 2).mean(), 1e-4
        )


def test_boosted_trees_log_loss_is_close_to_logistic_on_sample_data(spark, sample_dir):
    games = evaluation.boosted_win_model(spark, sample_dir).toPandas()
    assert_column_matches(
        games,
        "logistic_probability",
        expected_last_season_predictions(sample_dir, "win"),
    )
    assert games.boosted_probability.between(0, 1, inclusive="neither").all()
    logistic_loss = by_hand.log_loss(games.logistic_probability, games.home_team_win)
    boosted_loss = by_hand.log_loss(games.boosted_probability, games.home_team_win)
    assert boosted_loss < logistic_loss + 0.02


def test_holdout_labels_do_not_leak_into_boosting_hyperparameters(spark, odd_dir):
    games_df = get_cached_dataset(spark, odd_dir).model_games
    label = F.col("home_team_win")
    flipped_df = games_df.withColumn(
        "home_team_win",
        F.when(F.col("schedule_season") == 2022, 1 - label).otherwise(label),
    )
    scored_dfs = (
        challengers.score_challengers(df, 2022, {"boosted": challengers.boosted_trees})
        for df in (games_df, flipped_df)
    )
    assert_same_rows(*(df.drop("home_team_win") for df in scored_dfs))


def test_boosted_trees_outperform_chance_on_small_edge_case_data(spark, odd_dir):
    games = evaluation.boosted_win_model(spark, odd_dir).toPandas()
    assert_column_matches(
        games, "logistic_probability", expected_last_season_predictions(odd_dir, "win")
    )
    assert games.boosted_probability.between(0, 1, inclusive="neither").all()
    assert ((games.boosted_probability > 0.5) == games.home_team_win).mean() > 0.55


def test_model_families_are_scored_on_same_holdout_games(spark, odd_dir):
    families = (
        evaluation.alternative_model_search(spark, odd_dir)
        .toPandas()
        .set_index("family")
    )
    games = expected_last_season_predictions(odd_dir, "win")
    assert len(families) == 6
    assert set(families.test_rows) == {len(games)}
    assert (families.accuracy > 0.55).all()
    assert families.log_loss["logistic"] == pytest.approx(
        by_hand.log_loss(games.expected, games.label), 1e-4
    )
    np.testing.assert_allclose(
        families.log_loss + families.log_loss_gain, families.log_loss["logistic"]
    )
    assert families.beats_logistic.equals(
        families.log_loss_gain > 2 * families.gain_standard_error
    )


def test_half_points_model(spark, odd_dir):
    half_points = table(odd_dir, "half_points").drop_duplicates(
        ["team", "game_date"], keep=False
    )
    games = load_training_games(odd_dir, "total")
    for side in ("home", "away"):
        games = games.merge(
            half_points,
            left_on=[f"team_{side}_id", "schedule_date"],
            right_on=["team", "game_date"],
        )
    forecast = forecasts.half_points_model(spark, odd_dir).toPandas()
    assert set(forecast.train_rows) == {len(games)}
    for half in ("first_half", "second_half"):
        train = games.assign(
            label=games[f"{half}_points_x"] + games[f"{half}_points_y"]
        )
        expected = compute_expected_predictions(
            train, inputs(odd_dir, "total").query("role == 'score'"), None
        )
        assert_column_matches(forecast, f"predicted_{half}", expected)


def test_season_wins_model(spark, odd_dir):
    standings = table(odd_dir, "season_standings").dropna(subset="league_id")
    games_played = standings.wins + standings.losses + standings.ties
    standings = standings.assign(
        scored=standings.points_for / games_played,
        allowed=standings.points_against / games_played,
    )
    train = standings.merge(
        standings[["team_id"]].assign(
            season=standings.season - 1, label=17 * standings.wins / games_played
        )
    )
    latest_standings = standings[standings.season == standings.season.max()]
    feature_cols = ["win_share", "scored", "allowed"]
    expected_wins = by_hand.predict_ols(
        train[feature_cols].to_numpy(),
        train.label.to_numpy(),
        latest_standings[feature_cols].to_numpy(),
    )
    forecast = forecasts.season_wins_model(spark, odd_dir).toPandas()
    assert_column_matches(
        forecast,
        "predicted_wins",
        latest_standings.assign(expected=expected_wins),
        key=["team_id"],
        tolerance=1e-6,
    )
    assert set(zip(forecast.forecast_season, forecast.train_rows)) == {
        (standings.season.max() + 1, len(train))
    }
