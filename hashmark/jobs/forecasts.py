"""Jobs that fit the models and forecast a target week, named like ``2022_Conference`` or ``2022_7``."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.dataset import CsvDataset, Dataset, open_dataset
from hashmark.functions.calendar import LAST_SEASON, last_regular_week
from hashmark.models import outlooks
from hashmark.models.fitting import fit_models, fit_models_by
from hashmark.models.indicators import (
    distinct_indicators,
    one_hot_drop_first,
    with_indicator_positions,
)
from hashmark.models.scoring import (
    FORECAST_BOARD_COLUMNS,
    SPREAD_BOARD_COLUMNS,
    WINNER_BOARD_COLUMNS,
    coefficient_table,
    explain_picks,
    forecast_games,
    load_models,
    predict,
)
from hashmark.models.specs import (
    DEFAULT_TARGET,
    LINE_MODELS,
    MODELS,
    SPREAD,
    WIN,
    WIN_FACTORS,
    Fit,
    assemble_features,
    is_target,
    split_before_periods,
    split_by_period,
)
from hashmark.outputs import FEATURE_EXPORT, PLAY_ARCHIVE, Outputs
from hashmark.plans.features import filter_games_with_form
from hashmark.plans.games import GAME_KEY, attach_home_league
from hashmark.plans.plays import aggregate_points_by_half
from hashmark.plans.reports import compute_standings
from hashmark.plans.season_outlook import simulate_season
from hashmark.runtime import materialize
from hashmark.sources.csv_files import ARCHIVE_PATTERN
from hashmark.sources.schemas import TEAMS, to_ddl
from hashmark.sources.stored import StoredTable

BACKFILL_TARGETS = ("2022_18", "2022_Division", "2022_Conference")

# Backfill batch size. The weeks in a batch are fitted in shared passes over the games, then written together.
WEEKS_PER_STEP = 4


def weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Run the weekly pipeline from raw sources and write the winner, spread and over/under forecast board.

    Rerunning a week overwrites only that week's partition.
    """
    dataset = Dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    # Read the features back from the export so that every forecast board is traceable to that file.
    exported_features = materialize(
        dataset.with_play_form(lambda: outputs.export_features(dataset))
    )
    board = _fit_and_forecast(
        filter_games_with_form(one_hot_drop_first(exported_features)),
        split_by_period(target),
    )
    stored_board = _overwrite_week(
        _board_table(outputs, "forecast_boards"), board, target
    )
    if (
        stored_board.isEmpty()
        and not exported_features.filter(is_target(target)).isEmpty()
    ):
        last_season = dataset.seasons[-1]
        warnings.warn(
            f"no game of {target} has a play form; plays are read up to season {last_season}",
            stacklevel=2,
        )
    return stored_board


def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    feature_file: str = FEATURE_EXPORT,
    play_files: str = f"{PLAY_ARCHIVE}/{ARCHIVE_PATTERN}",
) -> DataFrame:
    """Forecast the target week from a CSV of game features and per-season CSV files of plays.

    Both paths are relative to the input directory. ``{season}`` in ``play_files`` is a placeholder for the year.
    """
    games = CsvDataset(spark, data_dir, feature_file, play_files).model_games
    return _fit_and_forecast(games, split_by_period(target)).select(
        *FORECAST_BOARD_COLUMNS
    )


def winner_board(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Predict the winner and win probability for each game in the target week."""
    return _fit_and_forecast(
        open_dataset(spark, data_dir).model_games, split_by_period(target, [WIN])
    ).select(*WINNER_BOARD_COLUMNS)


def spread_board(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return the predicted winner, predicted home spread and bookmaker's spread for the target week."""
    games = open_dataset(spark, data_dir).model_games
    return _fit_and_forecast(games, split_by_period(target, [WIN, SPREAD])).select(
        *SPREAD_BOARD_COLUMNS
    )


def win_pick_factors(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Break down each target-week pick into contributions from seven feature groups, relative to an average game."""
    games, (fit,) = open_dataset(spark, data_dir).model_games, split_by_period(
        target, [WIN]
    )
    return explain_picks(games, fit_models(games, [fit]), fit, WIN_FACTORS)


def league_models_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Forecast the target week with three models per league and write all leagues' boards to one table."""
    dataset = Dataset(spark, data_dir)
    fits = split_by_period(target)
    games_with_league = materialize(
        attach_home_league(dataset.features_with_form, dataset.source(TEAMS))
    )
    games = filter_games_with_form(
        one_hot_drop_first(games_with_league, within="league_id")
    )
    boards = forecast_games(
        games, fit_models_by(games, "league_id", fits), fits, by=["league_id"]
    )
    return _overwrite_week(
        _board_table(Outputs(spark, output_dir), "league_boards", league_id="bigint"),
        boards,
        target,
    )


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = BACKFILL_TARGETS,
) -> DataFrame:
    """Backfill the forecast archive for several weeks, training each week's models only on earlier games.

    Each week overwrites its own partition. Rerunning an interrupted backfill for the same weeks skips completed ones.
    """
    dataset = open_dataset(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    weeks = sorted(set(targets))
    archive = _board_table(outputs, "forecast_archive")
    run = outputs.run(f"backfill_{sha256(repr(weeks).encode()).hexdigest()}")
    for batch in batched(
        [week for week in weeks if not run.receipt(week).exists()], WEEKS_PER_STEP
    ):
        archive.replace_partitions(
            _fit_and_forecast(
                dataset.model_games, split_before_periods(dataset.model_games, batch)
            ),
            batch,
        )
        for week in batch:
            run.receipt(week).write_note()
    run.finish()
    return archive.read()


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit and save the target week's three models, then reload them and write predictions for every game."""
    games = open_dataset(spark, data_dir).model_games
    outputs = Outputs(spark, output_dir)
    outputs.write("models", fit_models(games, split_by_period(target)).rows())
    return _score_with_saved_models(games, outputs)


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write predictions for every game using previously saved models, without refitting."""
    games = filter_games_with_form(open_dataset(spark, data_dir).features_with_form)
    return _score_with_saved_models(games, Outputs(spark, output_dir))


def win_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit the win model and write its coefficients, one row per term."""
    dataset = open_dataset(spark, data_dir)
    fits = split_by_period(target, [WIN])
    coefficients = coefficient_table(
        fit_models(dataset.model_games, fits),
        fits,
        distinct_indicators(dataset.encoded_games),
    )
    return Outputs(spark, output_dir).write(
        "win_model_coefficients", coefficients.select("term", "coefficient")
    )


def line_model_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit the spread and over/under models and write their per-term coefficients and training RMSE."""
    dataset = open_dataset(spark, data_dir)
    fits = [
        replace(fit, test=fit.train) for fit in split_by_period(target, LINE_MODELS)
    ]
    models = fit_models(dataset.model_games, fits)
    rmse = F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))
    train_errors = (
        predict(dataset.model_games, models, fits)
        .groupBy("fit")
        .agg(rmse.alias("train_rmse"))
    )
    coefficients = coefficient_table(
        models, fits, distinct_indicators(dataset.encoded_games)
    ).join(train_errors, "fit")
    return Outputs(spark, output_dir).write(
        "line_model_coefficients", coefficients.withColumnRenamed("fit", "model")
    )


def team_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and position of each game's active home and away one-hot indicators."""
    games = with_indicator_positions(
        one_hot_drop_first(
            materialize(Dataset(spark, data_dir).features.select(*GAME_KEY))
        )
    )
    return games.select(
        *GAME_KEY, "home_indicator", "home_position", "away_indicator", "away_position"
    )


def model_inputs(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return each model's input features per game, and whether the game is used for training or prediction."""
    return assemble_features(
        filter_games_with_form(open_dataset(spark, data_dir).features_with_form), target
    )


def half_points_model(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Predict the points in each half of the target week's games."""
    dataset = Dataset(spark, data_dir)
    return outlooks.forecast_halves(
        filter_games_with_form(dataset.features_with_form),
        aggregate_points_by_half(dataset.plays),
        target,
    )


def season_outlook(
    spark: SparkSession,
    data_dir: str,
    season: int = LAST_SEASON,
    first_open_week: int = 9,
) -> DataFrame:
    """Simulate a regular season from a given week to estimate each team's wins and probability of finishing first."""
    dataset = Dataset(spark, data_dir)
    game_season = F.col("schedule_season")
    regular_games = dataset.results.filter(
        (game_season == season)
        & (F.col("schedule_week") <= last_regular_week(game_season))
    )
    return simulate_season(regular_games, dataset.source(TEAMS), first_open_week)


def season_wins_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's regular-season wins for next season."""
    dataset = Dataset(spark, data_dir)
    return outlooks.forecast_season_wins(
        compute_standings(dataset.game_log, dataset.source(TEAMS))
    )


def _fit_and_forecast(games: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    return forecast_games(games, fit_models(games, fits), fits)


def _board_table(outputs: Outputs, name: str, **extra_columns: str) -> StoredTable:
    schema = StructType.fromDDL(
        to_ddl({"season_week": "string", **extra_columns, **FORECAST_BOARD_COLUMNS})
    )
    return outputs.table(name, schema, partition="season_week")


def _overwrite_week(table: StoredTable, board: DataFrame, week: str) -> DataFrame:
    """Overwrite one week's partition of a forecast board table and read it back."""
    table.replace_partitions(board, [week])
    return table.read().filter(F.col("season_week") == week).drop("season_week")


def _score_with_saved_models(games: DataFrame, outputs: Outputs) -> DataFrame:
    fits = [Fit(spec, train=F.lit(False), test=F.lit(True)) for spec in MODELS]
    predictions = forecast_games(
        games, load_models(outputs.spark, outputs.path("models"), fits), fits
    )
    return outputs.write(
        "scored_games",
        predictions.select(*GAME_KEY, "season_week", *(spec.output for spec in MODELS)),
    )
