"""Datasets that build derived tables from the source tables in an input directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.calendar import in_seasons
from hashmark.models.indicators import one_hot_drop_first
from hashmark.plans import features, games, lines, play_form, ratings, scores
from hashmark.runtime import (
    materialize,
    run_concurrently,
    get_configured_seasons,
    estimate_num_tasks,
)
from hashmark.sources import schemas
from hashmark.sources.csv_files import read_feature_csv, read_season_files
from hashmark.sources.files import Location
from hashmark.sources.tables import read_table

STORED_FEATURES = "frame/game_features"
STORED_FORM = "frame/play_form"
STORED_FRAME = "frame/model_frame"

_TEAM_WEEKS_PER_TASK = 2_000_000


class Dataset:
    """The source tables in an input directory and the derived tables shared across jobs.

    Each DataFrame is built lazily on first access, so a job reads only the sources it needs. Games are
    included from the first configured season onward; plays are limited to the configured season range.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.seasons = get_configured_seasons(spark)

    def source(self, table: schemas.SourceTable) -> DataFrame:
        """Read a raw source table and validate its schema."""
        return read_table(self.spark, self.data_dir, table)

    @cached_property
    def names(self) -> DataFrame:
        """Lookup table from team name to team id."""
        return self.source(schemas.TEAM_NAMES)

    @cached_property
    def schedule(self) -> DataFrame:
        """The raw game schedule."""
        return self.source(schemas.GAME_SCHEDULE)

    @cached_property
    def games(self) -> DataFrame:
        """The normalized schedule, with one row per game."""
        return games.normalize_schedule(self.schedule, self.names, self.seasons.start)

    @cached_property
    def results(self) -> DataFrame:
        """Games joined with their scores, outcomes and pre-game strength ratings."""
        return games.attach_results(self.games, self.source(schemas.ELO_GAMES))

    @cached_property
    def game_log(self) -> DataFrame:
        """Game results with one row per team and game."""
        return games.game_log(self.results)

    @cached_property
    def weekly_scores(self) -> DataFrame:
        """Points per team and week."""
        return scores.weekly_scores(self.game_log)

    @cached_property
    def score_forecasts(self) -> DataFrame:
        """Forecast points per team and week."""
        return scores.forecast_scores(self.weekly_scores)

    @cached_property
    def ratings(self) -> DataFrame:
        """Win-loss record and efficiency ratings per team and week."""
        return ratings.clean_ratings(self.source(schemas.TEAM_RATINGS))

    @cached_property
    def listed_lines(self) -> DataFrame:
        """Betting lines per game, before updates are applied."""
        return lines.listed_lines(
            self.source(schemas.GAME_ODDS), self.names, self.seasons.start
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Betting lines per game, with missing values filled from line updates."""
        return lines.fill_missing_lines(
            self.listed_lines, self.source(schemas.LINE_UPDATES)
        )

    @cached_property
    def covers(self) -> DataFrame:
        """Game results joined with their betting lines and cover outcomes."""
        return lines.attach_lines(self.results, self.lines)

    @cached_property
    def candidate_features(self) -> DataFrame:
        """Features for every scheduled game, including incomplete rows."""
        # Both the games and the score forecasts use the results, so materialize them while the other plans are built.
        builders = [
            lambda: materialize(self.results),
            lambda: self.lines,
            lambda: self.ratings,
        ]
        results, game_lines, team_ratings = run_concurrently(self.spark, builders)
        forecasts = scores.forecast_scores(
            scores.weekly_scores(games.game_log(results))
        )
        return features.candidate_features(
            lines.attach_lines(results, game_lines), forecasts, team_ratings
        )

    @cached_property
    def features(self) -> DataFrame:
        """The game feature table."""
        return features.drop_incomplete_games(self.candidate_features)

    @cached_property
    def plays(self) -> DataFrame:
        """Plays in the configured seasons, including duplicates."""
        return self.source(schemas.PLAYS).filter(
            in_seasons(F.col("season"), self.seasons)
        )

    @cached_property
    def weekly_epa(self) -> DataFrame:
        """Mean EPA per series, team and week."""
        return play_form.weekly_epa(self.plays)

    @cached_property
    def epa_form(self) -> DataFrame:
        """EPA form per series, team and week, including the upcoming week."""
        # The weekly means are used three times; materialize them so the plays are scanned only once.
        weekly_means = materialize(self.weekly_epa)
        with_forecast_rows = play_form.append_forecast_rows(
            weekly_means, play_form.build_forecast_rows(weekly_means)
        )
        # Repartition by team so the per-series windows and the later pivot of the four series share one shuffle.
        num_partitions = estimate_num_tasks(
            self.spark, weekly_means.count(), _TEAM_WEEKS_PER_TASK
        )
        return play_form.add_dynamic_form(
            with_forecast_rows.repartition(num_partitions, "team")
        )

    @cached_property
    def play_form(self) -> DataFrame:
        """The four EPA form series pivoted to columns, per team id and week."""
        return play_form.pivot_form(self.epa_form)

    @cached_property
    def features_with_form(self) -> DataFrame:
        """The game feature table joined with home and away play form."""
        return self.with_play_form(lambda: self.features)

    def with_play_form(self, build_features: Callable[[], DataFrame]) -> DataFrame:
        """Build game features and play form concurrently, since they share no source, and join them."""
        # Materialize the play form: it has few columns and is joined twice, for the home and away teams.
        builders = [build_features, lambda: materialize(self.play_form)]
        return features.attach_play_form(*run_concurrently(self.spark, builders))

    @cached_property
    def encoded_games(self) -> DataFrame:
        """``features_with_form``, materialized for reuse, with teams one-hot encoded."""
        return one_hot_drop_first(materialize(self.features_with_form))

    @cached_property
    def model_games(self) -> DataFrame:
        """The model frame with teams one-hot encoded, used to train and score every model."""
        return features.filter_games_with_form(self.encoded_games)


class CsvDataset(Dataset):
    """A dataset that reads precomputed game features and plays from CSV; the models need no other input."""

    def __init__(
        self, spark: SparkSession, data_dir: str, feature_file: str, play_files: str
    ) -> None:
        super().__init__(spark, data_dir)
        self.feature_path = f"{data_dir}/{feature_file}"
        self.play_pattern = f"{data_dir}/{play_files}"

    @cached_property
    def features(self) -> DataFrame:
        """The game feature table, read from its CSV export."""
        return read_feature_csv(self.spark, self.feature_path, features.FEATURE_COLUMNS)

    @cached_property
    def plays(self) -> DataFrame:
        """Plays from the per-season CSV files. Flags are read as doubles because some tools write them as ``1.0``."""
        column_types = {
            **schemas.PLAYS.columns,
            **dict.fromkeys(play_form.PLAY_TYPE_FLAGS.values(), "double"),
        }
        return read_season_files(
            self.spark, self.play_pattern, self.seasons, column_types
        )


class StoredDataset(Dataset):
    """A dataset that reads the tables written by ``store_model_frame``, so the models need no source tables."""

    @cached_property
    def features(self) -> DataFrame:
        """The stored game feature table."""
        return self.spark.read.parquet(f"{self.data_dir}/{STORED_FEATURES}")

    @cached_property
    def play_form(self) -> DataFrame:
        """The stored play form."""
        return self.spark.read.parquet(f"{self.data_dir}/{STORED_FORM}")

    @cached_property
    def model_games(self) -> DataFrame:
        """The stored model frame with teams one-hot encoded."""
        return one_hot_drop_first(
            self.spark.read.parquet(f"{self.data_dir}/{STORED_FRAME}"),
            among=self.features,
        )


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Return a ``StoredDataset`` if the directory has a stored model frame and no schedule, else a ``Dataset``."""
    root = Location(spark, data_dir)
    use_stored = (root / STORED_FRAME).exists() and not (
        root / f"{schemas.GAME_SCHEDULE.name}.parquet"
    ).exists()
    return StoredDataset(spark, data_dir) if use_stored else Dataset(spark, data_dir)
