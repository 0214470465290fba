"""Jobs that derive team form and other features from the play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.dataset import Dataset
from hashmark.functions.calendar import LAST_SEASON
from hashmark.models import in_game
from hashmark.outputs import Outputs
from hashmark.plans import expected_points, play_form, plays
from hashmark.runtime import materialize


def team_week_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's EPA per week, for rushing and passing, on offense and on defense."""
    return Dataset(spark, data_dir).weekly_epa


def epa_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each EPA series' upcoming week, the teams that need a form value for it, and when each last played."""
    return play_form.build_forecast_rows(
        materialize(Dataset(spark, data_dir).weekly_epa.drop("plays", "epa"))
    )


def epa_dynamic_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form as an EWMA of its prior weekly EPA, with a span that increases after week 10."""
    return Dataset(spark, data_dir).epa_form


def epa_fixed_span_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA of each team's weekly EPA, including the current week, with a fixed span of 10."""
    return play_form.compute_fixed_span_ewma(
        materialize(Dataset(spark, data_dir).weekly_epa)
    )


def play_form_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each team's four pre-game EPA form features per week, including the upcoming week."""
    return Outputs(spark, output_dir).write(
        "play_form", Dataset(spark, data_dir).play_form
    )


def play_level_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offense's form before every rush and pass, over all its prior plays."""
    return plays.compute_pre_play_form(Dataset(spark, data_dir).plays)


def play_expected_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write expected points by down, distance and field position, and derive each play's EPA from them."""
    labeled_df = materialize(
        expected_points.label_next_scores(Dataset(spark, data_dir).plays)
    )
    expected_points_df = Outputs(spark, output_dir).write(
        "expected_points", expected_points.compute_expected_points(labeled_df)
    )
    return expected_points.compute_epa(labeled_df, expected_points_df)


def in_game_win_probability(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the home team's win probability before every play, training on the seasons before ``season``."""
    data = Dataset(spark, data_dir)
    return in_game.predict_win_probabilities(
        materialize(in_game.game_states(data.plays, data.covers)), season
    )


def red_zone_turnover_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each offense's weekly red-zone trips and turnovers, with its rates going into the week."""
    return plays.compute_red_zone_and_turnover_stats(Dataset(spark, data_dir).plays)


def half_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's points in the first and second half of each game."""
    return plays.aggregate_points_by_half(Dataset(spark, data_dir).plays)
