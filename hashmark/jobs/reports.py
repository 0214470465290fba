"""Jobs that report on teams, betting lines and features, and compute team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.dataset import Dataset
from hashmark.models.specs import MODELS
from hashmark.operators.drift import population_drift
from hashmark.operators.summaries import correlate, describe_columns
from hashmark.outputs import Outputs
from hashmark.plans import reports, strength
from hashmark.plans.efficiency import efficiency_ratings
from hashmark.plans.elo import replay_elo
from hashmark.plans.features import LABELS, MATCHUPS, filter_games_with_form
from hashmark.plans.plays import compute_epa_quantiles
from hashmark.runtime import materialize
from hashmark.sources.schemas import TEAMS


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's regular-season record, points and league rank."""
    data = Dataset(spark, data_dir)
    return reports.add_league_rank(
        reports.compute_standings(data.game_log, data.source(TEAMS))
    )


def team_cover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record against the spread and the over/under line."""
    return reports.compute_cover_rates(Dataset(spark, data_dir).covers)


def baseline_accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season accuracy of the home-advantage, Elo and bookmaker baselines, to benchmark the models."""
    return reports.compute_baseline_accuracy(Dataset(spark, data_dir).covers)


def win_rate_by_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home team's observed win and cover rates for each spread."""
    return reports.aggregate_outcomes_by_spread(Dataset(spark, data_dir).covers)


def weekly_form_leaders(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top teams by play form in each league and week."""
    data = Dataset(spark, data_dir)
    return reports.get_top_teams_by_form(data.play_form, data.source(TEAMS), places)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the three model labels, with exact quartiles."""
    return describe_columns(Dataset(spark, data_dir).features, LABELS, "label")


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each home-minus-away feature with each model label."""
    games_df = filter_games_with_form(Dataset(spark, data_dir).features_with_form)
    return correlate(games_df, [matchup.delta for matchup in MATCHUPS], LABELS)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model feature's distribution in each season with all prior seasons, and flag drift."""
    feature_columns = sorted(
        {name for spec in MODELS for name in spec.features} - {"schedule_season"}
    )
    features_df = filter_games_with_form(
        Dataset(spark, data_dir).features_with_form
    ).select("schedule_season", *feature_columns)
    return population_drift(
        materialize(features_df), feature_columns, "schedule_season"
    ).withColumnRenamed("period", "season")


def line_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of lines, totals and margins per season."""
    return reports.compute_line_quartiles(Dataset(spark, data_dir).covers)


def epa_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each offense's EPA per play, which show how explosive or error-prone it is."""
    return compute_epa_quantiles(Dataset(spark, data_dir).plays)


def opponent_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted rushing and passing EPA, on offense and defense."""
    return strength.compute_adjusted_epa(Dataset(spark, data_dir).plays)


def margin_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's per-season power rating, in points, from its margins and strength of schedule."""
    return strength.compute_power_ratings(Dataset(spark, data_dir).results)


def elo_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-game Elo ratings from results only, as a substitute for the external ratings source."""
    return replay_elo(Dataset(spark, data_dir).results)


def weekly_efficiency_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each team's offense and defense ratings going into every week, based on opponent-adjusted play success."""
    ratings = efficiency_ratings(Dataset(spark, data_dir).plays)
    return Outputs(spark, output_dir).write(
        "efficiency_ratings", ratings, partition="season"
    )
