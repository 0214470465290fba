"""Data quality audits for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.functions.calendar import in_seasons
from hashmark.functions.values import all_of
from hashmark.models.specs import MODELS
from hashmark.plans import audits
from hashmark.plans.features import attach_play_form
from hashmark.plans.plays import profile_play_feed
from hashmark.sources.schemas import (
    ELO_GAMES,
    GAME_ODDS,
    LINE_UPDATES,
    PLAYS,
    TEAM_RATINGS,
)


def source_value_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid team names, week labels, win-loss records and favourites in the source tables."""
    dataset = Dataset(spark, data_dir)
    odds, updates, ratings = map(
        dataset.source, (GAME_ODDS, LINE_UPDATES, TEAM_RATINGS)
    )
    return audits.count_invalid_values(
        dataset.schedule, odds, updates, ratings, dataset.names
    )


def elo_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scheduled games that have no matching Elo rating, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    return audits.diagnose_missing_elo(dataset.results, dataset.source(ELO_GAMES))


def game_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduled game reaches the model frame and, if not, which filter drops it."""
    dataset = Dataset(spark, data_dir)
    candidates = attach_play_form(dataset.candidate_features, dataset.play_form)
    return audits.assign_drop_reasons(
        candidates, complete=all_of(spec.is_complete() for spec in MODELS)
    )


def record_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each weekly win-loss record was captured before that week's game, as the models assume."""
    dataset = Dataset(spark, data_dir)
    return audits.classify_record_timing(
        dataset.ratings.filter(F.col("season") >= dataset.seasons.start),
        dataset.game_log,
    )


def play_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the played team-weeks for which the play feed is missing any of the four EPA series."""
    dataset = Dataset(spark, data_dir)
    return audits.find_epa_coverage_gaps(
        dataset.weekly_scores.filter(in_seasons(F.col("season"), dataset.seasons)),
        dataset.weekly_epa,
    )


def play_feed_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play feed by season in one scan: row counts, missing values and approximate distinct counts."""
    return profile_play_feed(Dataset(spark, data_dir).source(PLAYS))
