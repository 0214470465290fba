"""Model evaluation and hyperparameter search jobs. All of them exclude the target week."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import Dataset, open_dataset
from hashmark.functions.calendar import LAST_SEASON
from hashmark.models import challengers, evaluation
from hashmark.models.specs import (
    DEFAULT_TARGET,
    LINE_MODELS,
    SPREAD,
    TOTAL,
    WIN,
    ModelSpec,
    is_target,
    training_games,
)
from hashmark.plans.games import GAME_KEY
from hashmark.plans.play_form import compare_spans
from hashmark.plans.scores import compare_smoothing_params
from hashmark.runtime import materialize, run_concurrently


def stratified_folds(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Assign the win model's training games to ten unshuffled folds, stratified by home win."""
    games = open_dataset(spark, data_dir).model_games
    return evaluation.assign_folds(games, WIN, target).select(
        *GAME_KEY, WIN.label, "fold"
    )


def shuffled_folds(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Assign each line model's training games to ten random but reproducible folds."""
    games = open_dataset(spark, data_dir).model_games

    def assign_model_folds(spec: ModelSpec) -> DataFrame:
        return evaluation.assign_folds(games, spec, target).select(
            F.lit(spec.name).alias("model"), *GAME_KEY, "fold"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(assign_model_folds, spec) for spec in LINE_MODELS]
        ),
    )


def win_model_cv(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate the win model's accuracy over ten folds."""
    return evaluation.cv_accuracy(
        evaluation.cross_validate(
            open_dataset(spark, data_dir).model_games, WIN, target
        )
    )


def spread_model_cv(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate the spread model's mean absolute error and R squared over ten folds."""
    return evaluation.cv_errors(
        evaluation.cross_validate(
            open_dataset(spark, data_dir).model_games, SPREAD, target
        )
    )


def total_model_cv(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Cross-validate the over/under model's mean absolute error and R squared over ten folds."""
    return evaluation.cv_errors(
        evaluation.cross_validate(
            open_dataset(spark, data_dir).model_games, TOTAL, target
        )
    )


def model_quality_report(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Summarize the cross-validation metrics of all three models, including their variation across folds."""
    return evaluation.quality_report(open_dataset(spark, data_dir).model_games, target)


def win_calibration(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Compare cross-validated win probabilities with observed win rates, in ten bins."""
    return evaluation.calibration(
        evaluation.cross_validate(
            open_dataset(spark, data_dir).model_games, WIN, target
        )
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Predict each season's games with a win model trained only on earlier seasons."""
    predictions = evaluation.walk_forward(
        training_games(open_dataset(spark, data_dir).model_games, WIN, target)
    )
    return predictions.select(
        *GAME_KEY, "train_rows", WIN.label, F.col("prediction").alias(WIN.output)
    )


def win_probability_scores(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Evaluate each season's walk-forward win probabilities against an Elo-only baseline."""
    predictions = evaluation.walk_forward(
        training_games(open_dataset(spark, data_dir).model_games, WIN, target)
    )
    return evaluation.probability_scores(predictions)


def weekly_track_record(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Backtest a season's weekly forecasts without lookahead, evaluating each week against results and lines."""
    return evaluation.track_record(
        _load_training_games(spark, data_dir, target), season
    )


def betting_edge_backtest(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Backtest a season of bets chosen from the difference between predicted and posted lines."""
    return evaluation.settle_edges(
        _load_training_games(spark, data_dir, target), season
    )


def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Evaluate each model on one season as features are added: first play form, then lines and score form."""
    return evaluation.compare_feature_sets(
        _load_training_games(spark, data_dir, target), season
    )


def win_penalty_search(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
    strengths: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Compare regularization strengths for the win model on one season."""
    return evaluation.compare_penalties(
        _load_training_games(spark, data_dir, target), season, strengths
    )


def boosted_win_model(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Predict one season's home wins with both gradient-boosted trees and logistic regression."""
    return challengers.score_challengers(
        _load_training_games(spark, data_dir, target),
        season,
        {"boosted": challengers.boosted_trees},
    )


def alternative_model_search(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Evaluate five other classifier families on one season and report whether any outperforms logistic regression."""
    predictions = challengers.score_challengers(
        _load_training_games(spark, data_dir, target),
        season,
        challengers.MODEL_FAMILIES,
    )
    return challengers.rank_model_families(
        predictions, list(challengers.MODEL_FAMILIES)
    )


def score_smoothing_search(
    spark: SparkSession,
    data_dir: str,
    window_rows: Sequence[int] = (3, 5, 8),
    alphas: Sequence[float] = (0.1, 0.2, 0.4, 0.6),
) -> DataFrame:
    """Compare score forecast error across window sizes and smoothing factors."""
    return compare_smoothing_params(
        Dataset(spark, data_dir).weekly_scores, window_rows, alphas
    )


def epa_span_search(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (4, 10, 20, 40)
) -> DataFrame:
    """Compare dynamic and fixed smoothing spans by how well EPA form predicts a team's next weekly EPA."""
    return compare_spans(materialize(Dataset(spark, data_dir).weekly_epa), spans)


def _load_training_games(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    return open_dataset(spark, data_dir).model_games.filter(~is_target(target))
