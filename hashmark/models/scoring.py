"""Load fitted models and use them to build predictions, forecast boards and coefficient tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.arrays import dot, make_struct
from hashmark.functions.values import alias_columns
from hashmark.models.fitting import FittedModels
from hashmark.models.indicators import indicator_name
from hashmark.models.specs import WIN, Fit, ModelSpec, distinct_specs
from hashmark.operators.sides import SIDES, join_both_sides
from hashmark.plans.features import FEATURE_COLUMNS
from hashmark.plans.games import GAME_KEY
from hashmark.plans.lines import LINE_COLUMN_BY_TYPE

_GAME_KEY_COLUMNS = {name: FEATURE_COLUMNS[name] for name in GAME_KEY}
_PICK_COLUMNS = {
    **_GAME_KEY_COLUMNS,
    "predicted_winner": "string",
    "win_probability": "double",
}
WINNER_BOARD_COLUMNS = {**_PICK_COLUMNS, "home_team_win_probability": "double"}
SPREAD_BOARD_COLUMNS = {
    **_PICK_COLUMNS,
    "home_team_spread": "double",
    "predicted_home_spread": "double",
}
FORECAST_BOARD_COLUMNS = {
    **SPREAD_BOARD_COLUMNS,
    "over_under_line": "double",
    "predicted_over_under_line": "double",
}


def predict(
    games: DataFrame, models: FittedModels, fits: Sequence[Fit], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fit and test game, with ``fit``, ``model``, ``train_rows``, ``label`` and ``prediction``.

    Coefficients are joined to the games, with the ``by`` columns as extra join keys, so any number of models can
    be applied at once, including to a streaming DataFrame. The prediction is null if a feature is missing or the
    model could not be fitted. Teams not seen in training have an effect of zero.
    """
    score = F.col("_dense_score") + F.col("_team_score")
    prediction = (
        F.when(F.col("_logistic"), _sigmoid(score)).otherwise(score).alias("prediction")
    )
    scored_df = _with_coefficients(games, models, fits, by)
    return scored_df.select(
        *games.columns, "fit", "model", "train_rows", "label", prediction
    )


def explain_picks(
    games: DataFrame,
    models: FittedModels,
    fit: Fit,
    factors: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per predicted game and ``factor``, with its log-odds contribution relative to the training mean.

    ``factors`` partitions the features into groups. The team indicators form an additional group, ``teams``.
    """
    values = F.col("_values")
    weights = F.col("weights")
    feature_indices = {
        factor: map(fit.spec.features.index, features)
        for factor, features in factors.items()
    }
    factor_scores = {
        factor: sum(values[i] * weights[i] for i in indices)
        for factor, indices in feature_indices.items()
    }
    factor_scores["teams"] = F.col("_team_score")

    def score_factors(condition: Column) -> DataFrame:
        scored_df = _with_coefficients(
            games, models.usable(), [replace(fit, test=condition)]
        )
        return scored_df.select(*GAME_KEY, "intercept", *alias_columns(factor_scores))

    means = (
        score_factors(fit.train & fit.spec.is_trainable())
        .agg(*(F.avg(factor).alias(factor) for factor in factor_scores))
        .first()
    )
    contributions = [
        make_struct(factor=factor, contribution=F.col(factor) - (means[factor] or 0.0))
        for factor in factor_scores
    ]
    return score_factors(fit.test & fit.spec.is_complete()).select(
        *GAME_KEY,
        F.inline(F.array(*contributions)),
        (F.col("intercept") + sum(filter(None, means))).alias("base_log_odds"),
        _sigmoid(sum(map(F.col, factor_scores), F.col("intercept"))).alias(
            fit.spec.output
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_coefficients(
    games: DataFrame, models: FittedModels, fits: Sequence[Fit], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per fit and test game, with the feature ``_values``, the fit's terms, and dense and team scores."""
    specs = distinct_specs(fits)
    spec_structs = [
        make_struct(
            model=spec.name,
            label=F.col(spec.label).cast("double"),
            _logistic=spec.logistic,
            _values=spec.feature_array(),
            _fits=F.array(
                *(F.when(fit.test, fit.name) for fit in fits if fit.spec == spec)
            ),
        )
        for spec in specs
    ]
    model_key = [*by, "fit"]
    scored_df = (
        games.select("*", F.inline(F.array(*spec_structs)))
        .withColumn("fit", F.explode("_fits"))
        .join(
            models.terms.select(*model_key, "train_rows", "intercept", "weights"),
            model_key,
        )
        # Compute the dot product before joining the effects, so the features and weights need not be shuffled.
        .withColumn(
            "_dense_score", F.col("intercept") + dot(F.col("_values"), F.col("weights"))
        )
    )
    if not any(spec.team_indicators for spec in specs):
        return scored_df.withColumn("_team_score", F.lit(0.0))
    scored_df = scored_df.withColumns(
        {f"_{side}": indicator_name(side) for side in SIDES}
    )
    effect_join_keys = {**dict(zip(model_key, model_key)), "indicator": "_{side}"}
    scored_df = join_both_sides(
        scored_df, models.effects, effect_join_keys, {"effect": "_{side}_effect"}
    )
    return scored_df.withColumn(
        "_team_score", sum(F.coalesce(f"_{side}_effect", F.lit(0.0)) for side in SIDES)
    )


def pivot_predictions(
    predictions: DataFrame, keys: Sequence[str], specs: Sequence[ModelSpec]
) -> DataFrame:
    """Pivot to one row per key, with each model's prediction in that model's output column."""
    output_columns = [
        F.max(F.when(F.col("model") == spec.name, F.col("prediction"))).alias(
            spec.output
        )
        for spec in specs
    ]
    return predictions.groupBy(*keys).agg(*output_columns)


def forecast_games(
    games: DataFrame, models: FittedModels, fits: Sequence[Fit], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per test game with the bookmaker's lines, each model's prediction and the predicted winner."""
    group_columns = [*by, *GAME_KEY, "season_week", *LINE_COLUMN_BY_TYPE.values()]
    return pick_winner(
        pivot_predictions(
            predict(games, models, fits, by), group_columns, distinct_specs(fits)
        )
    )


def pick_winner(games: DataFrame) -> DataFrame:
    """Add the favoured team as ``predicted_winner``, with its ``win_probability``. At exactly 0.5, pick the away team."""
    home_probability = F.col(WIN.output)
    winner = F.when(home_probability > 0.5, F.col("team_home_id")).when(
        home_probability <= 0.5, F.col("team_away_id")
    )
    return games.withColumns(
        {
            "predicted_winner": winner,
            "win_probability": F.greatest(home_probability, 1 - home_probability),
        }
    )


def coefficient_table(
    models: FittedModels, fits: Sequence[Fit], indicators: DataFrame
) -> DataFrame:
    """Return the ``coefficient`` of every ``term`` in each fitted model, using 0 for ``indicators`` unseen in training."""
    zipped_terms = F.arrays_zip(
        F.array_prepend("features", "intercept"),
        F.array_prepend("weights", F.col("intercept")),
    )
    dense_df = models.terms.select(
        "fit", F.inline(zipped_terms).alias("term", "coefficient")
    )
    teams_df = (
        indicators.select(
            F.explode(F.lit([fit.name for fit in fits])).alias("fit"), "indicator"
        )
        .join(models.effects, ["fit", "indicator"], "left")
        .select(
            "fit",
            F.col("indicator").alias("term"),
            F.coalesce("effect", F.lit(0.0)).alias("coefficient"),
        )
    )
    return dense_df.unionByName(teams_df).join(
        models.usable().terms.select("fit", "train_rows"), "fit"
    )


def load_models(spark: SparkSession, path: str, fits: Sequence[Fit]) -> FittedModels:
    """Load the models for the given fits from a Parquet table written from ``FittedModels.rows``.

    Raises:
        ValueError: if a model is missing, or its features or their order do not match the spec.
    """
    models = FittedModels.from_rows(
        spark.read.parquet(path).filter(F.col("fit").isin([fit.name for fit in fits]))
    )
    saved_signatures = {
        (name, tuple(features))
        for name, features in models.terms.select("fit", "features")
        .distinct()
        .collect()
    }
    if saved_signatures != {(fit.name, fit.spec.features) for fit in fits}:
        raise ValueError(
            f"the models at {path} do not match the features of {[fit.name for fit in fits]}"
        )
    return models
