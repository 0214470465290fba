"""Challenger classifiers, evaluated against the logistic win model on a held-out season."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.models.evaluation import accuracy, brier, log_loss
from hashmark.models.fitting import fit_models
from hashmark.models.scoring import predict
from hashmark.models.specs import WIN, split_by_season
from hashmark.plans.games import GAME_KEY
from hashmark.runtime import materialize, run_concurrently

# Fits a classifier on training games with ``features``, ``label`` and ``season`` columns.
ModelFamily = Callable[[DataFrame], Transformer]

_SEED = 1

# Hyperparameter grid for gradient boosting.
_STEP_SIZES = (0.05, 0.1)
_TREE_COUNTS = (10, 20, 30)

# A challenger beats the baseline only if its log loss is lower by more than this many standard errors.
_STANDARD_ERRORS = 2


def boosted_trees(training: DataFrame) -> Transformer:
    """Fit gradient-boosted trees, kept shallow with large leaves because game outcomes are mostly noise.

    The step size and tree count are tuned by fitting on the earlier training seasons and validating on the last.
    """
    make_gbt = partial(
        GBTClassifier, maxDepth=2, minWeightFractionPerNode=0.05, seed=_SEED
    )
    first_season, last_season = training.agg(F.min("season"), F.max("season")).first()
    is_validation = F.col("season") == last_season

    def tune_tree_count(step_size: float) -> tuple[float, float, int]:
        model = make_gbt(maxIter=max(_TREE_COUNTS), stepSize=step_size).fit(
            training.filter(~is_validation)
        )
        losses = model.evaluateEachIteration(training.filter(is_validation))
        return min(
            (losses[tree_count - 1], step_size, tree_count)
            for tree_count in _TREE_COUNTS
        )

    step_size, tree_count = _STEP_SIZES[0], _TREE_COUNTS[0]
    if first_season < last_season:
        trials = [partial(tune_tree_count, size) for size in _STEP_SIZES]
        _, step_size, tree_count = min(run_concurrently(training.sparkSession, trials))
    return make_gbt(maxIter=tree_count, stepSize=step_size).fit(training)


def neural_network(training: DataFrame) -> Transformer:
    """Fit a multilayer perceptron with one small hidden layer on standardised features, for only a few iterations."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    layers = [len(WIN.features), 4, 2]
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=layers, maxIter=15, seed=_SEED
    )
    return Pipeline(stages=[scaler, network]).fit(training)


def random_forest(training: DataFrame) -> Transformer:
    """Fit a random forest, with deeper trees than boosting uses because averaging reduces their variance."""
    return RandomForestClassifier(
        numTrees=50, maxDepth=5, minWeightFractionPerNode=0.01, seed=_SEED
    ).fit(training)


def decision_tree(training: DataFrame) -> Transformer:
    """Fit a single decision tree with large leaves."""
    return DecisionTreeClassifier(
        maxDepth=4, minWeightFractionPerNode=0.05, seed=_SEED
    ).fit(training)


def naive_bayes(training: DataFrame) -> Transformer:
    """Fit a Gaussian naive Bayes classifier."""
    return NaiveBayes(modelType="gaussian").fit(training)


MODEL_FAMILIES: dict[str, ModelFamily] = {
    "boosted": boosted_trees,
    "random_forest": random_forest,
    "decision_tree": decision_tree,
    "naive_bayes": naive_bayes,
    "neural_network": neural_network,
}


def score_challengers(
    games: DataFrame, season: int, families: Mapping[str, ModelFamily]
) -> DataFrame:
    """Predict a home win for each game in ``season``, as ``<family>_probability`` and ``logistic_probability``.

    All models are trained on the earlier seasons using the win model's numeric features. The result is
    empty unless those seasons contain both label classes.
    """
    fit = split_by_season(WIN.without_teams(), season)
    features = array_to_vector(WIN.feature_array()).alias("features")
    columns = [
        features,
        F.col(WIN.label).alias("label"),
        F.col("schedule_season").alias("season"),
    ]

    def fit_families() -> list[Transformer]:
        training = materialize(
            games.filter(fit.train & WIN.is_trainable()).select(*columns)
        )
        if any(
            training.filter(F.col("label") == outcome).isEmpty() for outcome in (0, 1)
        ):
            return []
        return run_concurrently(
            games.sparkSession,
            [partial(family, training) for family in families.values()],
        )

    # Fit concurrently: tree training runs many short jobs, which would leave cores idle in between.
    logistic, models = run_concurrently(
        games.sparkSession, [lambda: fit_models(games, [fit]).usable(), fit_families]
    )
    scored = predict(games.filter(fit.test), logistic, [fit]).select(
        *GAME_KEY,
        WIN.label,
        F.col("prediction").alias("logistic_probability"),
        features,
    )
    if not models:
        null_probability = F.lit(None).cast("double")
        return scored.drop("features").withColumns(
            {f"{name}_probability": null_probability for name in families}
        )
    for name, model in zip(families, models):
        probability = vector_to_array("probability")[1].alias(f"{name}_probability")
        scored = model.transform(scored).select(*scored.columns, probability)
    return scored.drop("features")


def rank_model_families(scored: DataFrame, families: Sequence[str]) -> DataFrame:
    """Rank the ``score_challengers`` families by log loss, flagging any that significantly beat logistic regression."""
    entries = [
        make_struct(family=name, probability=F.col(f"{name}_probability"))
        for name in ("logistic", *families)
    ]
    probability = F.col("probability")
    label = F.col(WIN.label)
    gain = log_loss(F.col("logistic_probability"), label) - log_loss(probability, label)
    standard_error = F.stddev_samp(gain) / F.sqrt(F.count("*"))
    return (
        scored.select("logistic_probability", label, F.inline(F.array(*entries)))
        .groupBy("family")
        .agg(
            F.count("*").alias("test_rows"),
            accuracy(probability, label).alias("accuracy"),
            brier(probability, label).alias("brier"),
            F.avg(log_loss(probability, label)).alias("log_loss"),
            F.avg(gain).alias("log_loss_gain"),
            standard_error.alias("gain_standard_error"),
            F.coalesce(
                F.avg(gain) > _STANDARD_ERRORS * standard_error, F.lit(False)
            ).alias("beats_logistic"),
        )
        .orderBy("log_loss")
    )
