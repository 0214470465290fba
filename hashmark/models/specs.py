"""Model specifications (labels and features) and their train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.values import all_not_null
from hashmark.plans.features import (
    FORM_MATCHUPS,
    GAME_MATCHUPS,
    RATING_MATCHUPS,
    RECORD_MATCHUPS,
    STRENGTH_MATCHUPS,
)
from hashmark.plans.games import GAME_KEY

# The default week to forecast.
DEFAULT_TARGET = "2022_Conference"


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a linear model with an intercept, trained on unscaled features.

    If ``c`` is set, the model is an L2-regularized logistic regression that minimizes ``c`` times the summed log
    loss plus half the sum of squared coefficients, excluding the intercept. Otherwise it is ordinary least squares.
    """

    name: str
    label: str
    features: tuple[str, ...]
    output: str
    c: float | None = None
    team_indicators: bool = True

    @property
    def logistic(self) -> bool:
        """Whether the model is a logistic regression."""
        return self.c is not None

    def without_teams(self) -> ModelSpec:
        """Return a copy of this spec that uses only the numeric features, without team indicators."""
        return replace(self, team_indicators=False)

    def feature_array(self) -> Column:
        """Return the features as an ordered array of doubles, with nulls for missing values."""
        return F.array(*self.features).cast("array<double>")

    def is_complete(self) -> Column:
        """Return whether all features are non-null, so the game can be scored."""
        return all_not_null(self.features)

    def is_trainable(self) -> Column:
        """Return whether all features and the label are non-null."""
        return all_not_null([*self.features, self.label])


@dataclass(frozen=True, eq=False)
class Fit:
    """A model and its split: train on the trainable games matching ``train`` and score the games matching ``test``."""

    spec: ModelSpec
    train: Column
    test: Column
    variant: str = ""

    @property
    def name(self) -> str:
        """The identifier of this fit within a batch of fits."""
        return f"{self.spec.name}/{self.variant}" if self.variant else self.spec.name


RATING_FEATURES = (
    "schedule_season",
    "schedule_week",
    *(name for matchup in GAME_MATCHUPS for name in matchup),
)
SHARED_FEATURES = (
    *RATING_FEATURES,
    *(name for matchup in FORM_MATCHUPS.values() for name in matchup),
)

WIN = ModelSpec(
    "win",
    "home_team_win",
    (*SHARED_FEATURES, "home_team_spread"),
    "home_team_win_probability",
    c=1.0,
)

# Feature groups used to explain the win model's picks.
WIN_FACTORS = {
    "calendar_record": (
        "schedule_season",
        "schedule_week",
        *chain(*RECORD_MATCHUPS.values()),
    ),
    "elo": tuple(STRENGTH_MATCHUPS[0]),
    "quarterback": tuple(chain(*STRENGTH_MATCHUPS[1:])),
    "ratings": tuple(chain(*RATING_MATCHUPS.values())),
    "play_form": tuple(chain(*FORM_MATCHUPS.values())),
    "spread": ("home_team_spread",),
}

# The line models predict the bookmaker's lines, not the final margin or total.
SPREAD = ModelSpec(
    "spread",
    "home_team_spread",
    (*SHARED_FEATURES, "over_under_line"),
    "predicted_home_spread",
)
TOTAL = ModelSpec(
    "total",
    "over_under_line",
    (*SHARED_FEATURES, "home_team_spread", "score_home_ewma", "score_away_ewma"),
    "predicted_over_under_line",
)

LINE_MODELS = (SPREAD, TOTAL)
MODELS = (WIN, *LINE_MODELS)


def distinct_specs(fits: Sequence[Fit]) -> list[ModelSpec]:
    """Return the distinct model specs in ``fits``, preserving order."""
    return list(dict.fromkeys(fit.spec for fit in fits))


def is_target(target: str) -> Column:
    """Return whether a game is in the target week. A null ``season_week`` yields false rather than null."""
    return F.col("season_week").eqNullSafe(target)


def split_by_period(target: str, specs: Sequence[ModelSpec] = MODELS) -> list[Fit]:
    """Build the weekly fits, which score the target week and train on all other weeks, including later ones."""
    return [
        Fit(spec, train=~is_target(target), test=is_target(target)) for spec in specs
    ]


def split_before_periods(
    games: DataFrame, targets: Sequence[str], specs: Sequence[ModelSpec] = MODELS
) -> list[Fit]:
    """Build backtest fits, each scoring one target week and training only on games before its start date."""
    target_games = games.filter(F.col("season_week").isin(*targets))
    start_dates = dict(
        target_games.groupBy("season_week").agg(F.min("schedule_date")).collect()
    )
    return [
        Fit(
            spec,
            F.col("schedule_date") < F.lit(start_dates.get(target)),
            is_target(target),
            str(index),
        )
        for index, target in enumerate(targets)
        for spec in specs
    ]


def split_by_season(spec: ModelSpec, season: int, variant: str = "") -> Fit:
    """Build a fit that trains on earlier seasons and tests on the trainable games of ``season``."""
    game_season = F.col("schedule_season")
    return Fit(
        spec,
        game_season < season,
        (game_season == season) & spec.is_trainable(),
        variant,
    )


def training_games(games: DataFrame, spec: ModelSpec, target: str) -> DataFrame:
    """Return the training set for a model's weekly fit."""
    return games.filter(~is_target(target) & spec.is_trainable())


def assemble_features(
    games: DataFrame, target: str, specs: Sequence[ModelSpec] = MODELS
) -> DataFrame:
    """Return one row per game and model with its label, features and ``role`` (``score``, ``train`` or ``unused``)."""
    model_inputs = [
        make_struct(
            model=spec.name,
            role=F.when(is_target(target), "score")
            .when(spec.is_trainable(), "train")
            .otherwise("unused"),
            complete=spec.is_complete(),
            label=F.col(spec.label).cast("double"),
            features=spec.feature_array(),
        )
        for spec in specs
    ]
    exploded_df = games.select(*GAME_KEY, F.inline(F.array(*model_inputs)))
    return exploded_df.select(
        "model", *GAME_KEY, "role", "complete", "label", "features"
    )
