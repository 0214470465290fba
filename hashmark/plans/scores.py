"""Weekly points per team and exponential smoothing forecasts derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.arrays import make_struct
from hashmark.functions.values import error_metrics
from hashmark.operators.smoothing import (
    previous,
    recursive_ewma,
    smooth_step,
    trailing_mean,
)
from hashmark.plans.games import (
    GAME_KEY,
    PERIOD_COLUMNS,
    attach_weekly_team_values,
    game_period_columns,
)

TEAM_WEEK_KEY = ["team_id", *PERIOD_COLUMNS]

# Standard forecast settings: moving average window size, weight of the latest score, and rounding precision.
WINDOW_ROWS = 5
SMOOTHING_ALPHA = 0.4
FORECAST_DECIMALS = 2


def weekly_scores(game_log: DataFrame) -> DataFrame:
    """Aggregate games and points per team and week. A week with no results has a null score, not 0."""
    return game_log.groupBy("team_id", *game_period_columns()).agg(
        F.count("*").alias("games"), F.sum("points_for").alias("score")
    )


def forecast_scores(
    scores: DataFrame, window_size: int = WINDOW_ROWS, alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Add two forecasts of each team's weekly points, along with the intermediate smoothing columns.

    ``sma`` is a simple moving average that resets each season. ``smooth1`` blends last week's ``sma`` with
    this week's score, and ``smooth2`` does the same with last week's ``smooth1``. Both forecasts are
    last week's ``smooth2``. Where that is null, ``forecast`` falls back to this week's ``smooth1``,
    which includes the score being forecast; ``leaks`` flags this target leakage. ``pregame_forecast`` falls
    back to last week's ``sma`` and never leaks.
    """

    def apply_smoothing(base_column: str) -> Column:
        return F.round(
            smooth_step(F.col("score"), _lag_by_team(base_column), alpha),
            FORECAST_DECIMALS,
        )

    # Partitioning by team first lets the season window and the team windows share one shuffle.
    smoothed = (
        scores.repartition("team_id")
        .withColumn("sma", _season_moving_average(window_size))
        .withColumn("smooth1", apply_smoothing("sma"))
        .withColumn("smooth2", apply_smoothing("smooth1"))
    )
    return smoothed.withColumns(
        {
            "forecast": F.coalesce(_lag_by_team("smooth2"), "smooth1"),
            "pregame_forecast": F.coalesce(
                _lag_by_team("smooth2"), _lag_by_team("sma")
            ),
            "leaks": _lag_by_team("smooth2").isNull() & F.col("smooth1").isNotNull(),
        }
    )


def attach_score_form(games: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add both teams' standard forecasts as ``score_home_ewma`` and ``score_away_ewma``."""
    return attach_weekly_team_values(
        games, forecasts, "team_id", {"forecast": "score_{side}_ewma"}
    )


def get_pregame_forecasts(games: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return both teams' leakage-free forecasts per game, with flags for target leakage in their standard forecasts."""
    column_templates = {"pregame_forecast": "{side}_forecast", "leaks": "{side}_leaks"}
    return (
        attach_weekly_team_values(games, forecasts, "team_id", column_templates)
        .select(*GAME_KEY, "home_forecast", "away_forecast", "home_leaks", "away_leaks")
        .fillna(False)
    )


def compute_recursive_forecasts(
    scores: DataFrame, alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Compute a fully recursive EWMA ``level`` of each team's points, using last week's level as the ``forecast``."""
    levels = recursive_ewma(
        scores.select(*TEAM_WEEK_KEY, "score"),
        "score",
        ["team_id"],
        PERIOD_COLUMNS,
        alpha,
        "level",
    )
    return levels.withColumn("forecast", _lag_by_team("level"))


def compare_smoothing_params(
    scores: DataFrame, window_sizes: Sequence[int], alphas: Sequence[float]
) -> DataFrame:
    """Compute error metrics for the unrounded two-step forecast over a grid of window sizes and smoothing factors.

    Only single-game weeks are evaluated, and fallback forecasts are excluded. Each parameter combination is a
    column over the same windows, so the whole grid needs one shuffle and one sort.
    """
    param_grid = list(enumerate(product(window_sizes, alphas)))
    score = F.col("score")
    smoothed = scores.repartition("team_id").withColumns(
        {
            f"_level{i}": _season_moving_average(window_size)
            for i, (window_size, _) in param_grid
        }
    )
    smoothing_exprs = {
        f"_level{i}": smooth_step(score, _lag_by_team(f"_level{i}"), alpha)
        for i, (_, alpha) in param_grid
    }
    errors = (
        smoothed.withColumns(smoothing_exprs)
        .withColumns(smoothing_exprs)
        .withColumns(
            {f"_error{i}": score - _lag_by_team(f"_level{i}") for i, _ in param_grid}
        )
        .filter(F.col("games") == 1)
    )
    metric_structs = [
        make_struct(
            window_rows=window_size,
            alpha=alpha,
            errors=F.struct(*error_metrics(F.col(f"_error{i}"))),
        )
        for i, (window_size, alpha) in param_grid
    ]
    summary = errors.agg(F.array(*metric_structs).alias("settings"))
    return summary.select(F.inline("settings")).select(
        "window_rows", "alpha", "errors.*"
    )


def _season_moving_average(window_size: int) -> Column:
    return trailing_mean("score", ["team_id", "season"], ["week"], window_size)


def _lag_by_team(column: str) -> Column:
    return previous(column, ["team_id"], PERIOD_COLUMNS)
