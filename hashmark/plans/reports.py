"""Descriptive reports on teams, lines, labels and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.calendar import last_regular_week
from hashmark.functions.values import all_not_null, fraction_where
from hashmark.operators.ordering import rank_within
from hashmark.operators.quantiles import QUARTILES, approximate_quantiles
from hashmark.operators.sides import stack_sides
from hashmark.plans.games import PERIOD_COLUMNS, TEAM_ID_COLUMNS, filter_completed_games
from hashmark.plans.play_form import FORM_COLUMNS

# Round net form to this many decimals when ranking, so that floating-point error cannot reorder tied teams.
_FORM_DECIMALS = 9


def compute_standings(game_log: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's regular-season record, points and ``win_share`` per season, and add its league."""
    result = F.col("result")
    regular_season_games = game_log.filter(
        result.isNotNull()
        & (F.col("schedule_week") <= last_regular_week(F.col("schedule_season")))
    )
    records = regular_season_games.groupBy("team_id", _season()).agg(
        F.count_if(result == "W").alias("wins"),
        F.count_if(result == "L").alias("losses"),
        F.count_if(result == "T").alias("ties"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
        F.avg(F.when(result == "W", 1.0).when(result == "T", 0.5).otherwise(0.0)).alias(
            "win_share"
        ),
    )
    return records.join(teams, "team_id", "left").select(
        "team_id", "season", "league_id", *records.columns[2:]
    )


def add_league_rank(standings: DataFrame) -> DataFrame:
    """Add ``league_rank``, ordered by win share and then point differential; null for teams without a league."""
    order_by = [
        F.desc("win_share"),
        (F.col("points_for") - F.col("points_against")).desc(),
    ]
    ranked = rank_within(standings, ["league_id", "season"], order_by)
    league_rank = F.when(F.col("league_id").isNotNull(), F.col("rank").cast("int"))
    return ranked.select(*standings.columns, league_rank.alias("league_rank"))


def compute_cover_rates(games_with_lines: DataFrame) -> DataFrame:
    """Compute each team's record against the spread and under rate per season, counting pushes separately."""
    home_score = F.col("score_home")
    away_score = F.col("score_away")
    spread = F.col("home_team_spread")
    side_columns = {
        "team_id": TEAM_ID_COLUMNS,
        "edge": (home_score + spread - away_score, away_score - spread - home_score),
    }
    cover_margin = F.col("edge")
    return (
        stack_sides(
            filter_completed_games(games_with_lines),
            side_columns,
            keep=[_season(), "under_cover"],
        )
        .groupBy("team_id", "season")
        .agg(
            F.count("*").alias("games"),
            F.count_if(cover_margin > 0).alias("covers"),
            F.count_if(cover_margin == 0).alias("pushes"),
            F.count_if(cover_margin < 0).alias("fails"),
            fraction_where(F.when(cover_margin != 0, cover_margin > 0)).alias(
                "cover_rate"
            ),
            F.avg("under_cover").alias("under_rate"),
        )
    )


def compute_baseline_accuracy(games_with_lines: DataFrame) -> DataFrame:
    """Evaluate the home-team, Elo and bookmaker baselines per season, on games where all three are available."""
    home_won = F.col("home_team_win") == 1
    spread = F.col("home_team_spread")
    return (
        filter_completed_games(games_with_lines)
        .filter(
            all_not_null(
                ["elo_home_pre", "elo_away_pre", "home_team_spread", "over_under_line"]
            )
        )
        .groupBy(_season())
        .agg(
            F.count("*").alias("games"),
            fraction_where(home_won).alias("home_win_rate"),
            fraction_where(
                (F.col("elo_home_pre") > F.col("elo_away_pre")) == home_won
            ).alias("elo_accuracy"),
            fraction_where((spread < 0) == home_won).alias("favorite_accuracy"),
            F.avg(F.abs(_home_margin() + spread)).alias("spread_mae"),
            F.avg(F.abs(F.col("total") - F.col("over_under_line"))).alias("total_mae"),
        )
    )


def aggregate_outcomes_by_spread(games_with_lines: DataFrame) -> DataFrame:
    """Compute the home team's win, cover and push rates and its mean margin for each spread."""
    spread = F.col("home_team_spread")
    return (
        filter_completed_games(games_with_lines)
        .filter(spread.isNotNull())
        .groupBy(spread)
        .agg(
            F.count("*").alias("games"),
            F.avg("home_team_win").alias("home_win_rate"),
            F.avg("home_cover").alias("home_cover_rate"),
            fraction_where(F.col("score_home") + spread == F.col("score_away")).alias(
                "push_rate"
            ),
            F.avg(_home_margin()).alias("mean_home_margin"),
        )
    )


def compute_line_quartiles(games_with_lines: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the spread, over/under line, total points and home margin per season."""
    measures = [
        "home_team_spread",
        "over_under_line",
        "total",
        _home_margin().alias("home_margin"),
    ]
    unpivoted = games_with_lines.select(_season(), *measures).unpivot(
        "season", None, "measure", "value"
    )
    return approximate_quantiles(unpivoted, ["season", "measure"], "value", QUARTILES)


def get_top_teams_by_form(form: DataFrame, teams: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` teams per league and week by ``net_form``: EPA gained minus EPA allowed."""
    form_by_series = {series: F.col(name) for series, name in FORM_COLUMNS.items()}
    net_form = (
        form_by_series["rushing_offense"]
        + form_by_series["passing_offense"]
        - form_by_series["rushing_defense"]
        - form_by_series["passing_defense"]
    )
    league_teams = teams.filter(F.col("league_id").isNotNull()).withColumnRenamed(
        "team_id", "team"
    )
    # Spark applies the top-N limit per group in each task before the shuffle, so a large league does not cause skew.
    rank_window = Window.partitionBy("league_id", *PERIOD_COLUMNS).orderBy(
        F.round("net_form", _FORM_DECIMALS).desc(), "team"
    )
    return (
        form.withColumn("net_form", net_form)
        .filter(F.col("net_form").isNotNull())
        .join(league_teams, "team")
        .select(
            "league_id",
            *PERIOD_COLUMNS,
            F.row_number().over(rank_window).alias("place"),
            "team",
            "net_form",
        )
        .filter(F.col("place") <= top_n)
    )


def _season() -> Column:
    return F.col("schedule_season").alias("season")


def _home_margin() -> Column:
    return F.col("score_home") - F.col("score_away")
