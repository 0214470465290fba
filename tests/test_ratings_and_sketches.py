"""Test ratings, play-level form and approximate statistics against reference computations on the raw rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hashmark.jobs import audits, plays, reports
from tests import by_hand
from tests.by_hand import assert_column_matches, table


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_season_plays(input_dir):
    plays_pdf = (
        pd.read_parquet(f"{input_dir}/plays.parquet")
        .query("2000 <= season <= 2022")
        .dropna(subset="posteam")
    )
    return plays_pdf.assign(epa=plays_pdf.epa.where(np.isfinite(plays_pdf.epa)))


def load_plays_by_type(input_dir):
    plays_pdf = load_season_plays(input_dir).dropna(subset="epa")
    rushes = plays_pdf[plays_pdf.rush_attempt == 1]
    passes = plays_pdf[plays_pdf.pass_attempt == 1]
    return pd.concat(
        [rushes.assign(play_type="rushing"), passes.assign(play_type="passing")]
    )


def assert_quantiles(row, values):
    assert row.n == len(values)
    for column, value in row.filter(regex=r"^p\d\d$").items():
        q = int(column[1:]) / 100
        assert value in values.to_numpy()
        assert (values < value).mean() <= q + 0.01
        assert (values <= value).mean() >= q - 0.01


def test_elo_replay_converges_to_sequential_ratings(spark, folder):
    actual = reports.elo_replay(spark, folder).toPandas()
    expected = by_hand.elo(table(folder, "game_results"))
    for column in ("home_rating", "away_rating", "home_expected"):
        assert_column_matches(actual, column, expected, column, tolerance=2e-10)


def test_power_ratings(spark, folder):
    rows = []
    for season, games in (
        table(folder, "game_results").dropna(subset="total").groupby("schedule_season")
    ):
        margin = games.score_home - games.score_away
        at_home = games.neutral != 1
        net_margin = margin.where(~at_home, margin - margin[at_home].mean())
        home = games.team_home_id
        away = games.team_away_id
        ratings = by_hand.fit_ridge_ratings(home, away, -1, net_margin, 1)
        for team in ratings:
            opponents = pd.concat([away[home == team], home[away == team]])
            rows.append(
                (
                    season,
                    team,
                    len(opponents),
                    ratings[team],
                    opponents.map(ratings).mean(),
                )
            )
    actual = reports.margin_power_ratings(spark, folder).toPandas()
    for column in actual.columns[2:]:
        assert_column_matches(
            actual,
            column,
            pd.DataFrame(rows, columns=actual.columns),
            column,
            ["season", "team_id"],
            1e-6,
        )


def test_opponent_adjusted_epa(spark, folder):
    rows = []
    for key, group in (
        load_plays_by_type(folder)
        .dropna(subset="defteam")
        .groupby(["season", "play_type"])
    ):
        ratings = by_hand.fit_ridge_ratings(
            "o" + group.posteam,
            "d" + group.defteam,
            1,
            group.epa - group.epa.mean(),
            10,
        )
        offense_counts = group.posteam.value_counts()
        defense_counts = group.defteam.value_counts()
        for team in {*offense_counts.index, *defense_counts.index}:
            counts = offense_counts.get(team, 0), defense_counts.get(team, 0)
            rows.append(
                (
                    *key,
                    team,
                    *counts,
                    ratings.get(f"o{team}", 0),
                    ratings.get(f"d{team}", 0),
                )
            )
    actual = reports.opponent_adjusted_epa(spark, folder).toPandas()
    for column in actual.columns[3:]:
        assert_column_matches(
            actual,
            column,
            pd.DataFrame(rows, columns=actual.columns),
            column,
            list(actual.columns[:3]),
            1e-6,
        )


def test_play_level_form(spark, folder):
    expected = load_season_plays(folder).query("rush_attempt == 1 or pass_attempt == 1")
    expected = expected.drop_duplicates("play_id").sort_values(["game_date", "play_id"])
    expected["form"] = expected.groupby("posteam").epa.transform(
        lambda epa: epa.ewm(span=100).mean().shift()
    )
    actual = plays.play_level_form(spark, folder).toPandas()
    for column in ("epa", "form"):
        assert_column_matches(actual, column, expected, column, ["play_id"], 1e-11)


def test_epa_quantiles_are_within_one_percent_rank_error(spark, folder):
    quantiles = (
        reports.epa_quantiles_approx(spark, folder)
        .toPandas()
        .set_index(["posteam", "play_type"])
    )
    groups = load_plays_by_type(folder).groupby(["posteam", "play_type"]).epa
    assert len(quantiles) == groups.ngroups
    for key, values in groups:
        assert_quantiles(quantiles.loc[key], values)


def test_line_quantiles_are_within_one_percent_rank_error(spark, folder):
    quantiles = (
        reports.line_quantiles_approx(spark, folder)
        .toPandas()
        .set_index(["season", "measure"])
    )
    games = table(folder, "game_covers").eval("home_margin = score_home - score_away")
    measures = games.melt(
        "schedule_season",
        ["home_team_spread", "over_under_line", "total", "home_margin"],
    ).dropna()
    groups = measures.groupby(["schedule_season", "variable"]).value
    assert len(quantiles) == groups.ngroups
    for key, values in groups:
        assert_quantiles(quantiles.loc[key], values)
        assert (quantiles.minimum[key], quantiles.maximum[key]) == (
            values.min(),
            values.max(),
        )


def test_feed_profile_has_exact_counts_and_approximate_distinct_counts(spark, folder):
    profile = audits.play_feed_profile_approx(spark, folder).toPandas()
    for column in profile.columns.drop("season"):
        tolerance = 0.03 if column.startswith("distinct") else 0
        assert_column_matches(
            profile,
            column,
            table(folder, "play_feed_counts"),
            column,
            ["season"],
            tolerance,
        )
