"""Test jobs on small synthetic inputs against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from hashmark.jobs import audits, forecasts, games, plays, reports
from tests.invented import write_tables


def date_for_week(week: int) -> date:
    return date(2022, 9, 4) + timedelta(weeks=week)


def make_schedule_row(
    week: int, home: str, away: str, week_label: str | None = None
) -> dict:
    team_names = {"team_home": home.lower(), "team_away": away.lower()}
    return {
        "schedule_date": date_for_week(week),
        "schedule_season": 2022,
        "schedule_week": week_label or str(week),
        **team_names,
    }


def result(week: int, home: str, away: str, *scores: int, **overrides) -> dict:
    row = {
        "game_date": date_for_week(week),
        "team1": home,
        "team2": away,
        "elo1_pre": 1500.0,
        "elo2_pre": 1500.0,
    }
    return row | dict(zip(("score1", "score2"), scores)) | overrides


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and returns its rows, sorted.

    The default team tables hold league teams A to D and non-league team G.
    """

    def run_job(job, *args, **tables):
        teams = [
            {"team_id": team, "league_id": None if team == "G" else 1}
            for team in "ABCDG"
        ]
        team_names = [{"team_name": team.lower(), "team_id": team} for team in "ABCDG"]
        input_dir = write_tables(
            tmp_path, {"teams": teams, "team_names": team_names, **tables}
        )
        return sorted(map(tuple, job(spark, input_dir, *args).collect()))

    return run_job


def test_elo_join_misses_reports_each_reason(run):
    schedule = [make_schedule_row(week, "A", "B") for week in range(1, 6)] + [
        make_schedule_row(6, "A", "Nobody")
    ]
    results = [
        result(1, "A", "B"),
        result(2, "A", "B", elo1_pre=math.nan),
        result(2, "B", "A"),
        result(3, "B", "A"),
        result(4, "A", "B", game_date=date_for_week(4) - timedelta(1)),
        result(5, "A", "B", game_date=date_for_week(5) + timedelta(2)),
    ]
    misses = run(audits.elo_join_misses, game_schedule=schedule, elo_games=results)
    expected = [
        (2, "null_rating"),
        (3, "swapped"),
        (4, "date_off"),
        (5, "absent"),
        (6, "unknown_team"),
    ]
    assert [(row[2], row[-1]) for row in misses] == expected


def test_record_timing_audit_classifies_pregame_postgame_and_mismatch(run):
    records = [
        (1, "A", "0-0"),
        (2, "A", "1-1"),
        (3, "A", "1-1"),
        (2, "B", "5-0"),
        (3, "B", "3-Jan"),
    ]
    audit = run(
        audits.record_timing_audit,
        game_schedule=[make_schedule_row(1, "A", "B"), make_schedule_row(2, "A", "B")],
        elo_games=[result(1, "A", "B", 7, 0), result(2, "A", "B", 0, 7)],
        team_ratings=[
            {"season": 2022, "week": week, "team": team, "w_l": record}
            for week, team, record in records
        ],
    )
    assert audit == [
        (2022, 1, "A", 0, 0, 0, 0, "pregame"),
        (2022, 2, "A", 1, 1, 1, 0, "postgame"),
        (2022, 2, "B", 5, 0, 0, 1, "mismatch"),
        (2022, 3, "A", 1, 1, 1, 1, "pregame"),
    ]


def test_line_movement_ignores_missing_values_and_duplicates(run):
    game = {"schedule_date": date_for_week(1), "team_home": "a", "team_away": "b"}
    update_values = [
        (5, 1, -3.0),
        (1, 2, math.nan),
        (2, 2, -3.0),
        (3, 3, -4.0),
        (3, 3, -4.0),
        (4, 3, -2.5),
    ]
    updates = [
        {
            **game,
            "update_id": update_id,
            "posted_at": datetime(2022, 9, 1, hour),
            "home_team_spread": spread,
        }
        for update_id, hour, spread in update_values
    ]
    assert run(games.line_movement, line_updates=updates) == [
        (date_for_week(1), "a", "b", 5, -3.0, -2.5, 2, None, None, 0)
    ]


def test_red_zone_trips_count_drives_and_rates_lag_one_week(run):
    columns = ("play_id", "week", "drive", "yardline_100", "touchdown", "interception")
    play_values = [
        (1, 1, 1, 20, 0, 0),
        (2, 1, 1, 25, 1, 0),
        (3, 1, 2, 5, 0, 1),
        (3, 1, 2, 5, 0, 1),
    ]
    play_values += [(4, 1, 3, 60, 1, 0), (5, 2, None, 1, 1, 0)]
    rows = [
        dict(zip(columns, play), season=2022, game_id=play[1], posteam="LA")
        for play in play_values
    ]
    assert run(plays.red_zone_turnover_form, plays=rows) == [
        ("LAR", 2022, 1, 4, 1, 2, 1, None, None),
        ("LAR", 2022, 2, 1, 0, 0, 0, 0.5, 0.25),
    ]


def test_standings_rank_ties_equally_and_exclude_playoffs(run):
    regular_games = [(1, "A", "G", 10, 0), (1, "B", "D", 13, 3), (2, "C", "D", 7, 7)]
    schedule = [make_schedule_row(*game[:3]) for game in regular_games] + [
        make_schedule_row(19, "D", "A", "Wildcard")
    ]
    results = [result(*game) for game in [*regular_games, (19, "D", "A", 50, 0)]]
    assert run(reports.season_standings, game_schedule=schedule, elo_games=results) == [
        ("A", 2022, 1, 1, 0, 0, 10, 0, 1.0, 1),
        ("B", 2022, 1, 1, 0, 0, 13, 3, 1.0, 1),
        ("C", 2022, 1, 0, 0, 1, 7, 7, 0.5, 3),
        ("D", 2022, 1, 0, 1, 1, 10, 20, 0.25, 4),
        ("G", 2022, None, 0, 1, 0, 0, 10, 0.0, None),
    ]


def test_expected_points_use_next_score_in_same_half(run):
    columns = ("play_id", "qtr", "posteam", "yardline_100", "points")
    play_values = [
        (1, 1, "A", 75, 0),
        (2, 2, "B", 10, 6),
        (2, 2, "B", 10, 6),
        (3, 2, "A", 75, None),
    ]
    play_values += [(4, 3, "A", 10, 2), (5, 3, None, 10, 9)]
    rows = [
        dict(zip(columns, play), season=2022, game_id=1, down=1, ydstogo=10)
        for play in play_values
    ]
    assert run(plays.play_expected_points, plays=rows) == [
        (1, 1, "A", -6, 2, -3.0, -1.0),
        (2, 1, "B", 6, 2, 4.0, 2.0),
        (3, 1, "A", 0, 2, -3.0, 3.0),
        (4, 1, "A", 2, 2, 4.0, -2.0),
    ]


def test_season_outlook_with_one_game_left(run):
    results = [
        result(1, "A", "G", 7, 0),
        result(1, "C", "G", 7, 7, elo1_pre=None),
        result(2, "B", "A", 0, 99, elo1_pre=1900.0),
    ]
    tables = {
        "game_schedule": [
            make_schedule_row(1, "A", "G"),
            make_schedule_row(1, "C", "G"),
            make_schedule_row(2, "B", "A"),
        ],
        "elo_games": results,
    }
    outlook = run(forecasts.season_outlook, 2022, 2, **tables)
    # B wins with probability 10/11, in which case it ties with A for first place.
    assert outlook == [
        ("A", 1, 1, 1, 1500.0, pytest.approx(12 / 11), pytest.approx(6 / 11, abs=0.01)),
        ("B", 1, 0, 1, 1900.0, pytest.approx(10 / 11), pytest.approx(5 / 11, abs=0.01)),
        ("C", 1, 0, 0, 1500.0, 0.0, 0.0),
    ]
    assert sum(row[-1] for row in outlook) == pytest.approx(1)
    assert (
        run(
            forecasts.season_outlook,
            2022,
            2,
            **{name: rows[::-1] for name, rows in tables.items()},
        )
        == outlook
    )
