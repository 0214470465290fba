"""Tests for linking game records across sources. All teams are synthetic."""

from __future__ import annotations

from datetime import date

from hashmark.jobs.games import game_crosswalk
from tests.invented import write_tables


def test_links_games_with_name_variants_swapped_teams_and_shifted_dates(
    spark, tmp_path
):
    team_ids = {"Otters": "OTT", "Éclairs": "LAR", "Twins": "TW1", "TWINS": "TW2"}
    games = [
        (10, "ＯＴＴＥＲＳ\xa0", "Éclairs"),
        (10, "Otters", "Éclairs"),
        (20, "Twins", "Otters"),
    ]
    games += [(25, "twins", "Otters"), (26, "otters ", "Otters")]
    results = [
        (11, "OTT", "LAR", 1, 1),
        (9, "LAR", "OTT", 0, 7),
        (20, "OTT", "TW1", 3, None),
        (19, "TW1", "OTT", 2, 2),
    ]
    plays = [
        (1, 5, "OTT", "LA", 7),
        (1, 5, "OTT", "LA", 7),
        (2, 5, "LA", "OTT", None),
        (3, 6, "LA", "OTT", 3),
    ]
    tables = {
        "team_names": [
            dict(team_name=name, team_id=team_id) for name, team_id in team_ids.items()
        ],
        "game_schedule": [
            dict(
                schedule_date=date(2020, 9, day),
                schedule_season=2020,
                team_home=home,
                team_away=away,
            )
            for day, home, away in games
        ],
        "elo_games": [
            dict(
                zip(("team1", "team2", "score1", "score2"), result),
                game_date=date(2020, 9, day),
            )
            for day, *result in results
        ],
        "plays": [
            dict(
                zip(("play_id", "game_id", "posteam", "defteam", "points"), play),
                game_date=date(2020, 9, 10),
            )
            for play in plays
        ],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    for _ in ("first run", "rerun"):
        assert sorted(
            game_crosswalk(spark, input_dir, f"{tmp_path}/out").collect()
        ) == [
            (
                date(2020, 9, 10),
                "OTT",
                "LAR",
                date(2020, 9, 9),
                True,
                7,
                0,
                5,
                7,
                0,
                True,
            ),
            (
                date(2020, 9, 20),
                "TW1",
                "OTT",
                date(2020, 9, 20),
                True,
                None,
                3,
                None,
                None,
                None,
                None,
            ),
        ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/unresolved_games")
    assert sorted(row.team_home for row in quarantined_df.collect()) == [
        "otters ",
        "twins",
    ]
