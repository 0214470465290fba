"""Synthetic test data for two small leagues, with edge-case rows. All names, results and corrupted values are fictional."""

from __future__ import annotations

import csv
import io
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hashmark.sources import schemas

SOURCES = (*schemas.GAME_SOURCES, schemas.TEAMS, schemas.PLAYS, schemas.PLAY_FILE_LINES)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The second league's ids are chosen to expose naive CSV handling and sorting by UTF-16 code units.
LEAGUES = {
    1: ["ASH", "BAY", "COD", "ELK", "LAC", "LAR"],
    2: ["NA", "", 'q"t,', " pad ", "Ｚ", "\U0001f3c8"],
}
GUEST_TEAM = "GST"
SEASONS = (1999, 2019, 2020, 2021, 2022, 2023)
PLAYOFF_WEEK_LABELS = (
    ("Wildcard", "WildCard"),
    ("Division",),
    ("Conference",),
    ("Superbowl", "SuperBowl"),
)

FILE_LAYOUTS = {
    "a/plays_2021.csv": "play_id,season,week,posteam,defteam,rush_attempt,pass_attempt,epa",
    "b/plays 2022+ü.csv": 'epa,play_text,"week",season,defteam,posteam,pass_attempt,rush_attempt,play_id',
    "b/plays_2020.csv": "season,week,play_id,posteam",
}

# Deliberately malformed or borderline CSV lines for the first layout.
EDGE_CASE_LINES = [
    "",
    FILE_LAYOUTS["a/plays_2021.csv"],
    '900001,2021,3,"A ""x"", b",B"AY,1,0,-1.5e-2',
    '900002,"2021",03,"NA","",NA,,+.5',
    "900003,2021,3, ASH ,BAY,1,0,7.",
    "900003,2021,4,,COD,1,0,",
    "900004,1999,3,ASH,BAY,1,0,0.1",
    '900005,2021,3,"ASH,BAY,1,0,0.1',
    '900006,2021,3,"ASH"x,BAY,1,0,0.1',
    "900007,2021,3,ASH,BAY,1,0",
    "900008,2021,3,ASH,BAY,1,0,0.1,",
    "900009,2021,wk3,ASH,BAY,1,0,0.1",
    "900009,2021,wk3,ASH,BAY,1,0,0.1",
    "900010,2021, 3,ASH,BAY,1,0,0.1",
    "900011,2021,3,ASH,BAY,-1,0,0.1",
    "900012,2021,3,ASH,BAY,1,0,1e999",
    "900013,2021,3,ASH,BAY,1,0,NaN",
    "900014,2021,3,ASH,BAY,1,0,1d",
    "900015,2147483648,3,ASH,BAY,1,0,0.1",
    "9223372036854775808,2021,3,ASH,BAY,1,0,0.1",
    "900016,2021,٣,ASH,BAY,1,0,0.1",
    "NA,2021,3,ASH,BAY,1,0,0.1",
    "NA,2021,x,ASH,BAY,1,0,0.1",
    " ",
]
PLAY_EVENTS = ("touchdown", "interception", "fumble_lost")
PLAY_TEXTS = [
    "Run",
    "",
    "NA",
    None,
    ' a, "b" ',
    "line\nbreak\r\nand\rmore",
    'back\\slash\\"',
    "#1 é",
    "x" * 30_000,
]


def to_arrow_table(source: schemas.SourceTable, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source's declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in source.columns.items()}),
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            to_arrow_table(source, tables.get(source.name, [])),
            data_dir / f"{source.name}.parquet",
        )
    return str(data_dir)


class SyntheticDataGenerator:
    """Generates rows for all source tables from a random seed."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)
        self.tables: dict[str, list[dict]] = defaultdict(list)
        self.ids = count(1)
        self.records: Counter = Counter()
        league_by_team = {
            team: league for league, teams in LEAGUES.items() for team in teams
        } | {GUEST_TEAM: None}
        self.strength = {team: self.random.gauss(0, 4) for team in league_by_team}
        for team, league in league_by_team.items():
            self.tables["teams"].append({"team_id": team, "league_id": league})
            self.tables["team_names"] += [
                {"team_name": f"{prefix} {team}", "team_id": team}
                for prefix in ("New", "Old")
            ]
        for season in SEASONS:
            for week in range(1, {1999: 4, 2021: 23, 2023: 3}.get(season, 22)):
                self._add_week(season, week)
        self._add_play_files()
        for rows in self.tables.values():
            self.random.shuffle(rows)

    def _add(self, table: str, **row: object) -> None:
        self.tables[table] += [row] * self._rarely(1, 2, 3)

    def _rarely(
        self, default: object, *edge_cases: object, chance: float = 0.04
    ) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def _number(
        self, mean: float, stddev: float, chance: float = 0.005
    ) -> float | None:
        value = round(self.random.gauss(mean, stddev), 3)
        return self._rarely(value, None, math.nan, math.inf, -math.inf, chance=chance)

    def _line(self, mean: float) -> float | None:
        return self._rarely(
            round(self.random.gauss(mean, 1) * 2) / 2,
            None,
            math.nan,
            math.inf,
            -0.0,
            chance=0.1,
        )

    def _add_week(self, season: int, week: int) -> None:
        game_date = date(season, 9, 11) + timedelta(weeks=week - 1)
        for teams in LEAGUES.values():
            for team in teams:
                self._add_ratings(team, season, week)
            shuffled_teams = self.random.sample(teams, len(teams))
            for home, away in zip(shuffled_teams[::2], shuffled_teams[1::2]):
                self._add_game(game_date, season, week, home, away)
            if week % 3 == 0:
                matchup = self._rarely(
                    (shuffled_teams[1], GUEST_TEAM),
                    (GUEST_TEAM, shuffled_teams[1]),
                    (GUEST_TEAM, GUEST_TEAM),
                    ("ASH", "NA"),
                    chance=0.3,
                )
                self._add_game(
                    game_date + timedelta(days=len(teams[0])), season, week, *matchup
                )

    def _add_ratings(self, team: str, season: int, week: int) -> None:
        record = (
            f"{self.records[team, season, True]}-{self.records[team, season, False]}"
        )
        raw_record = self._rarely(
            record, f" {record}-1 ", f"{record}\n", "3-Jan", "3–1", "1000-1", "", None
        )
        ratings = {
            name: (
                self._number(self.strength[team] / 40, 0.05, 0.002)
                if dtype == "double"
                else self.random.randint(1, 6)
            )
            for name, dtype in schemas.RATING_COLUMNS.items()
        }
        if self._rarely(True, False, chance=0.02):
            self._add(
                "team_ratings",
                season=season,
                week=week,
                team=team,
                w_l=raw_record,
                **ratings,
            )

    def _add_game(
        self, game_date: date, season: int, week: int, home: str, away: str
    ) -> None:
        playoff_round = week - (18 if season >= 2021 else 17)
        week_label = (
            self.random.choice(PLAYOFF_WEEK_LABELS[playoff_round - 1])
            if playoff_round > 0
            else str(week)
        )
        team_names = {"team_home": f"New {home}", "team_away": f"New {away}"}
        schedule_row = {
            "schedule_date": game_date,
            "schedule_season": season,
            **team_names,
        }
        raw_week_label = self._rarely(
            week_label,
            f" {week} ",
            f"{week:02}",
            "Final",
            f"{week}.0",
            f"{week}\n",
            "",
            "wildcard",
        )
        self._add("game_schedule", **schedule_row, schedule_week=raw_week_label)
        if home_alias := self._rarely(
            None, f"Old {home}", f"new {home}", f"New {home} ", chance=0.08
        ):
            self._add(
                "game_schedule",
                **schedule_row | {"team_home": home_alias},
                schedule_week=raw_week_label,
            )

        home_margin = self.strength[home] - self.strength[away] + 2
        is_upcoming = (season, week) == (2022, 21)
        scores = [
            (
                None
                if is_upcoming
                else max(0, round(self.random.gauss(21 + margin / 2, 6)))
            )
            for margin in (home_margin, -home_margin)
        ]
        self._add_result(
            game_date,
            home,
            away,
            scores,
            "wdcs"[playoff_round - 1] if playoff_round > 0 else None,
        )
        self._add_lines(schedule_row, week_label, home, away, home_margin)
        if not is_upcoming:
            self._add_plays(game_date, season, week, home, away)
            if scores[0] != scores[1]:
                self.records.update(
                    [
                        (home, season, scores[0] > scores[1]),
                        (away, season, scores[1] > scores[0]),
                    ]
                )

    def _add_result(
        self,
        game_date: date,
        home: str,
        away: str,
        scores: list,
        playoff_code: str | None,
    ) -> None:
        key = self._rarely(
            (game_date, home, away),
            (game_date, away, home),
            (game_date - timedelta(days=1), home, away),
            None,
        )
        row = {"neutral": self._rarely(0, 1, None, chance=0.1), "playoff": playoff_code}
        for side, team in ((1, home), (2, away)):
            row[f"score{side}"] = self._rarely(scores[side - 1], None, chance=0.01)
            row[f"elo{side}_pre"] = self._number(1500 + 25 * self.strength[team], 40)
            row[f"qb{side}_value_pre"] = self._number(120, 30)
            row[f"qb{side}_adj"] = self._number(0, 15)
        if key:
            self._add("elo_games", **dict(zip(schemas.ELO_GAMES.key, key)), **row)

    def _add_lines(
        self,
        schedule_row: dict,
        week_label: str,
        home: str,
        away: str,
        home_margin: float,
    ) -> None:
        favorite = home if home_margin > 0 else away
        edge_case_favorites = (f" {favorite} ", "PICK", "pick", f"\t{favorite}", None)
        midnight = datetime.combine(schedule_row["schedule_date"], time())
        for home_name in self._rarely(
            [f"New {home}"],
            [],
            [f"Old {home}"],
            [f"Old {home}", f"New {home}"],
            [f"? {home}"],
        ):
            self._add(
                "game_odds",
                **schedule_row | {"team_home": home_name},
                schedule_week=self._rarely(
                    week_label, None, f"{week_label} ", f'"{week_label}\n'
                ),
                team_favorite_id=self._rarely(
                    favorite, *edge_case_favorites, chance=0.1
                ),
                spread_favorite=self._line(-abs(home_margin)),
                over_under_line=self._line(42 + home_margin / 4),
            )
        for _ in range(self._rarely(self.random.randint(0, 4), 30)):
            self._add(
                "line_updates",
                **schedule_row
                | self._rarely(
                    {}, {"team_away": "Nobody"}, {"schedule_date": date(2021, 7, 1)}
                ),
                update_id=next(self.ids),
                posted_at=midnight + timedelta(days=self.random.randint(-3, 1)),
                home_team_spread=self._line(-home_margin),
                over_under_line=self._line(42 + home_margin / 4),
            )

    def _add_plays(
        self, game_date: date, season: int, week: int, home: str, away: str
    ) -> None:
        game_id = next(self.ids)
        has_epa = self._rarely(True, False)
        for play_index in range(self._rarely(24, 0, 3)):
            offense, defense = (home, away) if play_index // 3 % 2 else (away, home)
            team_codes = [
                self._rarely("LA", "LAR", chance=0.3) if team == "LAR" else team
                for team in (offense, defense)
            ]
            rush_attempt, pass_attempt = self._rarely(
                self.random.choice([(1, 0), (0, 1)]),
                (1, 1),
                (0, 0),
                (None, 1),
                (None, None),
            )
            self._add(
                "plays",
                play_id=next(self.ids),
                game_id=game_id,
                game_date=self._rarely(
                    game_date, game_date + timedelta(days=1), chance=0.01
                ),
                season=season,
                week=week,
                posteam=self._rarely(team_codes[0], None),
                defteam=self._rarely(team_codes[1], None),
                qtr=self._rarely(1 + play_index // 6, 0, 5, None),
                drive=self._rarely(play_index // 3, None),
                yardline_100=self._rarely(self.random.randint(1, 99), None),
                rush_attempt=rush_attempt,
                pass_attempt=pass_attempt,
                **{
                    event: self._rarely(0, 1, 1, None, chance=0.15)
                    for event in PLAY_EVENTS
                },
                points=self._rarely(0, 3, 7, 7, None, chance=0.4),
                epa=(
                    self._number(
                        (self.strength[offense] - self.strength[defense]) / 30, 1, 0.03
                    )
                    if has_epa
                    else None
                ),
                play_text=self._rarely("Pass", *PLAY_TEXTS),
                loaded_at=datetime.combine(game_date, time(23, 30))
                + timedelta(days=self._rarely(0, -1, 2, 3, 60)),
            )

    def _add_play_files(self) -> None:
        lines_by_file = {"c/only_header.csv": ["play_id,season"]}
        for file_name, header in FILE_LAYOUTS.items():
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, next(csv.reader([header])), extrasaction="ignore"
            )
            for play in self.random.sample(self.tables["plays"][1000:1100], 40):
                season = self._rarely(play["season"], 2005, 2022, chance=0.2)
                writer.writerow(
                    play
                    | {
                        "epa": self._number(0, 1, 0.2),
                        "season": season,
                        "play_text": 'a, "b"' * 5000,
                    }
                )
            lines_by_file[file_name] = [header, *buffer.getvalue().splitlines()]
        lines_by_file["a/plays_2021.csv"] += EDGE_CASE_LINES
        for file_name, lines in lines_by_file.items():
            self.tables["play_file_lines"] += [
                {"file_name": file_name, "line_no": line_no, "line_text": line}
                for line_no, line in enumerate(lines, start=1)
            ]
