"""Test that streaming jobs match the batch result regardless of arrival order, batching and restarts."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hashmark.sources.schemas import ELO_GAMES, LINE_UPDATES, PLAYS
from hashmark.streaming import games, play_files, plays, running
from hashmark.streaming.running import Pace
from tests import by_hand
from tests.comparing import assert_same_rows, run_reference_query
from tests.invented import to_arrow_table, write_tables


class BatchedInputFeed:
    """An input directory where selected tables arrive in three batches, with duplicate rows split across batches."""

    def __init__(self, input_dir, tables, sources):
        self.folder = input_dir
        self.tables = tables
        self.sources = sources
        write_tables(input_dir, tables)
        for source in sources:
            self._path(source).unlink()
            self._path(source).mkdir()

    def deliver(self, batch_id):
        for source in self.sources:
            rows = [
                row
                for index, row in enumerate(self.tables[source.name])
                if self._delivery(index, row) == batch_id
            ]
            pq.write_table(
                to_arrow_table(source, rows), self._path(source) / f"{batch_id}.parquet"
            )

    def _delivery(self, index, row):
        if "play_id" not in row:
            return index % 3
        # The last season starts in the second batch. The third holds only two teams' late-arriving and final plays.
        if row["posteam"] in ("ASH", "BAY") and (
            index % 2 or (row["season"], row["week"]) == (2022, 20)
        ):
            return 2
        return 1 if row["season"] == 2022 else index % 2

    def _path(self, source):
        return self.folder / f"{source.name}.parquet"


@pytest.fixture
def interrupt(monkeypatch):
    """Return a function that runs a job and fails it after a micro-batch is written but before Spark commits it."""

    def run_stream_and_fail(stream, write, *args, **kwargs):
        def write_and_fail(batch_df):
            write(batch_df)
            raise InterruptedError

        running.run_stream(stream, write_and_fail, *args, **kwargs)

    def interrupt(run_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            for module in (games, play_files, plays):
                patch.setattr(module, "run_stream", run_stream_and_fail)
            run_job()

    return interrupt


@pytest.mark.parametrize(
    ("job", "sources", "definition"),
    [
        (plays.stream_plays_ingest, [PLAYS], "ingested_plays"),
        (plays.stream_team_week_epa, [PLAYS], "team_week_epa"),
        (plays.stream_current_form, [PLAYS], "current_form"),
        (plays.stream_late_plays, [PLAYS], "play_arrivals"),
        (games.stream_game_lines, [LINE_UPDATES], "sourced_lines"),
        (games.stream_score_forecast, [ELO_GAMES], "current_score_forecasts"),
        (games.stream_cover_settlement, [ELO_GAMES, LINE_UPDATES], "settled_lines"),
    ],
)
def test_stream_matches_batch_result(
    spark, odd_rows, odd_dir, tmp_path, interrupt, job, sources, definition
):
    feed = BatchedInputFeed(tmp_path / "in", odd_rows, sources)

    def run_job():
        return job(
            spark, str(feed.folder), str(tmp_path / "out"), Pace(files_per_batch=1)
        )

    feed.deliver(0)
    interrupt(run_job)
    feed.deliver(1)
    feed.deliver(2)
    assert_same_rows(run_job(), run_reference_query(odd_dir, definition))


def test_current_form_tracks_upcoming_week_and_latest_season(spark, tmp_path):
    (tmp_path / "plays.parquet").mkdir()
    batches = [
        [("A", 2021, 10, 1.0), ("A", 2021, 11, -1.0), ("B", 2021, 11, 0.5)],
        [("B", 2021, 15, 0.2)],
        [("B", 2022, 1, 0.3)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            dict(zip(("posteam", "season", "week", "epa"), play), rush_attempt=1)
            for play in batch
        ]
        pq.write_table(
            to_arrow_table(PLAYS, rows), tmp_path / f"plays.parquet/{batch_id}.parquet"
        )
        form_df = plays.stream_current_form(spark, str(tmp_path), str(tmp_path / "out"))
        assert_same_rows(form_df, run_reference_query(tmp_path, "current_form"))


def test_stream_with_trigger_interval_starts_on_empty_dir_and_keeps_running(
    spark, odd_dir, tmp_path
):
    (tmp_path / "plays.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            plays.stream_late_plays,
            spark,
            str(tmp_path),
            pace=Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                shutil.copy(f"{odd_dir}/plays.parquet", tmp_path / "delivery").rename(
                    tmp_path / "plays.parquet/0"
                )
                while not any(
                    progress.numInputRows for progress in query.recentProgress
                ):
                    query.processAllAvailable()
            finally:
                query.stop()
        assert_same_rows(future.result(), run_reference_query(odd_dir, "play_arrivals"))


def test_rescoring_resumes_without_refitting(
    spark, odd_rows, odd_dir, tmp_path, interrupt, monkeypatch
):
    feed = BatchedInputFeed(tmp_path / "in", odd_rows, [LINE_UPDATES])

    def run_job():
        return games.stream_board_rescoring(
            spark, str(feed.folder), str(tmp_path / "out"), Pace(files_per_batch=1)
        )

    for batch_id in range(3):
        feed.deliver(batch_id)
    interrupt(run_job)
    monkeypatch.delattr(games, "fit_models")

    team_ids = (
        pd.read_parquet(f"{odd_dir}/team_names.parquet").set_index("team_name").team_id
    )
    updates = pd.read_parquet(f"{odd_dir}/line_updates.parquet").drop_duplicates(
        "update_id"
    )
    updates = updates.query("abs(home_team_spread) < inf").rename(
        columns={"home_team_spread": "posted"}
    )
    updates = updates.assign(
        team_home_id=updates.team_home.map(team_ids),
        team_away_id=updates.team_away.map(team_ids),
    )
    scoring_pdf = (
        by_hand.inputs(odd_dir, "win")
        .query("role == 'score'")
        .merge(updates.drop(columns="over_under_line"))
    )
    scoring_pdf["features"] = [
        [*features[:-1], spread]
        for features, spread in zip(scoring_pdf.features, scoring_pdf.posted)
    ]
    expected = by_hand.compute_expected_predictions(
        by_hand.load_training_games(odd_dir, "win"),
        scoring_pdf,
        by_hand.table(odd_dir, "game_features"),
    )
    assert expected.expected.notna().any()
    join_keys = ["update_id", *by_hand.GAME_KEY]
    by_hand.assert_column_matches(
        run_job().toPandas(), "home_team_win_probability", expected, key=join_keys
    )


def test_landed_files_are_loaded_exactly_once_when_split_across_tasks(
    spark, odd_dir, tmp_path, interrupt, configure
):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    landing_dir = tmp_path / "land ing"
    output_dir = tmp_path / "out"

    def run_job():
        return play_files.stream_play_folder(spark, str(landing_dir), str(output_dir))

    lines_by_file = (
        pd.read_parquet(f"{odd_dir}/play_file_lines.parquet")
        .sort_values("line_no")
        .groupby("file_name")
        .line_text
    )
    for index, (file_name, lines) in enumerate(lines_by_file):
        (landing_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / file_name).write_text("".join(lines + "\r\n"), encoding="utf-8")
        if index == 0:
            interrupt(run_job)
    assert_same_rows(run_job(), run_reference_query(odd_dir, "play_file_ledger"))
    expected_plays = run_reference_query(odd_dir, "play_files_load")
    assert_same_rows(
        spark.read.parquet(str(output_dir / "landed_plays")).select(
            expected_plays.column_names
        ),
        expected_plays,
    )
    assert_same_rows(
        pq.read_table(output_dir / "quarantine/landed_lines"),
        run_reference_query(odd_dir, "play_file_rejects"),
    )
