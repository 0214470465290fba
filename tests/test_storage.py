"""Test schema validation, CSV round trips, and the idempotency and failure recovery of table writes."""

from __future__ import annotations

import gzip
from contextlib import contextmanager
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hashmark.dataset import STORED_FRAME
from hashmark.jobs import forecasts, games, loading, stored_frame
from hashmark.outputs import Outputs
from hashmark.sources.csv_files import (
    read_feature_csv,
    read_season_files,
    write_feature_csv,
    write_season_files,
)
from hashmark.sources.files import Location
from hashmark.sources.schemas import TEAMS
from hashmark.sources.stored import StoredTable
from hashmark.sources.tables import SourceError, read_table
from tests.comparing import assert_same_rows, run_reference_query
from tests.invented import PLAY_TEXTS, write_tables


class Stopped(Exception):
    """Raised by tests to simulate a failure."""


def stop(*_):
    raise Stopped


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that injects and expects a failure right after the first call to a write step."""

    @contextmanager
    def fail_after(method_name: str):
        target_class = StoredTable if hasattr(StoredTable, method_name) else Location
        original_method = getattr(target_class, method_name)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(
                target_class, method_name, lambda *args: stop(original_method(*args))
            )
            yield

    return fail_after


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "id int, season int, note string"
    )


@pytest.fixture
def stored(spark, tmp_path, rows):
    initial_df = rows((1, 2020, "a"), (2, 2021, "b"), (3, 2021, "c"), (4, 2022, "d"))
    table = Outputs(spark, str(tmp_path)).table(
        "table", initial_df.schema, ["id", "season"], "season"
    )
    table.create_once(initial_df)
    return table


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"team_id": ["A"]}, "league_id is missing"),
        ({"team_id": ["A"], "league_id": ["1"]}, "is string, not bigint"),
    ],
)
def test_source_schema_mismatch_raises(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "teams.parquet")
    with pytest.raises(SourceError, match=message):
        read_table(spark, str(tmp_path), TEAMS)


def test_duplicate_keys_fail_load_before_any_write(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        {"team_names": [{"team_name": "Twice", "team_id": team} for team in "AB"]},
    )
    with pytest.raises(SourceError, match="team_names"):
        loading.source_tables_load(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_feature_csv_round_trip_is_lossless(spark, tmp_path):
    columns = {"id": "int", "text": "string", "x": "double"}
    path = str(tmp_path / "csv")
    values = [
        (i, text, None if i % 3 else i / 7e-300)
        for i, text in enumerate([*PLAY_TEXTS, "\r", '""', " ", "\\N"])
    ]
    original_df = spark.createDataFrame(values, "id int, text string, x double")
    write_feature_csv(original_df, path, ["id"])
    assert_same_rows(read_feature_csv(spark, path, columns), original_df, tolerance=0)
    with pytest.raises(SourceError, match="lacks the columns other"):
        read_feature_csv(spark, path, {"id": "int", "other": "string", "x": "double"})


def test_large_feature_csv_is_read_by_column_name_in_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    source_pdf = pd.DataFrame(
        {"x": 0.5, "an extra.column": 'a "quoted", text', "id": range(5000)}
    )
    source_pdf.to_csv(tmp_path / "features.csv")
    actual_df = read_feature_csv(
        spark, str(tmp_path / "features.csv"), {"id": "bigint", "x": "double"}
    )
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_same_rows(actual_df, pa.table(source_pdf[["id", "x"]]))


def test_feature_export_is_sorted_by_date_and_overwritten_on_rerun(
    spark, odd_dir, sample_dir, tmp_path
):
    games.game_features(spark, sample_dir, str(tmp_path))
    games.game_features(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / "game_features_csv").glob("*.csv"))
    dates = pd.concat(pd.read_csv(path).schedule_date for path in files)
    assert len(dates) == run_reference_query(odd_dir, "game_features").num_rows
    assert dates.is_monotonic_increasing
    invalid_weeks = (
        run_reference_query(odd_dir, "numbered_schedule")
        .to_pandas()
        .query("schedule_season >= 2000 and week_number.isna()")
    )
    assert sorted(
        pd.read_parquet(tmp_path / "quarantine/game_schedule").schedule_week
    ) == sorted(invalid_weeks.schedule_week)


def test_season_file_columns_are_aligned_by_header(spark, tmp_path, rows):
    base_dir = str(tmp_path)
    columns = {"id": "int", "season": "int", "note": "string"}
    path_template = base_dir + "/file_season={season}"
    columns_by_season = {
        2020: ["id", "season"],
        2021: ["note", "season", "id"],
        2022: ["season", "id", "note"],
    }
    for note in ("replaced", "x"):
        write_season_files(
            rows((1, 2020, note), (2, 2021, note), (3, 2022, note), (4, 1999, note)),
            base_dir,
            columns_by_season,
        )
    expected_df = rows((1, 2020, None), (2, 2021, "x"), (3, 2022, "x"))
    assert_same_rows(
        read_season_files(spark, path_template, range(1999, 2024), columns), expected_df
    )

    (tmp_path / "file_season=2020/stray.csv.gz").write_bytes(
        gzip.compress(b"season,id\n2020,5\n")
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_season_files(spark, path_template, [2020], columns).collect()


def test_merge_rewrites_only_changed_partitions(stored, rows, tmp_path):
    unchanged_files = list_parquet_files(tmp_path / "table/season=2020")
    stored.merge(
        rows((2, 2021, "new"), (4, 2022, "gone"), (5, 2023, "e")),
        delete=F.col("note") == "gone",
    )
    assert_same_rows(
        stored.read(),
        rows((1, 2020, "a"), (2, 2021, "new"), (3, 2021, "c"), (5, 2023, "e")),
    )
    assert list_parquet_files(tmp_path / "table/season=2020") == unchanged_files
    assert not list_parquet_files(tmp_path / "_stages")


@pytest.mark.parametrize("step", ["_empty", "move_data_to"])
def test_merge_failure_during_publish_loses_no_data(stored, rows, stop_after, step):
    with stop_after(step):
        stored.merge(rows((1, 2020, "first"), (2, 2021, "first")))
    stored.create_once(rows((9, 2021, "must not start again")))
    stored.merge(rows((2, 2021, "second")))
    assert_same_rows(
        stored.read(),
        rows((1, 2020, "first"), (2, 2021, "second"), (3, 2021, "c"), (4, 2022, "d")),
    )


def test_merge_publishes_staged_files_without_rewriting(
    stored, rows, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredTable, "_publish", stop)
        stored.merge(rows((2, 2021, "new")))
    staged_inodes = {
        path.stat().st_ino for path in list_parquet_files(tmp_path / "_stages")
    }
    assert stored.read().count() == 4
    assert staged_inodes and staged_inodes <= {
        path.stat().st_ino
        for path in list_parquet_files(tmp_path / "table/season=2021")
    }


def test_failed_replace_leaves_either_old_or_new_table(
    spark, stored, rows, tmp_path, stop_after
):
    old_table = stored.read().toArrow()
    new_df = rows((8, 2023, "h"))
    with pytest.raises(Exception, match="broken row"):
        stored.replace(
            new_df.withColumn("note", F.raise_error("broken row").cast("string"))
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")).select(old_table.column_names),
        old_table,
    )
    with stop_after("_empty"):
        stored.replace(new_df)
    assert_same_rows(stored.read(), new_df)


def test_repeated_plays_upsert_rewrites_no_files(spark, odd_dir, tmp_path):
    loading.plays_upsert(spark, odd_dir, str(tmp_path))
    files = list_parquet_files(tmp_path / "plays")
    loading.plays_upsert(spark, odd_dir, str(tmp_path))
    assert list_parquet_files(tmp_path / "plays") == files


def test_append_deduplicates_within_and_across_batches(stored, rows):
    for _ in range(2):
        stored.append_new(rows((1, 2020, "a"), (7, 2020, "g"), (7, 2020, "g")))
    stored.append_new(rows())
    assert sorted(row.id for row in stored.read().collect()) == [1, 2, 3, 4, 7]


@pytest.mark.parametrize("job", [loading.plays_upsert, loading.play_files_load])
def test_load_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_reference_query(odd_dir, job.__name__)
    )
    assert_same_rows(
        pq.read_table(tmp_path / loading.QUARANTINE_TABLE),
        run_reference_query(odd_dir, "play_file_rejects"),
    )


@pytest.mark.parametrize("last_step", [None, "_writer", "_empty", "_publish"])
def test_refresh_inserts_updates_and_deletes_games(
    spark, odd_dir, tmp_path, stop_after, last_step
):
    fresh_df = spark.createDataFrame(run_reference_query(odd_dir, "game_features"))
    week = F.col("schedule_week")
    elo = F.col("elo_home_pre")
    stale_df = fresh_df.where(week != 5).withColumn(
        "elo_home_pre", F.when(week == 6, elo + 1).when(week != 7, elo + 1e-11)
    )
    deleted_df = fresh_df.where(F.col("schedule_season") == 2020).withColumn(
        "schedule_season", F.lit(2010)
    )
    output_store = Outputs(spark, str(tmp_path))
    output_store.refresh_features(stale_df.unionByName(deleted_df))
    if last_step:
        with stop_after(last_step):
            output_store.refresh_features(fresh_df)

    change_type = (
        F.when(week == 5, "inserted")
        .when(week.isin(6, 7), "updated")
        .otherwise("unchanged")
    )
    refreshed_df = games.refresh_game_features(spark, odd_dir, str(tmp_path))
    assert_same_rows(refreshed_df, fresh_df.withColumn("change_type", change_type))
    assert_same_rows(
        output_store.refresh_features(fresh_df),
        fresh_df.withColumn("change_type", F.lit("unchanged")),
    )


def test_weekly_forecast_rerun_overwrites_only_target_week(
    spark, odd_dir, empty_dir, tmp_path
):
    def count_rows_by_week():
        return (
            spark.read.parquet(str(tmp_path / "forecast_boards"))
            .toPandas()
            .season_week.value_counts()
            .to_dict()
        )

    weeks = ("2022_9", "2022_10")
    row_counts = {
        week: forecasts.weekly_forecast(spark, odd_dir, str(tmp_path), week).count()
        for week in weeks
    }
    assert count_rows_by_week() == row_counts
    assert forecasts.weekly_forecast(
        spark, empty_dir, str(tmp_path), "2022_9"
    ).isEmpty()
    assert count_rows_by_week() == {"2022_10": row_counts["2022_10"]}


def test_backfill_resumes_after_failure_and_overwrites_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    weeks = ["2022_10", "2022_8", "2022_9"]
    archive_dir = tmp_path / "out/forecast_archive"
    frame_dir = str(tmp_path / "frame")
    original_replace = StoredTable.replace_partitions
    attempted_weeks = []

    def fail_on_second_write(table, rows, values):
        attempted_weeks.extend(values)
        return (
            stop()
            if len(attempted_weeks) == 2
            else original_replace(table, rows, values)
        )

    def run_backfill(input_dir, targets):
        return forecasts.forecast_backfill(
            spark, input_dir, str(tmp_path / "out"), targets
        ).toPandas()

    monkeypatch.setattr(forecasts, "WEEKS_PER_STEP", 1)
    monkeypatch.setattr(StoredTable, "replace_partitions", fail_on_second_write)
    model_frame = stored_frame.store_model_frame(spark, odd_dir, frame_dir)
    with pytest.raises(Stopped):
        run_backfill(frame_dir, weeks)
    spreads_before = (
        run_backfill(frame_dir, weeks).groupby("season_week").home_team_spread.mean()
    )
    assert attempted_weeks[2:] == weeks[1:] and list(spreads_before.index) == weeks

    other_week_files = list_parquet_files(archive_dir) - list_parquet_files(
        archive_dir / "season_week=2022_9"
    )
    Outputs(spark, frame_dir).write(
        STORED_FRAME,
        model_frame.withColumn("home_team_spread", F.col("home_team_spread") + 7),
    )
    spreads_after = (
        run_backfill(frame_dir, ["2022_9"])
        .groupby("season_week")
        .home_team_spread.mean()
    )
    assert list(spreads_after - spreads_before) == pytest.approx([0, 0, 7])
    assert other_week_files < list_parquet_files(archive_dir)
