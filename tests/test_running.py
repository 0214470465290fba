"""Test the CLI, session configuration and use of the cluster's shared directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from hashmark import cli
from hashmark.jobs.plays import team_week_epa
from hashmark.runtime import (
    CHECKPOINT_DIR_KEY,
    materialize,
    resolve_output_dir,
    ensure_shared_dir,
)
from tests.comparing import assert_same_rows, run_reference_query


def test_cli_runs_streaming_job_and_saves_result(spark, odd_dir, tmp_path):
    path_args = [
        "--input",
        odd_dir,
        "--output",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "saved"),
    ]
    cli.main(["stream_late_plays", *path_args, "--files-per-batch", "5"])
    assert_same_rows(
        pq.read_table(tmp_path / "saved"), run_reference_query(odd_dir, "play_arrivals")
    )


def test_job_parameters_become_typed_options():
    parser = cli.build_parser()
    args = parser.parse_args(
        [
            "win_penalty_search",
            "--input",
            "in",
            "--season",
            "2020",
            "--strengths",
            "0.5",
            "2",
        ]
    )
    assert (args.target, args.season, args.strengths) == (
        "2022_Conference",
        2020,
        [0.5, 2.0],
    )
    assert parser.parse_args(
        ["forecast_backfill", "--input", "in", "--targets", "2022_9"]
    ).targets == ["2022_9"]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_session_config_sets_season_range(spark, odd_dir, configure):
    configure("spark.hashmark.firstSeason", "2022")
    configure("spark.hashmark.lastSeason", "2023")
    assert set(team_week_epa(spark, odd_dir).toPandas().season) == {2022, 2023}


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 3
    assert Path(resolve_output_dir(spark, None)).parent == shared_dir


def test_cluster_without_shared_dir_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_dir(mock_spark)
