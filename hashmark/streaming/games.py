"""Streaming jobs for betting line updates and game results."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.functions.values import all_not_null
from hashmark.models.fitting import fit_models
from hashmark.models.scoring import load_models, predict
from hashmark.models.specs import DEFAULT_TARGET, WIN, is_target, split_by_period
from hashmark.operators.joins import broadcast_if_small
from hashmark.outputs import Outputs
from hashmark.plans import games, lines, scores
from hashmark.plans.games import GAME_KEY, GAME_JOIN_KEY, SCORE_COLUMNS, TEAM_ID_COLUMNS
from hashmark.runtime import materialize, run_concurrently
from hashmark.sources.files import Location
from hashmark.sources.schemas import ELO_GAMES, LINE_UPDATES
from hashmark.sources.stored import StoredTable
from hashmark.sources.tables import read_table_stream
from hashmark.streaming.running import AVAILABLE_NOW, Pace, run_stream

_MONTH_PARTITION_COLUMN = "game_month"


def stream_game_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Fill missing game lines from incoming updates, recording the ID of the update that supplied each line."""
    outputs = Outputs(spark, output_dir)
    table_name = "game_lines"
    initial_df = lines.init_line_state(Dataset(spark, data_dir).listed_lines)
    table = outputs.table(
        table_name,
        initial_df.schema,
        key=[*GAME_JOIN_KEY, "schedule_season"],
        partition="schedule_season",
    )
    table.create_once(initial_df)

    def process_batch(updates_df: DataFrame) -> None:
        table.merge(
            materialize(
                lines.get_revised_lines(
                    table.read_near(updates_df, "schedule_date"), updates_df
                )
            )
        )

    run_stream(
        read_table_stream(spark, data_dir, LINE_UPDATES, pace.files_per_batch),
        process_batch,
        outputs,
        table_name,
        pace,
    )
    update_id_cols = [
        F.col(f"{line_type}_update.update_id").alias(f"{line_type}_update_id")
        for line_type in lines.LINE_COLUMN_BY_TYPE
    ]
    return table.read().select(*lines.LINE_COLUMNS, *update_id_cols)


def stream_score_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each team's score forecasts as results arrive, including out-of-order results.

    Scheduled games are included with null scores until their results arrive. Each micro-batch recomputes
    the forecasts for its teams from all results so far and upserts the weeks that changed.
    """
    outputs = Outputs(spark, output_dir)
    table_name = "score_forecasts"
    schedule_df = materialize(Dataset(spark, data_dir).games)
    results_stream = _read_result_stream(spark, data_dir, pace)
    results_table = outputs.table(
        f"{table_name}_results", results_stream.schema, key=GAME_JOIN_KEY
    )

    def compute_forecasts(
        games_df: DataFrame, results_df: DataFrame, teams_df: DataFrame | None = None
    ) -> DataFrame:
        game_log_df = games.game_log(games_df.join(results_df, GAME_JOIN_KEY, "left"))
        weekly_df = scores.weekly_scores(
            game_log_df
            if teams_df is None
            else game_log_df.join(teams_df, "team_id", "semi")
        )
        return scores.forecast_scores(weekly_df).select(
            *scores.TEAM_WEEK_KEY, "score", "forecast"
        )

    initial_df = compute_forecasts(schedule_df, results_table.read().limit(0))
    table = outputs.table(
        table_name, initial_df.schema, key=scores.TEAM_WEEK_KEY, partition="season"
    )
    table.create_once(initial_df)

    def process_batch(batch_df: DataFrame) -> None:
        results_table.append_new(batch_df)
        team_id = F.explode(F.array(*TEAM_ID_COLUMNS)).alias("team_id")
        teams_df = broadcast_if_small(materialize(batch_df.select(team_id).distinct()))
        games_df = materialize(
            schedule_df.select("*", team_id)
            .join(teams_df, "team_id", "semi")
            .drop("team_id")
            .distinct()
        )
        forecasts_df = compute_forecasts(
            games_df, results_table.read_matching(games_df, GAME_JOIN_KEY), teams_df
        )
        table.merge(
            materialize(
                forecasts_df.subtract(table.read().join(teams_df, "team_id", "semi"))
            )
        )

    run_stream(results_stream, process_batch, outputs, table_name, pace)
    return table.read()


def stream_cover_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Settle each posted line against the final score, regardless of which arrives first.

    Either side can be arbitrarily late, so both are buffered in tables. A stream-stream join would have
    unbounded state and would suffer from skew, with all lines of a heavily traded game in one task.
    """
    outputs = Outputs(spark, output_dir)
    table_name = "settled_lines"
    team_names = Dataset(spark, data_dir).names
    updates_stream = read_table_stream(
        spark, data_dir, LINE_UPDATES, pace.files_per_batch
    )
    results_stream = games.filter_completed_games(
        _read_result_stream(spark, data_dir, pace)
    )

    def get_monthly_table(suffix: str, rows: DataFrame, key: list[str]) -> StoredTable:
        return outputs.table(
            table_name + suffix,
            _add_month_partition(rows).schema,
            key,
            partition=_MONTH_PARTITION_COLUMN,
        )

    def settle_lines(updates_df: DataFrame, results_df: DataFrame) -> DataFrame:
        return _add_month_partition(
            lines.settle_line_updates(
                updates_df.drop(_MONTH_PARTITION_COLUMN),
                results_df.drop(_MONTH_PARTITION_COLUMN),
            )
        )

    updates_table = get_monthly_table(
        "_postings",
        lines.normalize_line_updates(updates_stream, team_names),
        ["update_id"],
    )
    results_table = get_monthly_table("_results", results_stream, GAME_JOIN_KEY)
    table = get_monthly_table(
        "", settle_lines(updates_table.read([]), results_table.read([])), ["update_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_update = F.col("update_id").isNotNull()
        new_updates_df = materialize(
            _add_month_partition(
                lines.normalize_line_updates(
                    batch_df.filter(is_update).select(*updates_stream.columns),
                    team_names,
                )
            )
        )
        new_results_df = materialize(
            _add_month_partition(
                batch_df.filter(~is_update).select(*results_stream.columns).distinct()
            )
        )
        run_concurrently(
            spark,
            [
                partial(updates_table.append_new, new_updates_df),
                partial(results_table.append_new, new_results_df),
            ],
        )
        settled_new_df = settle_lines(
            new_updates_df, results_table.read_matching(new_updates_df, GAME_JOIN_KEY)
        )
        settled_pending_df = settle_lines(
            updates_table.read_matching(new_results_df, GAME_JOIN_KEY), new_results_df
        )
        table.append_new(settled_new_df.unionByName(settled_pending_df))

    run_stream(
        updates_stream.unionByName(results_stream, allowMissingColumns=True),
        process_batch,
        outputs,
        table_name,
        pace,
    )
    return table.read().drop(_MONTH_PARTITION_COLUMN)


def stream_board_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Recompute the win probability of a game in the target week whenever a spread is posted for it.

    The first run saves the win model and the week's features; later runs reuse them without refitting.
    """
    dataset = Dataset(spark, data_dir)
    fit_specs = split_by_period(target, [WIN])
    week_dir = Outputs(spark, output_dir).path(
        f"rescoring/week_{quote(target, safe='')}"
    )
    outputs = Outputs(spark, week_dir)
    table_name = "rescored_games"
    prepared_marker = Location(spark, outputs.path("_PREPARED"))
    if not prepared_marker.exists():
        outputs.write("model", fit_models(dataset.model_games, fit_specs).rows())
        outputs.write(
            "games",
            dataset.model_games.filter(is_target(target)).drop("home_team_spread"),
        )
        prepared_marker.write_note()
    model = load_models(spark, outputs.path("model"), fit_specs)
    features_df = spark.read.parquet(outputs.path("games"))

    def rescore_games(updates_df: DataFrame) -> DataFrame:
        spreads_df = (
            lines.normalize_line_updates(updates_df, dataset.names)
            .drop("over_under_line")
            .filter(all_not_null(["home_team_spread"]))
        )
        return predict(
            spreads_df.join(features_df, GAME_JOIN_KEY), model, fit_specs
        ).select(
            "update_id",
            *GAME_KEY,
            "posted_at",
            "home_team_spread",
            F.col("prediction").alias(WIN.output),
        )

    updates_stream = read_table_stream(
        spark, data_dir, LINE_UPDATES, pace.files_per_batch
    )
    table = outputs.table(
        table_name, rescore_games(updates_stream).schema, key=["update_id", *GAME_KEY]
    )
    run_stream(
        updates_stream,
        lambda updates_df: table.append_new(rescore_games(updates_df)),
        outputs,
        table_name,
        pace,
    )
    return table.read()


def _add_month_partition(rows: DataFrame) -> DataFrame:
    """Add the game month partition column as a yyyyMM integer, e.g. 202301."""
    return rows.withColumn(
        _MONTH_PARTITION_COLUMN,
        F.year("schedule_date") * 100 + F.month("schedule_date"),
    )


def _read_result_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    """Stream game results, dropping rows with no scores so that unplayed games are not treated as results."""
    elo_stream = read_table_stream(spark, data_dir, ELO_GAMES, pace.files_per_batch)
    return (
        games.normalize_elo_results(elo_stream)
        .select(*GAME_JOIN_KEY, *SCORE_COLUMNS)
        .dropna(how="all", subset=SCORE_COLUMNS)
    )
