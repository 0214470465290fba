"""Jobs that ingest source data into stored tables. Each is safe to rerun after an interruption."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.dataset import Dataset
from hashmark.functions.values import any_of, finite
from hashmark.outputs import PLAY_ARCHIVE, Outputs
from hashmark.plans.plays import build_initial_play_table, compute_play_upserts
from hashmark.runtime import materialize, run_concurrently, get_configured_seasons
from hashmark.sources.csv_files import (
    ARCHIVE_PATTERN,
    read_season_files,
    write_season_files,
)
from hashmark.sources.play_files import (
    filter_accepted_plays,
    parse_file_headers,
    parse_lines,
    filter_rejected_lines,
)
from hashmark.sources.schemas import GAME_SOURCES, PLAY_FILE_LINES, PLAYS, SourceTable
from hashmark.sources.tables import check_unique_key, read_table

QUARANTINE_TABLE = "quarantine/play_file_lines"


def source_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write the six game sources, and return counts of duplicate and incomplete rows.

    All six must pass schema and unique key validation before any stored table is overwritten.
    """
    outputs = Outputs(spark, output_dir)

    def deduplicate_and_validate(source: SourceTable) -> DataFrame:
        counts_df = (
            read_table(spark, data_dir, source)
            .groupBy(*source.columns)
            .agg(F.count("*").alias("copies"))
        )
        df = materialize(
            counts_df.withColumns({name: finite(name) for name in source.doubles})
        )
        check_unique_key(df, source)
        return df

    def write_and_summarize(source: SourceTable, df: DataFrame) -> DataFrame:
        outputs.write(f"sources/{source.name}.parquet", df.drop("copies"))
        return df.agg(
            F.lit(source.name).alias("source_table"),
            F.zeroifnull(F.sum("copies")).alias("rows_read"),
            F.count("*").alias("rows_stored"),
            F.count_if(F.col("copies") > 1).alias("repeated_rows"),
            F.count_if(any_of(F.col(name).isNull() for name in source.doubles)).alias(
                "incomplete_rows"
            ),
        )

    validated_dfs = run_concurrently(
        spark, [partial(deduplicate_and_validate, source) for source in GAME_SOURCES]
    )
    summary_dfs = run_concurrently(
        spark,
        [
            partial(write_and_summarize, source, df)
            for source, df in zip(GAME_SOURCES, validated_dfs)
        ],
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def play_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming play files, in any column order, into a table partitioned by season; quarantine invalid lines."""
    outputs = Outputs(spark, output_dir)
    return outputs.write(
        "delivered_plays",
        _load_valid_plays(spark, data_dir, outputs),
        partition="season",
    )


def play_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines from the incoming play files, each with its rejection reason."""
    return Outputs(spark, output_dir).write(
        QUARANTINE_TABLE, filter_rejected_lines(_parse_play_files(spark, data_dir))
    )


def plays_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected plays from the incoming play files into the stored play table.

    The first run initializes the table from the play feed. The merge is idempotent.
    """
    outputs = Outputs(spark, output_dir)
    initial_df = build_initial_play_table(Dataset(spark, data_dir).plays)
    table = outputs.table(
        "plays", initial_df.schema, key=["play_id", "season"], partition="season"
    )
    steps = [
        partial(table.create_once, initial_df, balanced=True),
        partial(_load_valid_plays, spark, data_dir, outputs),
    ]
    _, incoming_df = run_concurrently(spark, steps)
    table.merge(
        materialize(compute_play_upserts(table.read(), incoming_df)),
        delete=F.col("moved_away"),
    )
    return table.read()


def archive_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the play feed as gzip CSV files per season, and return the plays read back from the archive."""
    data = Dataset(spark, data_dir)
    archive_dir = Outputs(spark, output_dir).path(PLAY_ARCHIVE)
    write_season_files(
        data.plays,
        archive_dir,
        {season: list(PLAYS.columns) for season in data.seasons},
    )
    return read_season_files(
        spark, f"{archive_dir}/{ARCHIVE_PATTERN}", data.seasons, PLAYS.columns
    )


def _parse_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the play files and materialize the result, so Spark does not inline the parsing into every downstream filter."""
    lines = read_table(spark, data_dir, PLAY_FILE_LINES)
    return materialize(parse_lines(lines, parse_file_headers(lines)))


def _load_valid_plays(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Quarantine rejected lines from the incoming play files and return the valid plays."""
    parsed_df = _parse_play_files(spark, data_dir)
    outputs.write(QUARANTINE_TABLE, filter_rejected_lines(parsed_df))
    return filter_accepted_plays(parsed_df, get_configured_seasons(spark))
