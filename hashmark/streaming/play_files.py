"""Streaming ingestion of play CSV files from a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.outputs import Outputs
from hashmark.runtime import materialize, run_concurrently, get_configured_seasons
from hashmark.sources.files import Location
from hashmark.sources.play_files import (
    MANIFEST_COLUMNS,
    LINE_KEY,
    filter_accepted_plays,
    parse_file_headers,
    build_file_manifest,
    parse_lines,
    filter_rejected_lines,
)
from hashmark.sources.schemas import to_ddl
from hashmark.streaming.running import AVAILABLE_NOW, Pace, run_stream


def stream_play_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each play CSV file in the input directory exactly once and return the file manifest."""
    return ingest_play_files(
        read_line_stream(spark, data_dir, pace), Outputs(spark, output_dir), pace
    )


def read_line_stream(
    spark: SparkSession,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    line_end: str | None = None,
) -> DataFrame:
    """Stream the lines of all files under ``folder`` recursively, with ``file_name`` relative to ``folder``.

    Spark splits large files across tasks; ``split_start`` is the byte offset of each line's input split.
    All standard line separators are recognized unless ``line_end`` is given.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Spark reports the path as a URL. Escape literal plus signs so they are not decoded as spaces.
    file_path = F.url_decode(
        F.replace(
            F.parse_url("_metadata.file_path", F.lit("PATH")), F.lit("+"), F.lit("%2B")
        )
    )
    return reader.text(folder, lineSep=line_end).select(
        F.substr(
            file_path, F.lit(len(Location(spark, folder).absolute_path()) + 2)
        ).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def ingest_play_files(
    line_stream: DataFrame, outputs: Outputs, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append accepted plays and quarantine rejected lines from ``read_line_stream``, then return the manifest.

    A file is added to the manifest only after its lines have been written.
    """
    manifest_name = "play_file_ledger"
    seasons = get_configured_seasons(outputs.spark)
    manifest_table = outputs.table(
        manifest_name, StructType.fromDDL(to_ddl(MANIFEST_COLUMNS)), key=["file_name"]
    )

    def append_to_table(
        table_name: str, df: DataFrame, partition_column: str | None = None
    ) -> None:
        outputs.table(table_name, df.schema, LINE_KEY, partition_column).append_new(df)

    def process_batch(batch_df: DataFrame) -> None:
        lines_df = add_line_numbers(batch_df)
        headers_df = materialize(parse_file_headers(lines_df))
        parsed_df = materialize(parse_lines(lines_df, headers_df))
        write_actions = [
            partial(
                append_to_table,
                "landed_plays",
                filter_accepted_plays(parsed_df, seasons),
                "season",
            ),
            partial(
                append_to_table,
                "quarantine/landed_lines",
                filter_rejected_lines(parsed_df),
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_actions)
        manifest_table.append_new(build_file_manifest(headers_df, parsed_df, seasons))

    run_stream(line_stream, process_batch, outputs, manifest_name, pace)
    return manifest_table.read()


def add_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to a ``read_line_stream`` batch without shuffling a whole file into one task."""
    split_key = ["file_name", "split_start"]
    # Each input split is read sequentially by one task, so its lines get consecutive IDs.
    lines_df = materialize(batch_df.withColumn("id", F.monotonically_increasing_id()))
    split_stats_df = lines_df.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_key, (last_line_no - F.col("last_id")).alias("shift")
    )
    line_no = F.col("id") + F.col("shift")
    return lines_df.join(materialize(offsets_df), split_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
