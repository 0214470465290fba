"""Line-by-line parsing and validation of incoming play files, using each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.calendar import in_seasons
from hashmark.functions.csv_text import (
    is_fully_parsed,
    field_text,
    split_fields,
    strict_cast,
    unquote,
)
from hashmark.functions.values import any_of
from hashmark.sources.schemas import PLAYS

LINE_KEY = ["file_name", "line_no"]

# The play columns to load. A line is rejected if any required column is null.
LOADED_COLUMNS = [
    "play_id",
    "season",
    "week",
    "posteam",
    "defteam",
    "rush_attempt",
    "pass_attempt",
    "epa",
]
REQUIRED_COLUMNS = ["play_id", "season", "week"]

MANIFEST_COLUMNS = {
    "file_name": "string",
    "header": "string",
    "missing_columns": "string",
    "lines": "bigint",
    "accepted": "bigint",
    "rejected": "bigint",
    "skipped": "bigint",
}


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, the count of ``lines`` after it, and its column layout.

    ``width`` is the header's field count. ``positions`` holds each loaded column's 1-based index, or null if absent.
    """
    # Finding the line number first keeps the aggregation buffer fixed-width, which avoids sorting all lines.
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), (F.count("*") - 1).alias("lines")
    )
    column_names = F.transform(split_fields(F.col("line_text")), unquote)
    headers_df = lines_df.join(file_stats_df, LINE_KEY).withColumn(
        "names", column_names
    )
    raw_positions = F.transform(
        F.lit(LOADED_COLUMNS), lambda name: F.array_position("names", name).cast("int")
    )
    positions = F.transform(
        raw_positions, lambda position: F.when(position > 0, position)
    )
    return headers_df.select(
        "file_name",
        F.col("line_text").alias("header"),
        "lines",
        F.size("names").alias("width"),
        positions.alias("positions"),
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse lines into typed columns with a rejection ``reason``, skipping headers and empty lines.

    The reason is ``shape`` for malformed quoting or a wrong field count, ``number`` for a failed cast,
    and ``missing_key`` for a null required column. Only rejected lines retain their raw text.
    """
    line, fields = F.col("line_text"), F.col("fields")
    raw_values = {
        name: F.col("texts")[index] for index, name in enumerate(LOADED_COLUMNS)
    }
    records_df = (
        lines_df.join(headers_df, "file_name")
        .filter((line != "") & (line != F.col("header")))
        .withColumn("fields", split_fields(line))
        .withColumn(
            "texts",
            F.transform(
                F.transform("positions", lambda pos: F.try_element_at(fields, pos)),
                field_text,
            ),
        )
        .withColumns(
            {
                name: strict_cast(raw_value, PLAYS.columns[name])
                for name, raw_value in raw_values.items()
            }
        )
    )
    reject_reason = (
        F.when(
            ~is_fully_parsed(fields, line) | (F.size(fields) != F.col("width")), "shape"
        )
        .when(
            any_of(
                F.col(name).isNull() & raw_value.isNotNull()
                for name, raw_value in raw_values.items()
            ),
            "number",
        )
        .when(any_of(F.col(name).isNull() for name in REQUIRED_COLUMNS), "missing_key")
    )
    validated_df = records_df.withColumn("reason", reject_reason)
    return validated_df.select(
        *LINE_KEY,
        *LOADED_COLUMNS,
        "reason",
        F.when(_is_rejected(), line).alias("line_text"),
    )


def filter_accepted_plays(parsed_df: DataFrame, seasons: range) -> DataFrame:
    """Return the valid rows in ``seasons``. Plays that appear on multiple lines are not deduplicated."""
    return parsed_df.filter(_is_accepted(seasons)).select(*LINE_KEY, *LOADED_COLUMNS)


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection reason, regardless of season."""
    return parsed_df.filter(_is_rejected()).select(*LINE_KEY, "reason", "line_text")


def build_file_manifest(
    headers_df: DataFrame, parsed_df: DataFrame, seasons: range
) -> DataFrame:
    """Summarize each file's header, missing columns, and counts of accepted, rejected and skipped lines."""
    counts_df = parsed_df.groupBy("file_name").agg(
        F.count_if(_is_accepted(seasons)).alias("accepted"),
        F.count_if(_is_rejected()).alias("rejected"),
    )
    missing_columns = F.array_join(
        F.filter(
            F.lit(LOADED_COLUMNS), lambda _, index: F.col("positions")[index].isNull()
        ),
        ",",
    )
    return (
        headers_df.select(
            "file_name", "header", missing_columns.alias("missing_columns"), "lines"
        )
        .join(counts_df, "file_name", "left")
        .fillna(0)
        .withColumn("skipped", F.col("lines") - F.col("accepted") - F.col("rejected"))
    )


def _is_rejected() -> Column:
    return F.col("reason").isNotNull()


def _is_accepted(seasons: range) -> Column:
    return F.col("reason").isNull() & in_seasons(F.col("season"), seasons)
