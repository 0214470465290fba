"""Lossless CSV readers and writers for the feature export and the per-season play archive."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hashmark.functions.csv_text import MISSING
from hashmark.functions.values import finite
from hashmark.runtime import create_empty_df, run_concurrently
from hashmark.sources.files import Location
from hashmark.sources.schemas import to_ddl
from hashmark.sources.tables import SourceError

# Escape quotes by doubling, preserve whitespace and allow multiline values. Validate each file's
# header against the schema, because Spark otherwise silently maps columns by position.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# The fastest gzip level trades somewhat larger files for much faster writes.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_SEASON_PARTITION_COLUMN = "file_season"

# Name pattern of the partition directories that ``write_season_files`` creates.
ARCHIVE_PATTERN = _SEASON_PARTITION_COLUMN + "={season}"


def write_feature_csv(
    features_df: DataFrame, path: str, sort_columns: Sequence[str]
) -> None:
    """Overwrite the export at ``path``. Read in file name order, its rows are sorted by ``sort_columns``."""
    features_df.orderBy(*sort_columns).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)


def read_feature_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns by name from a feature file or directory, ignoring column order and extra columns.

    Large files are split across tasks unless the input contains multiline values. The job fails if a value
    has the wrong type or the files have inconsistent headers.

    Raises:
        SourceError: if a column is missing.
    """
    # An odd number of quotes on a line indicates a multiline value.
    unbalanced_quotes_df = spark.read.text(path).filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    header, unbalanced_count = run_concurrently(
        spark, [partial(_read_header, spark, path), unbalanced_quotes_df.count]
    )
    if missing_columns := [name for name in column_types if name not in header]:
        raise SourceError(f"{path} lacks the columns {', '.join(missing_columns)}")
    expected_schema = StructType.fromDDL(to_ddl(column_types))
    schema = StructType(
        [
            (
                expected_schema[name]
                if name in column_types
                else StructField(name, StringType())
            )
            for name in header
        ]
    )
    # Unquoted empty fields are always null. Overriding nullValue preserves quoted ones as empty strings.
    options = _CSV_OPTIONS | {"multiLine": unbalanced_count > 0, "nullValue": "\0"}
    return spark.read.schema(schema).options(**options).csv(path).select(*column_types)


def write_season_files(
    plays_df: DataFrame,
    archive_dir: str,
    columns_by_season: Mapping[int, Sequence[str]],
) -> None:
    """Write each season in ``columns_by_season`` as gzipped CSV with its columns, overwriting its partition.

    Missing values are written as ``NA``. Large seasons are spread across multiple files because
    gzip is not splittable.
    """
    plays_df = plays_df.withColumns(
        {
            name: finite(name)
            for name, data_type in plays_df.dtypes
            if data_type == "double"
        }
    )

    def write_seasons(columns: Sequence[str], seasons: list[int]) -> None:
        (
            plays_df.filter(F.col("season").isin(seasons))
            .select(*columns, F.col("season").alias(_SEASON_PARTITION_COLUMN))
            .hint("rebalance", _SEASON_PARTITION_COLUMN)
            .write.partitionBy(_SEASON_PARTITION_COLUMN)
            .mode("overwrite")
            .options(
                **_CSV_OPTIONS,
                **_FAST_GZIP_OPTIONS,
                nullValue=MISSING,
                partitionOverwriteMode="dynamic",
            )
            .csv(archive_dir)
        )

    run_concurrently(
        plays_df.sparkSession,
        [
            partial(write_seasons, *group)
            for group in _group_seasons_by_layout(columns_by_season).items()
        ],
    )


def read_season_files(
    spark: SparkSession,
    path_pattern: str,
    seasons: Iterable[int],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Read one CSV file or directory per season and union them by column name into the given schema.

    ``path_pattern`` contains a ``{season}`` placeholder. Columns missing from a season are read as null,
    as are empty and ``NA`` fields. Columns not in ``column_types`` are never parsed, and seasons without
    files are skipped. The job fails if the files within a season have inconsistent headers.
    """
    paths = {
        season: path_pattern.replace("{season}", str(season)) for season in seasons
    }
    paths = {
        season: path for season, path in paths.items() if Location(spark, path).exists()
    }
    headers = run_concurrently(
        spark, [partial(_read_header, spark, path) for path in paths.values()]
    )
    columns_by_season = {
        season: header for season, header in zip(paths, headers) if header
    }

    def read_seasons(columns: Sequence[str], seasons: list[int]) -> DataFrame:
        reader = spark.read.schema(
            to_ddl({name: column_types.get(name, "string") for name in columns})
        )
        return reader.options(
            **_CSV_OPTIONS, nullValue=MISSING, emptyValue=MISSING
        ).csv([paths[s] for s in seasons])

    dfs = [
        read_seasons(*group)
        for group in _group_seasons_by_layout(columns_by_season).items()
    ]
    return union_by_name([create_empty_df(spark, to_ddl(column_types)), *dfs]).select(
        *column_types
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_row = spark.read.text(path).first()
    return next(csv.reader([first_row.value])) if first_row else []


def _group_seasons_by_layout(
    columns_by_season: Mapping[int, Sequence[str]],
) -> dict[tuple[str, ...], list[int]]:
    seasons_by_layout = defaultdict(list)
    for season, columns in columns_by_season.items():
        seasons_by_layout[tuple(columns)].append(season)
    return seasons_by_layout
