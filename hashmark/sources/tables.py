"""Batch and streaming readers for the Parquet source tables, with schema validation."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hashmark.sources.files import Location
from hashmark.sources.schemas import SourceTable, to_ddl


class SourceError(ValueError):
    """Raised when a source violates its declared schema or key constraint."""


def read_table(spark: SparkSession, data_dir: str, source: SourceTable) -> DataFrame:
    """Read the declared columns from the file or directory at ``<data_dir>/<name>.parquet``.

    Raises:
        SourceError: if a column is missing or has the wrong type. Without this check, Spark would
            fill a missing column with nulls and the job would produce an empty result instead of failing.
    """
    path = f"{data_dir}/{source.name}.parquet"
    _validate_schema(spark.read.parquet(path), source)
    return spark.read.schema(to_ddl(source.columns)).parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    source: SourceTable,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source table as a Parquet file stream. The directory may initially be empty."""
    table_path = Location(spark, f"{data_dir}/{source.name}.parquet")
    try:
        _validate_schema(spark.read.parquet(table_path.path), source)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(to_ddl(source.columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    return reader.parquet(
        table_path.path
        if table_path.is_folder()
        else f"{data_dir}/{{{source.name}.parquet}}"
    )


def check_unique_key(df: DataFrame, source: SourceTable) -> None:
    """Raise ``SourceError`` if ``df`` has duplicate values for the source's key."""
    duplicate_key = df.groupBy(*source.key).count().filter("count > 1").first()
    if duplicate_key:
        raise SourceError(
            f"{source.name}: different rows share a key, such as {duplicate_key.asDict()}"
        )


def _validate_schema(df: DataFrame, source: SourceTable) -> None:
    # The inferred timestamp type varies by session; either type can be read with the declared schema.
    actual_types = {
        name: "timestamp_ntz" if data_type == "timestamp" else data_type
        for name, data_type in df.dtypes
    }
    errors = [
        (
            f"{name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in source.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SourceError(f"{source.name}: {'; '.join(errors)}")
