"""Truncate lineage by materialising DataFrames as Parquet tables in the cluster's shared directory."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hashmark.runtime import resolve_output_dir, ensure_shared_dir
from hashmark.sources.files import Location, UniqueDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_settings_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new table, by default in the shared directory, and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark, path)
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-scoped, so with concurrent writes the last one to finish restores the original value.
    """
    with _settings_lock:
        previous_values = _saved_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())


class ScratchSpace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = UniqueDirectory(Location(spark, ensure_shared_dir(spark)))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a temporary table that is valid until the ``with`` block exits."""
        return store(df, f"{self._folder.path}/{uuid.uuid4().hex}")
