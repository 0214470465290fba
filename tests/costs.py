"""Helpers for measuring shuffle cost in the local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result and the total size of the shuffle files it wrote."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(str(local_dir)) for local_dir in disk_block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    total_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return result, total_bytes
