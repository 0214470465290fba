"""Helpers for session configuration, checkpointing and concurrent Spark jobs."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashmark.functions.calendar import FIRST_SEASON, LAST_SEASON

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
FIRST_SEASON_KEY = "spark.hashmark.firstSeason"
LAST_SEASON_KEY = "spark.hashmark.lastSeason"
MAX_CONCURRENT_JOBS = 8

# Recommended defaults. They only affect performance and housekeeping, never results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    app_name: str = "hashmark", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_configured_seasons(spark: SparkSession) -> range:
    """Return the range of seasons to process from the session config, defaulting to 2000 through 2022."""
    first_season = int(spark.conf.get(FIRST_SEASON_KEY, str(FIRST_SEASON)))
    last_season = int(spark.conf.get(LAST_SEASON_KEY, str(LAST_SEASON)))
    if last_season < first_season:
        raise ValueError(
            f"the last season, {last_season}, is before the first, {first_season}"
        )
    return range(first_season, last_season + 1)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if none is set.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hashmark-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{ensure_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` into a reliable checkpoint that survives executor loss."""
    ensure_shared_dir(df.sparkSession)
    # New column references avoid ambiguous self-joins between the result and its inputs.
    return df.toDF(*df.columns).checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_num_tasks(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Estimate the task count for expensive per-row work: at least one per core, scaling with the row count."""
    return max(spark.sparkContext.defaultParallelism, num_rows // rows_per_task)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
