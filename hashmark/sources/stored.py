"""Parquet output tables with idempotent writes that are safe to retry after a failure.

Overwrites are written in full to a staging directory next to the table, then published by moving the files.
A failure before publishing leaves the table unchanged. An interrupted publish is completed by the next read or write.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.joins import broadcast_if_small, split_by_keys
from hashmark.runtime import materialize, create_empty_df, run_concurrently
from hashmark.sources.files import Location, UniqueDirectory

# Table readers ignore paths that start with an underscore.
_CREATED_MARKER = "_CREATED"
_STAGING_DIR = "_stages"

# Progress markers in a staging directory, in order: data fully staged, target truncated, files moved.
_PLAN_FILE = "_PLAN"
_EMPTIED_MARKER = "_EMPTIED"
_PUBLISHED_MARKER = "_PUBLISHED"

PartitionValues = Collection[int | str]


class StoredTable:
    """A single-writer plain Parquet table, optionally partitioned by one column.

    ``key`` uniquely identifies a row and is required for appends and merges.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str] = (),
        partition: str | None = None,
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self.partition = partition
        self._columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        parent_dir, table_name = location.path.rsplit("/", 1)
        self._stages = Location(self.spark, f"{parent_dir}/{_STAGING_DIR}/{table_name}")

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the table, which is empty until first written. If given, only ``partitions`` have their files listed."""
        self._publish_stopped_writes()
        if partitions is None:
            directories = [self.location] if self.location.exists() else []
        else:
            directories = self._partition_folders(partitions)
        if not directories:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*(directory.path for directory in directories)).select(
            *self._columns
        )

    def read_near(self, df: DataFrame, column: str) -> DataFrame:
        """Read the rows within the min/max range of ``column`` in ``df``, which lets Spark skip whole files.

        If ``df`` has the partition column, the read is also pruned to its partitions.
        """
        min_value, max_value = df.agg(F.min(column), F.max(column)).first()
        partitions = (
            self._partition_values(df) if self.partition in df.columns else None
        )
        return self.read(partitions).filter(F.col(column).between(min_value, max_value))

    def read_matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Semi-join the table with the materialized ``df`` on ``join_keys``, pruning partitions as in ``read_near``.

        A small ``df`` is broadcast, so unmatched rows are dropped during the scan and never shuffled.
        """
        if not self.location.exists():
            return self.read()
        return self.read_near(df, join_keys[0]).join(
            broadcast_if_small(df.select(*join_keys)), list(join_keys), "semi"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._swap(self._balanced(df))

    def create_once(self, df: DataFrame, balanced: bool = False) -> None:
        """Initialize the table with ``df``, unless a previous run completed the initial load.

        Set ``balanced`` to skip the shuffle if tasks are already evenly sized and each writes few table partitions.
        """
        created_marker = self.location / _CREATED_MARKER
        if not created_marker.exists():
            self._swap(df if balanced else self._balanced(df))
            created_marker.write_note()

    def replace_partitions(self, df: DataFrame, partitions: PartitionValues) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        self._swap(df, partitions)

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and append the rows whose keys are not already in the table.

        Keys are checked against the table itself, so duplicates are dropped however late they arrive,
        and a partial append can be completed by retrying it.
        """
        new_df = df.dropDuplicates(self.key)
        if self.location.exists():
            new_df = materialize(new_df)
            new_df = new_df.join(self.read_matching(new_df, self.key), self.key, "anti")
        self._writer(self._balanced(new_df)).mode("append").parquet(self.location.path)

    def merge(
        self,
        changes_df: DataFrame,
        delete: Column | None = None,
        commit_marker: Location | None = None,
    ) -> None:
        """Upsert rows by key, or delete them where the ``delete`` condition is true.

        The key must include the partition column. Only affected partitions are rewritten, once each.
        ``changes_df`` is read several times, so materialize it first. ``commit_marker`` is written when the
        changes are published, even if a later run completes the publish.
        """
        if self.partition not in self.key:
            raise ValueError("a merge needs a key that includes the partition column")
        if affected_partitions := self._partition_values(changes_df):
            upserts_df = self._balanced(
                changes_df if delete is None else changes_df.filter(~delete)
            )
            _, unchanged_df = split_by_keys(
                self.read(affected_partitions), changes_df.select(*self.key)
            )
            self._swap(
                unchanged_df.unionByName(upserts_df), affected_partitions, commit_marker
            )

    def _swap(
        self,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        commit_marker: Location | None = None,
    ) -> None:
        """Stage ``df`` and publish it, overwriting the given partitions or the entire table."""
        self._publish_stopped_writes()
        staging_dir = UniqueDirectory(self._stages)
        self._writer(df).parquet(staging_dir.path)
        plan = {
            "partitions": None if partitions is None else list(partitions),
            "receipt": commit_marker and commit_marker.path,
        }
        (staging_dir / _PLAN_FILE).write_note(json.dumps(plan))
        self._publish(staging_dir)
        staging_dir.remove(first=_PLAN_FILE)

    def _publish(self, staging_dir: Location) -> None:
        plan = json.loads((staging_dir / _PLAN_FILE).read_note())
        if not (staging_dir / _EMPTIED_MARKER).exists():
            target_dirs = (
                [self.location]
                if plan["partitions"] is None
                else self._partition_folders(plan["partitions"])
            )
            run_concurrently(
                self.spark,
                [
                    partial(self._empty, directory)
                    for directory in target_dirs
                    if directory.exists()
                ],
            )
            (staging_dir / _EMPTIED_MARKER).write_note()
        staging_dir.move_data_to(self.location)
        if (
            plan["receipt"]
            and not (commit_marker := Location(self.spark, plan["receipt"])).exists()
        ):
            commit_marker.write_note()

    def _empty(self, directory: Location) -> None:
        """Truncate the table or a single partition by overwriting it with an empty DataFrame."""
        empty_df = create_empty_df(self.spark, self.schema)
        writer = (
            self._writer(empty_df)
            if directory is self.location
            else empty_df.drop(self.partition).write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            directory.path
        )

    def _publish_stopped_writes(self) -> None:
        for staging_dir in (self._stages / name for name in self._stages.names()):
            if (staging_dir / _PLAN_FILE).exists() and not (
                staging_dir / _PUBLISHED_MARKER
            ).exists():
                self._publish(staging_dir)
                # Another run created this staging directory, so mark it as published instead of deleting it.
                (staging_dir / _PUBLISHED_MARKER).write_note()

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition is written by one task and large ones are split across tasks."""
        df = df.select(*self._columns)
        return df.hint("rebalance", self.partition) if self.partition else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.select(*self._columns).write
        return writer.partitionBy(self.partition) if self.partition else writer

    def _partition_values(self, df: DataFrame) -> list[int | str]:
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def _partition_folders(self, partitions: PartitionValues) -> list[Location]:
        dir_names = {f"{self.partition}={value}" for value in partitions}
        return [
            self.location / name
            for name in self.location.names()
            if unquote(name) in dir_names
        ]
