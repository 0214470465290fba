"""A run's output directory, and write operations shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.dataset import Dataset
from hashmark.plans.features import FEATURE_COLUMNS, detect_feature_changes
from hashmark.plans.games import GAME_KEY, GAME_SORT_COLUMNS, get_invalid_schedule_rows
from hashmark.runtime import materialize, resolve_output_dir, run_concurrently
from hashmark.sources.csv_files import read_feature_csv, write_feature_csv
from hashmark.sources.files import Location
from hashmark.sources.runs import Run
from hashmark.sources.stored import StoredTable

FEATURE_EXPORT = "game_features_csv"
PLAY_ARCHIVE = "play_archive"


class Outputs:
    """Stores a run's results in ``output_dir``, or by default in a new directory under the cluster's shared directory.

    Each output is written to a named subdirectory. The root directory is never overwritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition: str | None = None,
    ) -> StoredTable:
        """Return a handle to a Parquet table, which may not exist yet."""
        return StoredTable(
            Location(self.spark, self.path(name)), schema, key, partition
        )

    def write(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, df.schema, partition=partition)
        table.replace(df)
        return table.read()

    def run(self, name: str) -> Run:
        """Return the named task's interrupted run if there is one, otherwise a new run."""
        return Run(Location(self.spark, self.path(f"_runs/{name}")))

    def quarantine_schedule(self, dataset: Dataset) -> None:
        """Write schedule rows with invalid week labels to a quarantine table for inspection."""
        self.write(
            "quarantine/game_schedule",
            get_invalid_schedule_rows(dataset.schedule, dataset.seasons.start),
        )

    def export_features(self, dataset: Dataset) -> DataFrame:
        """Overwrite the CSV export of the game features and read it back."""
        path = self.path(FEATURE_EXPORT)
        tasks = [
            lambda: self.quarantine_schedule(dataset),
            lambda: write_feature_csv(dataset.features, path, GAME_SORT_COLUMNS),
        ]
        run_concurrently(self.spark, tasks)
        return read_feature_csv(self.spark, path, FEATURE_COLUMNS)

    def refresh_features(self, new_features: DataFrame) -> DataFrame:
        """Sync the stored game feature table to ``new_features`` and return it with each game's ``change_type``.

        Only changed season partitions are rewritten. A retry gives the same change types as an uninterrupted run.
        """
        schema = StructType(list(new_features.schema)).add("change_type", "string")
        table = self.table(
            "game_features", schema, GAME_KEY, partition="schedule_season"
        )
        run = self.run("refresh")
        changes = detect_feature_changes(table.read(), new_features)
        merge_marker = run.receipt("merge")
        change_type = F.col("change_type")
        stored_type = F.col("stored.change_type")
        if merge_marker.exists():
            # This run already merged, so the stored change types are relative to the table as it was before the run.
            keep_stored_type = (change_type == "unchanged") | (
                (change_type == "updated") & (stored_type == "inserted")
            )
            changes = changes.withColumn(
                "change_type",
                F.when(keep_stored_type, stored_type).otherwise(change_type),
            )
        # A game changed by an earlier refresh is rewritten once more to reset its change type to unchanged.
        is_up_to_date = (change_type == "unchanged") & (stored_type == "unchanged")
        table.merge(
            materialize(changes.filter(~is_up_to_date).drop("stored")),
            change_type == "deleted",
            merge_marker,
        )
        run.finish()
        return table.read()
