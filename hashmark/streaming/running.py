"""Helpers for running a streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.outputs import Outputs
from hashmark.runtime import materialize, create_empty_df


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely. Otherwise it stops after
    processing all available data. ``files_per_batch`` limits each micro-batch, not the total input.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    outputs: Outputs,
    name: str,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``write_batch``, checkpointing under ``name`` in the output directory."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if mode != "append":
            # A stateful aggregation must update its state only once, however often ``write_batch`` reads the batch.
            batch_df = materialize(batch_df)
        # The streaming session may have AQE disabled. The union rebinds the batch to the job's session.
        write_batch(create_empty_df(outputs.spark, batch_df.schema).union(batch_df))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", outputs.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
