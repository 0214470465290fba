"""Sharded model training on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.documents import doc_id, text_or_empty
from hashmark.llm.scratch import ScratchSpace
from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    release_memory,
)

MAX_EXAMPLES = 20_000
SHARD_BYTES = 12 * 1024**2

Model = TypeVar("Model", bound=tuple)

_PARAMS_PER_SLICE = 2**14


def fit_in_shards(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    train: Callable[[pa.Array, np.ndarray], Model],
    max_examples: int,
) -> Model:
    """Run ``train(texts, labels)`` on shards of the examples in parallel and average the models (Zinkevich, 2010).

    Examples are the full texts of at most ``max_examples`` documents whose ``label_col`` is 0 or 1, sampled by a hash
    of their ids. Null ids and labels are skipped. An id with several texts uses the lexicographically smallest, and
    examples are deduplicated by text and label. The result does not depend on input partitioning, and only the
    averaged model is collected to the driver.

    Args:
        train: returns a named tuple of fixed-shape float32 arrays, using the same initialisation in every shard.
    """
    valid_labels = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    texts = docs.select(doc_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    untrained = train(pa.array([], pa.string()), np.empty(0, np.int32))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        release_memory()
        model = train(shard["text"].combine_chunks(), shard["label"].to_numpy())
        release_memory()
        params = np.concatenate([values.ravel() for values in model])
        starts = np.arange(0, len(params), _PARAMS_PER_SLICE)
        slices = binary_array(params, np.append(starts, len(params)))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "start": starts,
                "numbers": slices,
            }
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(
            texts.select(F.make_valid_utf8("text").alias("text"), "label").distinct()
        )
        num_shards = (
            examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // SHARD_BYTES + 1
        examples = examples.withColumn("order", F.xxhash64("text", "label"))
        examples = examples.withColumn(
            "shard", F.pmod("order", F.lit(num_shards))
        ).groupBy("shard")
        shard_params = examples.applyInArrow(
            train_shard, "shard long, start long, numbers binary"
        )
        mean_params = (
            shard_params.groupBy("start")
            .applyInArrow(_average_slices, "start long, numbers binary")
            .toArrow()
        )
    if not mean_params.num_rows:
        return untrained
    slices = (
        np.frombuffer(mean_params["numbers"][row].as_buffer(), np.float32)
        for row in np.argsort(mean_params["start"])
    )
    arrays = np.split(
        np.concatenate(list(slices)),
        sizes_to_offsets([values.size for values in untrained])[1:-1],
    )
    return untrained._make(
        values.reshape(template.shape) for values, template in zip(arrays, untrained)
    )


def _average_slices(slices: pa.Table) -> pa.Table:
    params = flatten_bytes(slices.sort_by("shard")["numbers"].combine_chunks())[0].view(
        np.float32
    )
    mean = params.reshape(slices.num_rows, -1).mean(axis=0)
    return pa.table({"start": slices["start"][:1], "numbers": [mean.tobytes()]})
