"""Helpers for keying documents and joining operator results back to their rows.

A document is identified by its ``doc_id`` together with its text, so results join to the correct row
even when ids are null or duplicated. Rows with the same id and text are one document and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.vectors import split_batches_by_bytes
from hashmark.operators.joins import broadcast_if_small, left_join_lookup


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias("text")


DOC_KEY_FIELD = "doc struct<doc_id: long, text_hash: long>"


def doc_key() -> Column:
    """Build the ``doc`` join key. Wrapping the id in a struct makes joins null-safe."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and ``text``, replacing invalid UTF-8."""
    return docs.select(doc_key(), F.make_valid_utf8(text_or_empty()).alias("text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``results``, which has at most one row per ``doc`` key.

    The struct prevents column name collisions. The texts are shuffled only if ``results``, which should be
    materialised, is too large to broadcast.
    """
    return left_join_lookup(
        docs.select(doc_key(), F.struct("*").alias("row")),
        broadcast_if_small(results),
        ["doc"],
    )


def restore_doc_columns(joined: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the original columns from the output of ``join_doc_results``, adding or replacing ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def score_texts(
    score_fn: Callable[[pa.Array], np.ndarray], column: str = "text"
) -> Column:
    """Score each full text with an Arrow UDF that passes ``score_fn`` a few megabytes of texts at a time."""

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_bytes([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.empty(0), *(score_fn(chunk["text"]) for chunk in chunks)]
            )
        )

    return F.arrow_udf(score_batch, "double")(F.make_valid_utf8(text_or_empty(column)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
