from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm import counting
from hashmark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    minimum_spanning_forest,
)
from hashmark.llm.scratch import ScratchSpace
from hashmark.llm.words import split_words
from hashmark.runtime import run_concurrently, ensure_shared_dir
from tests.llm.corpora import create_documents_df, generate_text


def test_connected_components_on_long_path_and_large_star_graphs(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = Random(12).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (9999, leaf) for leaf in range(1000, 3000)
    ]
    with ScratchSpace(spark) as scratch:
        actual = dict(
            connected_components(
                scratch, spark.createDataFrame(edges, EDGE_SCHEMA)
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [9999, *range(1001, 3000)], 1000
    )


def collect_word_counts(
    spark, rows: list[tuple], num_partitions: int = 3
) -> set[tuple[str, int]]:
    def attach_counts(batch: pa.RecordBatch, counts) -> pa.RecordBatch:
        words = split_words(batch["text"])
        return pa.record_batch(
            {"word": words.vocabulary.take(words.codes), "total": counts}
        )

    def extract_keys(batch: pa.RecordBatch):
        return split_words(batch["text"]).hashes()

    with ScratchSpace(spark) as scratch:
        texts_df = create_documents_df(spark, rows, num_partitions).select("text")
        counts_df = counting.map_with_counts(
            scratch,
            texts_df,
            extract_keys,
            attach_counts,
            "word string, total long",
            bytes_per_key=6,
        )
        return set(map(tuple, counts_df.distinct().collect()))


@pytest.mark.parametrize(
    "fan_out", [1024, 4, 3], ids=["one hop", "two hops", "three hops"]
)
def test_every_batch_receives_global_counts(spark, monkeypatch, fan_out):
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", 2000)
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    rows = [(doc_id, generate_text(Random(doc_id), 80)) for doc_id in range(30)] + [
        (30, "x " * 70_000),
        (31, ""),
    ]
    expected = Counter(word for _, text in rows for word in text.split())
    assert collect_word_counts(spark, rows) == {
        (word, min(count, counting.MAX_COUNT)) for word, count in expected.items()
    }


def test_message_count_scales_linearly_with_corpus_size(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    monkeypatch.setattr(counting, "KEYS_PER_RANGE", 200)
    monkeypatch.setattr(counting, "FAN_OUT", 16)
    original_exchange = counting._exchange
    message_counts = Counter()

    def spy_exchange(*args):
        replies_df = original_exchange(*args)
        message_counts[num_docs] += replies_df.count()
        return replies_df

    monkeypatch.setattr(counting, "_exchange", spy_exchange)
    for num_docs in (50, 200):
        collect_word_counts(
            spark,
            [
                (doc_id, generate_text(Random(doc_id), 200))
                for doc_id in range(num_docs)
            ],
        )
    # An all-to-all exchange between batches and key ranges would need over 20,000 messages for the larger corpus.
    assert all(
        count < 2 * 16 * 1.2 * num_docs for num_docs, count in message_counts.items()
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 25), st.integers(0, 25)).filter(
            lambda edge: edge[0] != edge[1]
        )
    )
)
def test_spanning_forest_keeps_only_edges_that_merge_components(edges):
    labels, expected = list(range(26)), []
    for a, b in edges:
        expected.append(labels[a] != labels[b])
        labels = [labels[a] if label == labels[b] else label for label in labels]
    assert (
        minimum_spanning_forest(np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_concurrent_writes_preserve_session_config(spark):
    initial_conf = spark.conf.getAll
    with ScratchSpace(spark) as scratch:
        scratch.store(spark.range(1))
        conf_after_first_write = spark.conf.getAll
        run_concurrently(
            spark,
            [partial(scratch.store, spark.range(10**power)) for power in range(6)],
        )
    assert (
        spark.conf.getAll == conf_after_first_write
        and initial_conf.items() <= conf_after_first_write.items()
    )


def test_scratch_tables_are_removed_on_exit(spark):
    paths_before = set(Path(ensure_shared_dir(spark)).iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert set(Path(ensure_shared_dir(spark)).iterdir()) == paths_before
