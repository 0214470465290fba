"""Test that tasks use little memory beyond their input, regardless of batch size."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable
from random import Random

import numpy as np
import pyarrow as pa

from hashmark.llm import vectors
from hashmark.llm.alignment import _count_pairs
from hashmark.llm.subword_model import build_ngram_bags
from tests.llm.corpora import generate_text


def measure_peak_memory[Result](func: Callable[[], Result]) -> tuple[Result, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_count_pairs_processes_large_batch_in_chunks():
    ids = [np.arange(500, dtype="<u4").tobytes()] * 10_000
    last_flags = [b"\x01" * 500] * 10_000
    batch = pa.record_batch(
        {"a_ids": ids, "b_ids": ids, "a_last": last_flags, "b_last": last_flags}
    )
    counts, peak_bytes = measure_peak_memory(
        lambda: pa.Table.from_batches(list(_count_pairs([batch])))
    )
    assert (
        counts.group_by("pair").aggregate([("count", "sum")])["count_sum"].to_pylist()
        == [10_000] * 500
    )
    assert peak_bytes < batch.nbytes / 2


def test_ngram_bag_compression_saves_memory_and_round_trips():
    bags = build_ngram_bags(
        pa.array([generate_text(Random(seed), 300) for seed in range(64)])
    )
    tracemalloc.start()
    decompress, (retained_bytes, _) = bags.compressed(), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_equal(vars(decompress()), vars(bags))
    assert retained_bytes < 0.6 * sum(array.nbytes for array in vars(bags).values())


def test_memory_is_released_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(vectors, "release_memory", lambda: events.append("released"))
    for chunk in vectors.split_batches_by_bytes(
        [pa.record_batch({"text": ["ab", "cd"]})] * 2, max_bytes=2
    ):
        events += chunk["text"].to_pylist()
    assert events == ["ab", "cd", "released"] * 2
