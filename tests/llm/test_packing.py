from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest

from hashmark.llm.packing import pack_mixture
from hashmark.llm.scratch import ScratchSpace
from hashmark.runtime import ensure_shared_dir
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    encode_texts,
    get_tokenizer_path,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def collect_packed_sequences(docs_df, **settings) -> list:
    return (
        pack_mixture(docs_df, get_tokenizer_path(VOCABULARY_FILE), 0, **settings)
        .orderBy("sequence_id")
        .collect()
    )


def reference_round_robin(
    totals: dict[str, int], quanta: dict[str, float]
) -> list[str]:
    """Return the source of each token under a sequential deficit round-robin scheduler."""
    remaining = dict(totals)
    deficits = dict.fromkeys(totals, 0.0)
    schedule = []
    while any(remaining.values()):
        for source in sorted(totals, key=totals.get, reverse=True):
            deficits[source] += quanta[source]
            num_tokens = min(int(deficits[source]), remaining[source])
            deficits[source] -= num_tokens
            remaining[source] -= num_tokens
            schedule += [source] * num_tokens
    return schedule


@pytest.mark.parametrize(
    "settings", [{}, {"length": 100, "partition_tokens": 7000, "max_queues": 1}]
)
def test_every_token_is_packed_exactly_once(awkward, awkward_rows, settings):
    sequences = collect_packed_sequences(awkward, **settings)
    length = settings.get("length", 1024)
    actual = Counter()
    for sequence_id, sequence in enumerate(sequences):
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        assert (sequence.sequence_id, len(ids)) == (sequence_id, length)
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            piece_tokens = enumerate(ids[piece.offset : offset], piece.start)
            actual.update(
                (piece.doc_id, piece.source, piece.doc_tokens, *token)
                for token in piece_tokens
            )
        assert offset == sequence.n_tokens and (
            offset == length or sequence is sequences[-1]
        )
    expected = zip(
        awkward_rows, encode_texts(VOCABULARY_FILE, [row[1] for row in awkward_rows], 0)
    )
    assert actual == Counter(
        (row[0], row[2], len(ids), *token)
        for row, ids in expected
        for token in enumerate(ids)
    )


def test_deficits_carry_across_sequences_and_partitions(spark):
    rng = Random(4)
    rows = [
        (doc_id, generate_text(rng, 40), "web" if doc_id % 3 else "books")
        for doc_id in range(45)
    ]
    rows.append((99, "a b c d e f", "code"))
    quanta = {"web": 40.25, "books": 23.5, "code": 0.25}
    sequences = collect_packed_sequences(
        create_documents_df(spark, rows),
        weights=quanta,
        length=64,
        partition_tokens=200,
    )
    sources_by_sequence = [
        [piece.source for piece in sequence.pieces for _ in range(piece.length)]
        for sequence in sequences
    ]
    token_sources = sum(sources_by_sequence, [])
    assert token_sources == reference_round_robin(Counter(token_sources), quanta)
    assert all(
        abs(sources.count(source) - quantum) < 3
        for sources in sources_by_sequence[:25]
        for source, quantum in quanta.items()
    )


def test_deficits_are_tracked_per_source_with_many_sources(spark):
    rng = Random(19)
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 12)), f"host{doc_id % 400:03}")
        for doc_id in range(800)
    ]
    sequences = collect_packed_sequences(
        create_documents_df(spark, rows), length=512, partition_tokens=1600
    )
    token_sources = [
        piece.source
        for sequence in sequences
        for piece in sequence.pieces
        for _ in range(piece.length)
    ]
    totals = Counter(sorted(token_sources))
    quanta = {
        source: round(total / len(token_sources) * 512 * 2**32) / 2**32
        for source, total in totals.items()
    }
    assert len(totals) == 400 and token_sources == reference_round_robin(totals, quanta)


def test_partition_count_does_not_affect_output_or_driver_collect_size(
    spark, monkeypatch
):
    rng, collected = Random(26), []
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, generate_text(rng, 30), ("web", "books", None)[doc_id % 3])
            for doc_id in range(60)
        ],
    )
    settings = {"weights": {"web": 1, "books": 1e-7, None: 0.1}, "length": 16}
    expected = collect_packed_sequences(docs_df, **settings)
    original_collect = type(docs_df).collect
    monkeypatch.setattr(
        type(docs_df),
        "collect",
        lambda df: collected.append(rows := original_collect(df)) or rows,
    )
    tables_before = set(Path(ensure_shared_dir(spark)).glob("output-*"))
    with ScratchSpace(spark) as scratch:
        assert (
            collect_packed_sequences(
                docs_df, partition_tokens=16, scratch=scratch, **settings
            )
            == expected
        )
    assert len(expected) > 200 and max(map(len, collected[:-1])) <= 3
    assert set(Path(ensure_shared_dir(spark)).glob("output-*")) == tables_before


@pytest.mark.parametrize("text, size", [("a b c", 4), ("a b", 1024)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, text, size):
    assert [
        len(sequence.input_ids) // 4
        for sequence in collect_packed_sequences(
            create_documents_df(spark, [(1, text)])
        )
    ] == [size]


def test_empty_input(no_documents):
    assert collect_packed_sequences(no_documents) == []
