from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import jobs
from hashmark.llm.bwt import bounded_lcp, build_suffix_array
from hashmark.llm.repeats import remove_repeated_spans
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text


def brute_force_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        results[
            row[0],
            len(text),
            spans,
            bytes(byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat),
        ] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 257]), max_size=120), st.integers(1, 12))
def test_bounded_lcp_is_exact_up_to_limit(text, limit):
    text = [*text, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        0,
    ]
    assert bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


def test_matches_brute_force_on_edge_cases(awkward, awkward_rows):
    assert collect_results(remove_repeated_spans(awkward)) == brute_force_repeats(
        awkward_rows, 400
    )


@pytest.mark.parametrize("length", [9, 70])
def test_finds_all_repeats_when_anchors_are_split(spark, length):
    rng = Random(3)
    passage = generate_text(rng, 14)
    variants = [
        replace_random_words(rng, passage, rng.randint(0, 2)) for _ in range(200)
    ]
    texts = [
        f"{generate_text(rng, 6)} {variant} {generate_text(rng, 6)}"
        for variant in variants
    ]
    texts += [
        "a" * 3000,
        passage[:length],
        passage[: length - 1],
        "".join(rng.choices("xy", k=2000)),
    ]
    rows = list(enumerate(texts))
    assert collect_results(
        remove_repeated_spans(create_documents_df(spark, rows), length, shard_bytes=400)
    ) == brute_force_repeats(rows, length)


def test_empty_table(no_documents):
    assert remove_repeated_spans(no_documents).count() == 0


def test_job_flags_repeats_and_decodes_remaining_text(spark, tmp_path):
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    passage = generate_text(Random(31), 90)
    rows = [(1, f"1{passage}é"), (2, f"2{passage}è"), (3, "own"), (4, None)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = (
        jobs.repeated_span_removal(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("has_repeats", "kept_text")
    )
    assert report_df.collect() == [
        (True, "1\ufffd"),
        (True, "2\ufffd"),
        (False, "own"),
        (False, ""),
    ]
