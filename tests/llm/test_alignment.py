from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hashmark.llm import jobs
from hashmark.llm.alignment import (
    align_tokens,
    count_links,
    describe_alignments,
    assign_token_groups,
)
from hashmark.llm.vocabularies import JointEncoder, Vocabulary
from tests.llm.corpora import create_documents_df, get_tokenizer_path

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


def get_vocabulary_paths() -> list[str]:
    return [get_tokenizer_path(name) for name in jobs.ALIGNED_VOCABULARIES]


@cache
def plain_tokenizers() -> tuple:
    a_path, b_path = get_vocabulary_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def reference_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and group the token ids at shared byte boundaries."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = plain_tokenizers()
    token_ids = a_tokenizer.encode(
        " " + text, add_special_tokens=False
    ).ids, b_tokenizer.encode(text)
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, a_tokenizer.id_to_token(token_id)))
        for token_id in token_ids[0]
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )
        for piece in map(b_tokenizer.id_to_piece, token_ids[1])
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {offset: i for i, offset in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a_bytes, b_bytes)
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (
            token_ids[0][a_index[start] : a_index[end]],
            token_ids[1][b_index[start] : b_index[end]],
        )
        for start, end in spans
    ]


def brute_force_alignment(rows: list[tuple]) -> Counter:
    alignments = [reference_token_groups(row[1]) for row in rows]
    max_counts = defaultdict(int)
    expected_rows = Counter()
    link_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row, groups in zip(rows, alignments):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        expected_rows[
            row[0],
            *token_counts,
            len(groups),
            len(links),
            n_best,
            sum(map(link_counts.get, links)),
            digest,
        ] += 1
    return expected_rows


@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_group_label_counts_preceding_shared_boundaries(a_boundaries, b_boundaries):
    offsets = [
        sorted({0, *boundaries, 60}) for boundaries in (a_boundaries, b_boundaries)
    ]
    expected = [
        [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in side_offsets[1:]
        ]
        for side_offsets in offsets
    ]
    assert [
        labels.tolist() for labels in assign_token_groups(*map(np.diff, offsets))
    ] == expected


def test_long_chain_of_staggered_tokens_forms_one_group():
    labels = assign_token_groups(np.full(200_000, 2), np.array([1, *[2] * 199_999, 1]))
    assert not labels[0].any() and not labels[1].any()


def test_edge_case_texts_match_reference_alignment(spark, awkward_rows, tmp_path):
    rng = Random(21)
    fragments = [
        *" \n\t\r\xa0 　\x85\x00\x1c.,!'#é漢😀07",
        "  ",
        "the",
        "'s",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rows = [
        (1000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 20))))
        for i in range(2000)
    ]
    rows += [
        *awkward_rows,
        (5000, "a ▁ comes back as a space"),
        (5001, " " * 70),
        (5002, "x" * 9000),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = Counter(map(tuple, jobs.token_alignment(spark, str(tmp_path)).collect()))
    assert (
        actual == brute_force_alignment(rows)
        and actual[5000, 0, 0, 0, 0, 0, 0, ""] == 1
    )


def test_sample_data_matches_reference_alignment(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert Counter(
        map(tuple, jobs.token_alignment(spark, sample_dir).collect())
    ) == brute_force_alignment(rows)


def test_scores_links_using_counts_from_another_corpus(spark):
    reference_df, new_df = (
        align_tokens(create_documents_df(spark, [(1, text)]), *get_vocabulary_paths())
        for text in ("the the", "the dog")
    )
    summary = describe_alignments(new_df, count_links(reference_df)).first()
    assert (summary.n_links, summary.n_best, summary.count_sum) == (2, 1, 2)


def test_context_dependent_vocabulary_encodes_full_texts():
    base_vocabulary = Vocabulary.parse(Path(get_vocabulary_paths()[0]).read_bytes())

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            sum(base_vocabulary.ids_of(list(text) if len(text) > 12 else [text]), [])
            for text in texts
        ]

    context_dependent_vocabulary = Vocabulary(base_vocabulary.tokens, encode_batch)
    texts = pa.array([b" a text of several words", b""])
    assert JointEncoder([context_dependent_vocabulary]).encode(texts) == [
        context_dependent_vocabulary.spell(texts)
    ]


def test_handles_empty_table_and_all_empty_texts(spark, tmp_path):
    for name, rows in {"none": [], "empty": [(1, None), (2, "")]}.items():
        create_documents_df(spark, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        assert Counter(
            map(tuple, jobs.token_alignment(spark, f"{tmp_path}/{name}").collect())
        ) == brute_force_alignment(rows)
