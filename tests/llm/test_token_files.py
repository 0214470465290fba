from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from hashmark.llm import range_coder, tokenizing
from hashmark.llm.range_coder import (
    MAX_BLOCK_TOKENS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from hashmark.llm.token_files import read_token_files, write_token_files
from hashmark.llm.tokenizing import load_encoder
from tests.llm.corpora import id_order, encode_texts, get_tokenizer_path

VOCABULARY_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r.,!#'1aZs<é×Σ漢\u0301\xa0\u2003\u3000\x1c\x85",
    "  ",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_tokenizer(spark, name):
    encoder = load_encoder(spark, get_tokenizer_path(name), 2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.by_word
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS, rng.integers(20))) for _ in range(5000)]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=300),
        max_size=5,
    )
)
def test_blocks_round_trip(blocks):
    assert [
        ids.tolist()
        for ids in decode_blocks(encode_blocks([np.array(ids) for ids in blocks]))
    ] == blocks


def test_each_context_order_improves_compression_and_blocks_are_independent():
    rng = np.random.default_rng(1)
    size = MAX_BLOCK_TOKENS
    uniform = rng.integers(256, size=size)
    skewed = np.minimum(rng.geometric(0.5, size), 255)
    cyclic = np.resize(rng.permutation(256), size - 1)
    # Every second token ID is the same, so predicting the next one requires an order-2 context.
    interleaved = np.where(
        np.arange(size) % 2, 999, np.resize(np.repeat(rng.permutation(256), 2), size)
    )
    blocks = [
        uniform,
        skewed,
        cyclic,
        interleaved,
        np.append(np.zeros(size - 1, int), 7),
        np.array([5]),
    ]
    encoded = encode_blocks(blocks)
    assert [
        8 * len(block) / size < max_bits
        for block, max_bits in zip(encoded, (8.3, 2.2, 1.0, 1.5, 0.1))
    ] == [True] * 5
    assert all(
        np.array_equal(*pair)
        for pair in zip(decode_blocks(encoded[::-1]), blocks[::-1])
    )
    assert encode_blocks([cyclic]) == [encoded[2]]
    assert np.array_equal(decode_blocks([encoded[2]])[0], cyclic)


def test_corrupt_blocks_raise_or_decode_correctly():
    ids = np.random.default_rng(2).integers(50, size=60)
    (block,) = encode_blocks([ids])
    # Simulate corruption by flipping bits in each byte in turn and by truncating the block.
    corrupt_blocks = [
        block[:i] + bytes([block[i] ^ 0x55]) + block[i + 1 :] for i in range(len(block))
    ]
    corrupt_blocks += [block[:5], block[:-24]]
    n_detected = 0
    for corrupt_block in corrupt_blocks:
        try:
            assert np.array_equal(decode_blocks([corrupt_block])[0], ids)
        except CorruptBlockError:
            n_detected += 1
    assert n_detected >= len(corrupt_blocks) - 8


def test_files_contain_all_documents_in_id_order(
    spark, awkward, awkward_rows, tmp_path
):
    write_token_files(
        awkward, f"{tmp_path}/tokens", get_tokenizer_path(VOCABULARY_FILE), 2
    )
    rows = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    expected = zip(
        awkward_rows, encode_texts(VOCABULARY_FILE, [row[1] for row in awkward_rows], 2)
    )
    actual = Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows)
    assert actual == Counter((row[0], *ids) for row, ids in expected)
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in awkward_rows), key=id_order
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_empty_table(spark, no_documents, tmp_path):
    write_token_files(
        no_documents, f"{tmp_path}/tokens", get_tokenizer_path(VOCABULARY_FILE), 2
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_encoding_avoids_per_token_prediction_and_preserves_file_format(monkeypatch):
    blocks = [
        np.arange(size) ** 2 % 1009 % (size // 3 + 1)
        for size in [*range(1, 70), 4096, MAX_BLOCK_TOKENS]
    ]
    with monkeypatch.context() as patch:
        patch.delattr(range_coder._ContextModel, "predict")
        encoded = encode_blocks(blocks)
    assert zlib.crc32(b"".join(encoded)) == 0xCEB1B093
    assert all(
        np.array_equal(*pair)
        for pair in zip(decode_blocks(encoded), blocks, strict=True)
    )


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_alphabetic_words_bypass_full_tokenizer_and_are_cached(
    spark, monkeypatch, name
):
    encoder = load_encoder(spark, get_tokenizer_path(name), 2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = np.random.default_rng(3)
    letters = [*filter(str.isalpha, map(chr, [*range(128), *range(192, 256)]))]
    words = [
        " " + "".join(rng.choice(letters, rng.integers(1, 30))) for _ in range(2000)
    ]
    words += [f" {first}{second}" for first in letters for second in letters]
    original_spell, calls = tokenizing._spell, []
    monkeypatch.setattr(
        tokenizing,
        "_spell",
        lambda *args: calls.append(args[:2]) or original_spell(*args),
    )
    for batch in (words[::2], words, words[::-1]):
        calls.clear()
        expected = [
            i
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
            for i in (*encoding.ids, 2)
        ]
        assert encoder.encode(pa.array(batch))[0].tolist() == expected
        assert not any(
            len(texts)
            for used_tokenizer, texts in calls
            if used_tokenizer is encoder.shared.value["tokenizer"]
        )
    assert not any(len(texts) for _, texts in calls)


@pytest.mark.parametrize("change", ["added word", "replaced word"])
def test_respects_added_tokens_and_normalizers_that_match_inside_words(
    spark, tmp_path, change
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    text = " a discolouring colour"
    if change == "added word":
        tokenizer.add_tokens(["colour"])
    else:
        tokenizer.normalizer = normalizers.Replace("colour", "color")
    tokenizer.save(f"{tmp_path}/changed.json")
    ids, _ = load_encoder(spark, f"{tmp_path}/changed.json", 2).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
