"""Encode texts with multiple byte-decodable vocabularies, tokenizing each distinct word once."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hashmark.llm.vectors import binary_array, flatten_bytes, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_BYTES = 64 * 1024**2

_WORDS_PER_CALL = 1024
_MAX_CACHE_PARTS = 256
_PUNCTUATION = b".,:;!?#$%&*"
# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false remove_extra_whitespaces: false }".
# Appending it to a SentencePiece model overrides these two settings.
_KEEP_WHITESPACE_PROTO = bytes.fromhex("1a04 1800 2000")
# Covers every kind of split point, plus whitespace that must not be split on.
_PROBE_TEXT = " It's  one of the tests, isn't it... \n New York 1 234,5 é! a.b,\n\nend. \xa0 ) x#$%&*?:;   "


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token and a function that encodes texts to token IDs without adding special tokens."""

    tokens: pa.Array
    ids_of: Callable[[list[str]], Iterable[list[int]]]

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Parse a byte-level ``tokenizers`` JSON file or a SentencePiece model."""
        return (
            cls._byte_level(content.decode())
            if content.startswith(b"{")
            else cls._pieces(content)
        )

    @classmethod
    def _byte_level(cls, tokenizer_json: str) -> Vocabulary:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        # Visible Latin-1 characters map to their own bytes; code points from U+0100 up map to the remaining bytes.
        byte_decoder = dict(
            enumerate(
                (
                    byte
                    for byte in range(256)
                    if byte == 32 or not chr(byte).isprintable()
                ),
                256,
            )
        )
        entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        tokens = [
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in entries
        ]

        def encode_batch(texts: list[str]) -> Iterable[list[int]]:
            return (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )

        return cls(pa.array(tokens), encode_batch)

    @classmethod
    def _pieces(cls, model: bytes) -> Vocabulary:
        processor = SentencePieceProcessor(model_proto=model + _KEEP_WHITESPACE_PROTO)

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return cls(
            pa.array(map(decode_token, range(len(processor)))),
            lambda texts: processor.encode(texts, num_threads=1),
        )

    def spell(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word, or empty bytes if the word does not round-trip."""
        id_batches = [np.empty(0, TOKEN_ID_DTYPE)]
        sizes = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .view(pa.string())
                .to_numpy(zero_copy_only=False)
            )
            id_lists = list(self.ids_of(list(batch)))
            id_batches.append(
                np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
            )
            sizes += map(len, id_lists)
        ids = np.concatenate(id_batches)
        offsets = sizes_to_offsets(sizes)
        data, token_offsets = flatten_bytes(self.tokens.take(ids))
        return pc.if_else(
            pc.equal(binary_array(data, token_offsets[offsets]), words),
            binary_array(ids, offsets),
            b"",
        )


class JointEncoder:
    """Splits texts at boundaries that no vocabulary's tokens can span, and caches the token IDs of each word.

    Falls back to encoding whole texts if splitting changes the token IDs of a probe text.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self.vocabularies = vocabularies
        self._known = self._spelt(pa.array([], pa.binary()))
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[ord("!") : ord("~") + 1, ord(" ")] = True
        self._cuts[np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION))] = (
            True
        )
        for vocabulary in vocabularies:
            data, offsets = flatten_bytes(vocabulary.tokens)
            interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
            self._cuts[data[interior_positions - 1], data[interior_positions]] = False
        probe = pa.array([_PROBE_TEXT.encode()])
        if self.encode(probe) != [
            vocabulary.spell(probe) for vocabulary in vocabularies
        ]:
            self._cuts[:] = False

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return packed token IDs per vocabulary. A text that fails to round-trip in any of them is empty in all."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        codes, text_starts = words.indices.to_numpy(), np.searchsorted(
            word_offsets, text_offsets
        )

        encodings = self._look_up(words.dictionary)
        is_lossy_word = np.any(
            [pc.binary_length(ids).to_numpy() == 0 for ids in encodings], axis=0
        )
        is_valid_text = (
            np.diff(sizes_to_offsets(is_lossy_word[codes])[text_starts]) == 0
        )
        word_counts = np.diff(text_starts)
        codes, text_starts = codes[
            np.repeat(is_valid_text, word_counts)
        ], sizes_to_offsets(word_counts * is_valid_text)
        streams = (flatten_bytes(ids.take(codes)) for ids in encodings)
        return [binary_array(ids, offsets[text_starts]) for ids, offsets in streams]

    def _look_up(self, words: pa.Array) -> list[pa.Array]:
        # Keep the cache chunked as it was appended, so that a batch copies only its own words.
        matches = pc.index_in(self._known["word"], words)
        positions = np.full(len(words), -1)
        hits = self._known.filter(matches.is_valid())
        positions[matches.drop_null().to_numpy()] = np.arange(len(hits))
        misses = self._spelt(words.filter(positions < 0))
        positions[positions < 0] = len(hits) + np.arange(len(misses))
        if (
            len(misses)
            and self._known.get_total_buffer_size() + misses.get_total_buffer_size()
            <= MAX_CACHED_BYTES
        ):
            cache = pa.concat_tables([self._known, misses])
            self._known = (
                cache.combine_chunks()
                if cache["word"].num_chunks > _MAX_CACHE_PARTS
                else cache
            )
        return [
            ids.combine_chunks().take(positions)
            for ids in pa.concat_tables([hits, misses]).columns[1:]
        ]

    def _spelt(self, words: pa.Array) -> pa.Table:
        return pa.table(
            {"word": words}
            | {str(i): vocab.spell(words) for i, vocab in enumerate(self.vocabularies)}
        )
