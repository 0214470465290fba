"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching the ids of each distinct word."""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    sizes_to_offsets,
)
from hashmark.sources.files import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_BYTES = 20 * 1024**2

_WORDS_PER_TEXT = 32
_TEXTS_PER_CALL = 16
_MAX_CACHE_PARTS = 256
_FINGERPRINT_BITS = 21

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_LATIN_WORD_PATTERN = f"^ [{_LATIN_LETTERS}]+$"
_WORD_PATTERNS = (r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_LATIN_UTF8_LEAD_BYTE = 0xC3
_UNSURE, _ASCII_LETTER, _LATIN_TAIL, _MARK, _OTHER = range(5)

# Covers every kind of boundary that ``_word_offsets`` splits on.
_PROBE_TEXT = "It's  one of the tests, isn't it... \n New York 1 234,5 é! a.b,\n\nend. ) x#$%&*?:;"


def _classify_byte(byte: int) -> int:
    # These bytes may start a whitespace character or a special token.
    if byte <= ord(" ") or byte in b"<\xc2\xe1\xe2\xe3":
        return _UNSURE
    if bytes([_LATIN_UTF8_LEAD_BYTE, byte]).decode(errors="replace").isalpha():
        return _LATIN_TAIL
    return (
        _ASCII_LETTER
        if bytes([byte]).isalpha()
        else _MARK if byte in b".,:;!?#$%&*" else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local directory set in ``TOKENIZER_DIR``."""
    return f"{folder or 'file://' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{name}"


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Load a tokenizer file from any file system and broadcast it, with truncation and padding disabled."""
    definition = json.dumps(
        {
            **json.loads(Location(spark, path).read_note()),
            "truncation": None,
            "padding": None,
        }
    )
    tokenizer = Tokenizer.from_str(definition)
    dtype = np.dtype(
        "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "letters": _build_char_mapping(tokenizer)}
    )
    return Encoder(dtype, end_id, _can_tokenize_by_word(tokenizer), broadcast_state)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer wrapper for use inside Spark tasks.

    Most vocabularies never merge across a space, or between a letter and a punctuation mark. Texts are
    split at these boundaries, and each worker caches the token ids of the words it has seen. If splitting
    changes the ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    dtype: np.dtype
    end_id: int
    by_word: bool
    shared: Broadcast

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = (
            _word_offsets(data, text_offsets) if self.by_word else text_offsets
        )
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        return np.insert(
            ids.view(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, tokenizing only the cache misses."""
        # A Python worker reuses the broadcast value across tasks, so anything added to it persists too.
        state = self.shared.value
        if "tokenizer" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            empty = pa.array([], pa.binary())
            tokenizer = Tokenizer.from_str(state["definition"])
            cache = pa.table(
                {"word": empty, "ids": empty, "mark": pa.array([], pa.int32())}
            )
            latin_encoder = state["letters"] and _LatinWordEncoder(
                tokenizer, state["letters"], self.dtype
            )
            state.update(tokenizer=tokenizer, speller=latin_encoder, known=cache)
        # The cache is large, so prefilter it to entries whose fingerprint occurs in this batch before comparing words.
        fingerprints = _fingerprint_words(words)
        in_batch = np.zeros(2**_FINGERPRINT_BITS, bool)
        in_batch[fingerprints] = True
        candidates = state["known"].filter(
            in_batch.take(state["known"]["mark"].to_numpy(), mode="wrap")
        )
        match_indices = pc.index_in(candidates["word"], words)
        positions = np.full(len(words), -1)
        cached_ids = candidates["ids"].filter(match_indices.is_valid())
        positions[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = np.flatnonzero(positions < 0)
        is_latin = pc.match_substring_regex(
            words.take(misses).view(pa.string()), _LATIN_WORD_PATTERN
        )
        is_latin = is_latin.to_numpy(zero_copy_only=False) & self.by_word
        latin_words = words.take(misses[is_latin])
        other_words = words.take(misses[~is_latin])
        misses = np.append(misses[is_latin], misses[~is_latin])
        positions[misses] = len(cached_ids) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._spell_plain(latin_words),
                _spell(state["tokenizer"], other_words, self.dtype),
            ]
        )
        if len(ids) and state["known"]["word"].nbytes < MAX_CACHED_BYTES:
            # Append new entries as a separate chunk, so that a batch does not have to copy the whole cache.
            entries = pa.table(
                {
                    "word": pa.concat_arrays([latin_words, other_words]),
                    "ids": ids,
                    "mark": fingerprints[misses],
                }
            )
            cache = pa.concat_tables([state["known"], entries])
            state["known"] = (
                cache.combine_chunks()
                if cache["word"].num_chunks > _MAX_CACHE_PARTS
                else cache
            )
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(positions)

    def _spell_plain(self, words: pa.Array) -> pa.Array:
        state = self.shared.value
        ids = state["speller"].spell(words) if state["speller"] else None
        return _spell(state["tokenizer"], words, self.dtype) if ids is None else ids


class _LatinWordEncoder:
    """A fast path for Latin words that skips normalisation and pre-tokenization, which cost more than the BPE merges."""

    def __init__(
        self, tokenizer: Tokenizer, letters: dict[str, str], dtype: np.dtype
    ) -> None:
        self._bare = Tokenizer(tokenizer.model)
        self._dtype = dtype
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        self._forms = pa.array(
            [letters.get(chr(codepoint), "") for codepoint in range(256)]
        )
        self._suffix = len((tokenizer.model.end_of_word_suffix or "").encode())
        vocabulary = self._bare.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._sizes[list(vocabulary.values())] = [
            len(token.encode()) for token in vocabulary
        ]

    def spell(self, words: pa.Array) -> pa.Array | None:
        """Return the packed token ids of each word, or None if the tokens do not align with the word boundaries."""
        codepoints = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("latin-1"), np.uint8
        )
        data, _ = flatten_bytes(self._forms.take(codepoints))
        starts = np.append(np.flatnonzero(data == ord(" ")), len(data))
        texts = binary_array(data, np.append(starts[:-1:_WORDS_PER_TEXT], len(data)))
        ids = flatten_bytes(_spell(self._bare, texts, self._dtype))[0].view(self._dtype)
        token_bounds = sizes_to_offsets(self._sizes.take(ids))
        word_bounds = starts + (self._suffix - 1) * np.arange(len(starts))
        offsets = np.searchsorted(token_bounds, word_bounds)
        is_aligned = len(offsets) == len(words) + 1 and np.array_equal(
            token_bounds.take(offsets, mode="clip"), word_bounds
        )
        return (
            binary_array(ids, offsets)
            if is_aligned and offsets[-1] == len(ids)
            else None
        )


def _spell(tokenizer: Tokenizer, texts: pa.Array, dtype: np.dtype) -> pa.Array:
    ids = []
    for batch in batched(
        texts.view(pa.string()).to_numpy(zero_copy_only=False), _TEXTS_PER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        ids += (array(dtype.char, encoding.ids).tobytes() for encoding in encodings)
    return pa.array(ids, pa.binary())


def _build_char_mapping(tokenizer: Tokenizer) -> dict[str, str] | None:
    """Map each character of a Latin word to its preprocessed form, or return None if the form may depend on context."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not isinstance(tokenizer.model, BPE) or pre_tokenizer is None:
        return None
    definition = json.loads(tokenizer.to_str())
    if not all(
        _is_characterwise_step(definition[step])
        for step in ("normalizer", "pre_tokenizer")
    ):
        return None
    if any(
        set(token.content) <= {" ", *_LATIN_LETTERS} for token in added_tokens.values()
    ):
        return None

    def preprocess(word: str) -> str:
        normalised = word if normalizer is None else normalizer.normalize_str(word)
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalised))

    prefix = preprocess(" a")[:-1]
    dtype = np.dtype("<u4")
    char_map = {" ": f" {prefix}"} | {
        letter: preprocess(f" {letter}").removeprefix(prefix)
        for letter in _LATIN_LETTERS
    }
    probe = pa.array(
        [
            f" {letter}{other}{letter}"
            for letter, other in product(_LATIN_LETTERS, "aZé")
        ],
        pa.binary(),
    )
    return (
        char_map
        if _LatinWordEncoder(tokenizer, char_map, dtype).spell(probe)
        == _spell(tokenizer, probe, dtype)
        else None
    )


def _is_characterwise_step(step: dict | None) -> bool:
    """Check whether a preprocessing step is known to keep runs of Latin letters intact and map each letter independently."""
    if step is None:
        return True
    if step["type"] == "Sequence":
        return all(
            map(
                _is_characterwise_step,
                step.get("normalizers", step.get("pretokenizers")),
            )
        )
    return (
        step["type"] in ("NFC", "Lowercase", "ByteLevel")
        or step.get("pattern", {}).get("Regex") in _WORD_PATTERNS
    )


def _fingerprint_words(words: pa.Array) -> np.ndarray:
    """Compute a short hash of each word's first and last eight bytes."""
    data, offsets = flatten_bytes(words)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    unused_bits = (8 * np.maximum(8 - np.diff(offsets), 0)).astype(np.uint64)
    first = windows[offsets[:-1]] << unused_bits
    last = windows[np.maximum(offsets[:-1], offsets[1:] - 8)] << unused_bits
    return (mix64(mix64(first) + last) >> np.uint64(64 - _FINGERPRINT_BITS)).astype(
        np.int32
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the split offsets: between texts, before the last space of a run, and between a Latin letter and punctuation."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_letter = byte_classes == _ASCII_LETTER
    is_letter[1:] |= (data[:-1] == _LATIN_UTF8_LEAD_BYTE) & (
        byte_classes[1:] == _LATIN_TAIL
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (byte_classes[1:] != _UNSURE)
    is_boundary[1:-1] |= is_letter[:-1] & (byte_classes[1:] == _MARK)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _can_tokenize_by_word(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    data, offsets = flatten_bytes(pa.array([probe]))
    words = binary_array(data, _word_offsets(data, offsets)).to_pylist()
    per_word_ids = [
        token_id
        for word in words
        for token_id in tokenizer.encode(word.decode(), add_special_tokens=False).ids
    ]
    return per_word_ids == tokenizer.encode(probe, add_special_tokens=False).ids
