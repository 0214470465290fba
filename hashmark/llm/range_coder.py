"""An adaptive context-mixing range coder for blocks of token ids.

The model and the coder are reset for every block, so blocks decode independently and corruption affects only one.
Coding is sequential within a block, so it is vectorized across blocks, with one block per array lane.
The encoder knows all symbols in advance, so its model is also vectorized across steps; only its arithmetic is serial.

Block layout (little-endian):

    token count (4 bytes) | alphabet bytes (4) | CRC-32 of the ids as 32-bit integers (4) | alphabet | code

The alphabet holds the block's distinct ids, delta-encoded, split into byte planes and compressed with zstd.
The code is a fraction stored as 32-bit words, most significant word first.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from hashmark.llm.vectors import sizes_to_offsets, ranges

MAX_BLOCK_TOKENS = 8192

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_FULL_RANGE = 2**63 - 1
_MIN_RANGE = 2**31

_LEARNING_STEPS = (0, 64, 256, 512, 1024, 2048, 4096)
_ORDER2_SLOTS = 4096
_ORDER2_MULTIPLIER = 2531
_HISTORIES, _OUTCOMES = 16, 4
# The model tables for this many blocks fit in the CPU cache.
_REPLAYED_LANES = 64
_STEPS_PER_CHUNK = 128


class CorruptBlockError(ValueError):
    """Raised when a block cannot be parsed or its ids do not match its checksum."""


class _ContextModel:
    """Context-mixing model that predicts the next symbol in every lane.

    The order-0 model counts symbol occurrences. The order-1 and order-2 models each predict the symbol that last
    followed the previous one or two symbols. Mixing adds a weight to the count of each predicted symbol. The weight
    is learned from that order's hit rate, separately for each hit history over the last two symbols. Predictions
    are updated after every symbol; counts and weights are updated only at ``_LEARNING_STEPS``.

    A symbol is the rank of an id in its lane's alphabet. Its table index and its slots in the cumulative counts
    are numbered globally across all lanes.
    """

    def __init__(self, alphabet_sizes: Sequence[int], symbols: np.ndarray) -> None:
        lanes = np.arange(len(alphabet_sizes))
        self.bounds = sizes_to_offsets(alphabet_sizes)
        self.firsts = self.bounds[:-1]
        self.ranks = ranges(np.zeros_like(lanes), alphabet_sizes).astype(np.int16)
        self.symbols, self.learnt = symbols, 0
        self.counts = np.ones(self.bounds[-1], np.int32)
        self.followers1 = np.zeros(self.bounds[-1], np.int16)
        self.followers2 = np.zeros(len(lanes) * _ORDER2_SLOTS, np.int16)
        self.order2_starts = lanes * _ORDER2_SLOTS
        self.history_starts = lanes * _HISTORIES
        self.context1, self.context2, self.previous = self.firsts, self.order2_starts, 0
        self.history = np.zeros(len(lanes), np.uint8)
        self.histories = np.empty(symbols.shape, np.uint8)
        self.tallies = np.zeros((len(lanes) * _HISTORIES, _OUTCOMES), np.int64)

    def predict(self, step: int) -> np.ndarray:
        """Mix the predictions for a step, and return each lane's total frequency."""
        if step in _LEARNING_STEPS:
            self._learn(step)
        return self._mix(
            _take_unchecked(self.followers1, self.context1),
            _take_unchecked(self.followers2, self.context2),
            self.history,
        )

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains ``target``."""
        if self.slot_symbols is None:
            self.slot_symbols = np.repeat(self.ranks, self.counts)
        slot = target.astype(np.int32) + self.first_slots
        guess1_offset = (
            slot
            - _take_unchecked(self.slots, self.firsts + self.guess1)
            - self.weight2 * (self.guess2 < self.guess1)
        )
        slot -= np.minimum(np.maximum(guess1_offset, 0), self.weight1)
        slot -= np.minimum(
            np.maximum(
                slot - _take_unchecked(self.slots, self.firsts + self.guess2), 0
            ),
            self.weight2,
        )
        return self.slot_symbols.take(slot)

    def accept(self, step: int, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance the model past the step's symbol, and return that symbol's cumulative and individual frequency."""
        table_index = self.firsts + symbol
        hit1 = self.guess1 == symbol
        hit2 = self.guess2 == symbol
        self.followers1[self.context1] = self.followers2[self.context2] = symbol
        self.context1, self.context2 = table_index, self.order2_starts + (
            (self.previous + symbol) & _ORDER2_SLOTS - 1
        )
        self.previous = symbol * _ORDER2_MULTIPLIER
        self.histories[step] = outcomes = (
            self.history << 2 | hit2.view(np.uint8) << 1 | hit1.view(np.uint8)
        )
        self.history = outcomes & _HISTORIES - 1
        return self._share(symbol, table_index, hit1, hit2)

    def replay(self, frequencies: np.ndarray) -> None:
        """Fill in total, cumulative and individual frequencies for known symbols, matching ``predict`` and ``accept``."""
        symbols = self.symbols
        context1 = _lag_one_step(self.symbols)
        context2 = (
            _lag_one_step(context1) * _ORDER2_MULTIPLIER + context1
        ) & _ORDER2_SLOTS - 1
        guess1 = _predict_from_contexts(context1, symbols)
        guess2 = _predict_from_contexts(context2, symbols)
        hit1, hit2 = guess1 == symbols, guess2 == symbols
        hits = hit2.view(np.uint8) << 1 | hit1.view(np.uint8)
        history = _lag_one_step(_lag_one_step(hits) << 2 | hits)
        self.histories = history << 2 | hits
        for start, end in pairwise(
            [*(step for step in _LEARNING_STEPS if step < len(symbols)), len(symbols)]
        ):
            self._learn(start)
            chunk = slice(start, end)
            total_freq, cum_freq, freq = frequencies[:, chunk]
            total_freq[:] = self._mix(guess1[chunk], guess2[chunk], history[chunk])
            cum_freq[:], freq[:] = self._share(
                symbols[chunk], self.firsts + symbols[chunk], hit1[chunk], hit2[chunk]
            )

    def _mix(
        self, guess1: np.ndarray, guess2: np.ndarray, history: np.ndarray
    ) -> np.ndarray:
        self.guess1, self.guess2, mixer_index = (
            guess1,
            guess2,
            self.history_starts + history,
        )
        self.weight1, self.weight2 = _take_unchecked(
            self.weights1, mixer_index
        ), _take_unchecked(self.weights2, mixer_index)
        return _take_unchecked(self.totals, mixer_index)

    def _share(
        self,
        symbol: np.ndarray,
        table_index: np.ndarray,
        hit1: np.ndarray,
        hit2: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        slot = _take_unchecked(self.slots, table_index)
        cum_freq = (
            slot
            - self.first_slots
            + self.weight1 * (self.guess1 < symbol)
            + self.weight2 * (self.guess2 < symbol)
        )
        return (
            cum_freq,
            _take_unchecked(self.next_slots, table_index)
            - slot
            + self.weight1 * hit1
            + self.weight2 * hit2,
        )

    def _learn(self, step: int) -> None:
        for start in range(self.learnt, step, _STEPS_PER_CHUNK):
            chunk = slice(start, min(start + _STEPS_PER_CHUNK, step))
            np.add.at(
                self.counts, (self.firsts + self.symbols[chunk]).ravel(), np.int32(1)
            )
            np.add.at(
                self.tallies.reshape(-1),
                (self.history_starts * _OUTCOMES + self.histories[chunk]).ravel(),
                1,
            )
        self.slots = sizes_to_offsets(self.counts).astype(np.int32)
        self.next_slots, self.first_slots = self.slots[1:], self.slots[self.firsts]
        self.learnt, self.slot_symbols = step, None

        order0_totals = np.repeat(np.diff(self.slots[self.bounds]), _HISTORIES)
        _, only1_hits, only2_hits, both_hits = self.tallies.T
        observations = self.tallies.sum(axis=1)
        # Subtract the hits expected by chance from a prediction sampled from the order-0 counts.
        chance_hits = (
            observations
            * np.repeat(np.add.reduceat(self.counts**2, self.firsts), _HISTORIES)
            // order0_totals**2
        )
        excess_hits = np.maximum(
            np.array([only1_hits, only2_hits + both_hits]) - chance_hits, 0
        )
        self.weights1, self.weights2 = (
            order0_totals * excess_hits // (observations - excess_hits.sum(axis=0) + 2)
        ).astype(np.int32)
        self.totals = (order0_totals + self.weights1 + self.weights2).astype(np.int64)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress arrays of 1 to ``MAX_BLOCK_TOKENS`` ids. A block's bytes do not depend on the other blocks."""
    sizes = [len(ids) for ids in blocks]
    if not all(0 < size <= MAX_BLOCK_TOKENS for size in sizes):
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_TOKENS} ids")
    if not blocks:
        return []
    (alphabets, frequencies), lanes_by_last_step, num_lanes = (
        _compute_frequencies(blocks),
        _group_lanes_by_last_step(sizes),
        len(blocks),
    )
    # Each digit accumulates the additions to one code word, with lanes interleaved. Carries are propagated at the end.
    digits = np.zeros(num_lanes * (max(sizes) + 2), np.int64)
    starts = np.arange(num_lanes)
    positions = starts.copy()
    ends = starts.copy()
    range_width = np.full(num_lanes, _FULL_RANGE)
    for step, (total_freq, cum_freq, freq) in enumerate(zip(*frequencies)):
        unit = range_width // total_freq
        np.add.at(digits, positions, unit * cum_freq)
        if finished_lanes := lanes_by_last_step.get(step):
            positions[finished_lanes] += num_lanes
            ends[finished_lanes] = positions[finished_lanes]
        range_width = unit * freq
        needs_renorm = (range_width < _MIN_RANGE).astype(np.int64)
        range_width <<= needs_renorm * _WORD_BITS
        positions += needs_renorm * num_lanes

    encoded = []
    compressor = zstandard.ZstdCompressor(level=1)
    for ids, alphabet, start, end in zip(blocks, alphabets, starts, ends):
        deltas = alphabet.astype("<u4")
        deltas[1:] -= deltas[:-1]
        compressed_alphabet = compressor.compress(
            deltas.view(np.uint8).reshape(-1, 4).T.tobytes()
        )
        code = _propagate_carries(digits[start:end:num_lanes].copy())
        encoded.append(
            struct.pack(
                _HEADER_FORMAT, len(ids), len(compressed_alphabet), _checksum(ids)
            )
            + compressed_alphabet
            + code
        )
    return encoded


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress blocks from one or more ``encode_blocks`` calls into arrays of ids.

    Raises:
        CorruptBlockError: if any block is corrupt.
    """
    if not blocks:
        return []
    sizes, checksums, alphabets, codes = zip(*map(_parse_block, blocks))
    symbols = np.empty((max(sizes), len(blocks)), np.int16)
    model = _ContextModel([len(alphabet) for alphabet in alphabets], symbols)
    lanes_by_last_step = _group_lanes_by_last_step(sizes)
    words = np.concatenate([*codes, np.zeros(1, np.uint32)])
    positions = sizes_to_offsets([len(code) for code in codes])[:-1] + 2
    code_value = (
        words[positions - 2].astype(np.int64) << _WORD_BITS | words[positions - 1]
    )
    range_width = np.full(len(blocks), _FULL_RANGE)
    try:
        with np.errstate(divide="raise"):
            for step in range(len(symbols)):
                unit = range_width // model.predict(step)
                symbols[step] = symbol = model.symbol_at(code_value // unit)
                cum_freq, freq = model.accept(step, symbol)
                range_width = unit * freq
                needs_renorm = (range_width < _MIN_RANGE).astype(np.int64)
                shift = needs_renorm * _WORD_BITS
                code_value = (code_value - unit * cum_freq) << shift | words.take(
                    positions, mode="clip"
                ) * needs_renorm
                range_width <<= shift
                positions += needs_renorm
                if finished_lanes := lanes_by_last_step.get(step):
                    # Finished lanes read zeros for the remaining steps.
                    code_value[finished_lanes], positions[finished_lanes] = 0, len(
                        words
                    )
    except (IndexError, FloatingPointError) as error:
        raise CorruptBlockError("a block's code does not fit its model") from error

    decoded = [
        _take_unchecked(alphabet, lane[:size])
        for alphabet, lane, size in zip(alphabets, _blocked_transpose(symbols), sizes)
    ]
    if any(_checksum(ids) != checksum for ids, checksum in zip(decoded, checksums)):
        raise CorruptBlockError("a block's ids do not match its checksum")
    return decoded


def _compute_frequencies(
    blocks: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's alphabet, and the total, cumulative and individual frequencies by step and lane.

    Short lanes are padded.
    """
    alphabets = []
    frequencies = np.empty((3, max(map(len, blocks)), len(blocks)), np.int32)
    for start in range(0, len(blocks), _REPLAYED_LANES):
        batch_alphabets, symbols = _map_ids_to_symbols(
            blocks[start : start + _REPLAYED_LANES]
        )
        batch_frequencies = frequencies[:, :, start : start + _REPLAYED_LANES]
        _ContextModel([len(alphabet) for alphabet in batch_alphabets], symbols).replay(
            batch_frequencies
        )
        # Pad with symbols of probability 1, which leave the code unchanged.
        batch_frequencies[:, len(symbols) :].T[:] = 1, 0, 1
        alphabets += batch_alphabets
    return alphabets, frequencies


def _predict_from_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return, for each step and lane, the lane's most recent earlier symbol with the same context, or 0 if none."""
    num_steps, num_lanes = symbols.shape
    sort_keys = np.ascontiguousarray(
        contexts.T, np.int32
    ) * MAX_BLOCK_TOKENS | np.arange(num_steps, dtype=np.int32)
    sort_keys.sort()
    indices = ((sort_keys & MAX_BLOCK_TOKENS - 1) * num_lanes).astype(
        np.intp
    ) + np.arange(num_lanes)[:, None]
    predictions = np.zeros(symbols.size, symbols.dtype)
    same_context = sort_keys[:, 1:] ^ sort_keys[:, :-1] < MAX_BLOCK_TOKENS
    predictions[indices[:, 1:].ravel()] = (
        _take_unchecked(symbols, indices)[:, :-1] * same_context
    ).ravel()
    return predictions.reshape(symbols.shape)


def _lag_one_step(values: np.ndarray) -> np.ndarray:
    """Lag the values by one step, filling the first step with zeros."""
    return np.concatenate([np.zeros_like(values[:1]), values[:-1]])


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up values without bounds checks. Only corrupt input goes out of range, and it then fails the checksum."""
    return table.take(indices, mode="wrap")


def _map_ids_to_symbols(
    blocks: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's alphabet, and the symbols by step and lane. Short lanes are padded with symbol 0."""
    id_to_symbol = np.empty(max(int(ids.max()) for ids in blocks) + 1, np.int16)
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.int16)
    alphabets = []
    for ids, lane in zip(blocks, symbols):
        ids, present = ids.astype(np.intp), np.zeros(len(id_to_symbol), bool)
        present[ids] = True
        alphabets.append(alphabet := np.flatnonzero(present))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        lane[: len(ids)] = _take_unchecked(id_to_symbol, ids)
    return alphabets, _blocked_transpose(symbols)


def _blocked_transpose(matrix: np.ndarray, tile_rows: int = 32) -> np.ndarray:
    """Return a transposed copy, processing ``tile_rows`` rows at a time for cache locality."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), tile_rows):
        transposed[:, row : row + tile_rows] = matrix[row : row + tile_rows].T
    return transposed


def _group_lanes_by_last_step(sizes: Sequence[int]) -> dict[int, list[int]]:
    lanes_by_last_step = defaultdict(list)
    for lane, size in enumerate(sizes):
        lanes_by_last_step[size - 1].append(lane)
    return lanes_by_last_step


def _propagate_carries(digits: np.ndarray) -> bytes:
    """Serialize the digits as 32-bit code words, carrying each digit's high bits into the preceding word."""
    high, low = (
        int.from_bytes(half.astype(">u4").tobytes())
        for half in (digits >> _WORD_BITS, digits)
    )
    return (
        np.frombuffer(((high << _WORD_BITS) + low).to_bytes(4 * len(digits) + 4), ">u4")
        .astype("<u4")
        .tobytes()
    )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        size, alphabet_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        code_start = _HEADER_BYTES + alphabet_bytes
        byte_planes = np.frombuffer(
            zstandard.decompress(block[_HEADER_BYTES:code_start]), np.uint8
        ).reshape(4, -1)
        alphabet = np.cumsum(
            np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.uint32
        )
        code = np.frombuffer(block, "<u4", offset=code_start)
    except (struct.error, zstandard.ZstdError, ValueError) as error:
        raise CorruptBlockError("a block cannot be parsed") from error
    if not 0 < len(alphabet) <= size <= MAX_BLOCK_TOKENS or len(code) < 2:
        raise CorruptBlockError("a block's sizes are impossible")
    return size, checksum, alphabet, code
