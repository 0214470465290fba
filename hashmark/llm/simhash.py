"""SimHash (Charikar, 2002) signatures for lines, with a Hamming distance that tracks edit distance.

The features are character bigrams, either adjacent or gapped. They are short enough that most survive even typos
throughout a line. However, lines in the same language share most of their bigrams, so each vote also encodes its
position as a phasor that completes one rotation over the line. Bigrams that are frequent everywhere then cancel out,
while a shift of a few characters has little effect. The bits are the signs of orthogonal projections of the summed votes.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise

import numpy as np

from hashmark.llm.lines import SPACE, Lines
from hashmark.llm.vectors import mix64, run_starts

SIMHASH_BITS = 512
BIGRAM_GAPS = (1, 2, 3)
NUM_PHASES = 256
# Padding added to the line length when computing phases, so that one inserted character barely shifts a short line's votes.
SLACK = 8

# Rounded to integers, which sum exactly in float32, so signatures are reproducible across machines and batches.
PHASORS = np.round(
    32 * np.exp(2j * np.pi * (np.arange(NUM_PHASES) + 0.5) / NUM_PHASES)
).astype(np.complex64)
RANDOM_SIGNS = np.where(
    mix64(np.arange(1, SIMHASH_BITS + 1, dtype=np.uint64)) % 2, 1, -1
).astype(np.float32)

_SLOT_BITS = 8
_MAX_CELLS_PER_BATCH = 2**16
# The first three primes of xxHash32.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# The Kronecker product of these two is the Hadamard matrix of order SIMHASH_BITS.
_HADAMARD_16, _HADAMARD_32 = (
    reduce(np.kron, [np.float32([[1, 1], [1, -1]])] * power) for power in (4, 5)
)


def compute_simhashes(lines: Lines) -> np.ndarray:
    """Return each line's signature as a row of 64-bit words. Lines must be non-empty."""
    n_lines = len(lines.offsets) - 1
    batch_starts = run_starts(
        (lines.offsets[:-1] + (np.arange(n_lines) << _SLOT_BITS))
        // _MAX_CELLS_PER_BATCH
    )
    signatures = np.empty((n_lines, SIMHASH_BITS // 64), np.uint64)
    for start, end in pairwise([*batch_starts, n_lines]):
        votes = (
            _accumulate_bigram_votes(lines.slice(start, end))
            .view(np.float32)
            .reshape(-1, SIMHASH_BITS)
            * RANDOM_SIGNS
        )
        projections = _HADAMARD_16 @ (votes.reshape(-1, 32) @ _HADAMARD_32).reshape(
            -1, 16, 32
        )
        signatures[start:end] = (
            np.packbits(projections > 0).view(np.uint64).reshape(end - start, -1)
        )
    return signatures


def bit_match_probability(similarity_percent: int) -> float:
    """Return the probability that a signature bit matches for two lines of the given similarity, assuming scattered edits.

    A bigram survives only if both its characters do, so the cosine similarity is the square of the edit similarity.
    Clustered edits, such as replaced words, affect fewer bigrams.
    """
    return 1 - math.acos((similarity_percent / 100) ** 2) / math.pi


def hash_bigrams_to_slots(
    first_chars: np.ndarray, second_chars: np.ndarray, gap: int
) -> np.ndarray:
    """Hash each bigram to the index of its accumulator slot."""
    slots = second_chars + np.uint32(gap << 21)
    slots *= _HASH_MULTIPLIERS[1]
    slots ^= first_chars * _HASH_MULTIPLIERS[0]
    slots *= _HASH_MULTIPLIERS[2]
    slots >>= 32 - _SLOT_BITS
    return slots


def _accumulate_bigram_votes(lines: Lines) -> np.ndarray:
    starts = lines.offsets[:-1]
    sizes = np.diff(lines.offsets)
    # Angles are 32-bit fixed-point fractions of a full rotation, reaching half a rotation at each line's midpoint.
    angle_steps = 2**32 // (sizes + SLACK)
    angles = np.arange(len(lines.points), dtype=np.uint32) * np.repeat(
        angle_steps.astype(np.uint32), sizes
    )
    angles += np.repeat(((SLACK // 2 - starts) * angle_steps).astype(np.uint32), sizes)
    # An array deserialised in a task has its own copy of the dtype, which makes ``add.at`` 15x slower without this view.
    phasors = PHASORS.view(np.complex64).take(
        angles // (2**32 // NUM_PHASES), mode="wrap"
    )

    sums = np.zeros(len(sizes) << _SLOT_BITS, np.complex64)
    padded = np.concatenate([np.full(max(BIGRAM_GAPS), SPACE, np.uint32), lines.points])
    slot_offsets = np.repeat(
        np.arange(len(sizes), dtype=np.uint32) << _SLOT_BITS, sizes
    )
    for gap in BIGRAM_GAPS:
        first_chars = padded[max(BIGRAM_GAPS) - gap : -gap]
        first_chars[starts] = SPACE
        np.add.at(
            sums,
            (
                slot_offsets | hash_bigrams_to_slots(first_chars, lines.points, gap)
            ).astype(np.intp),
            phasors,
        )
    return sums
