"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 1024**2

# The multipliers of the SplitMix64 finaliser, and the odd integer nearest to 2^64 over the golden ratio.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_SPLITMIX_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``width`` consecutive values, from one running sum."""
    count = max(len(values) - width + 1, 0)
    powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    inverse_powers = np.cumprod(
        np.full(count, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    return mix64((sums[width:] - sums[:count]) * inverse_powers)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each part starts when parts of these sizes are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """The number of the part that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and every position at which any of the columns changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. On large integer arrays this is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open intervals."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array laid end to end, and the offsets of its elements."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> np.ndarray:
    """The characters of a string array laid end to end."""
    return np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary array whose elements are the bytes of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The list array whose elements are the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Give freed memory back to the system. Arrow and NumPy each keep theirs, and a worker outlives its tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds at most ``max_bytes`` of a column and one row more."""
    for batch in batches:
        before = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise([*run_starts(before // max_bytes), batch.num_rows]):
            yield batch.slice(start, end - start)
        release_memory()
