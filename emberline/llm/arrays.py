"""NumPy views of Arrow columns and vectorised hashing utilities for use on executors.

Batches of strings or lists are stored as a flat array with ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

# The published constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges in ``data`` for the words in a batch of texts, with each text's word and byte offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of run starts."""
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def flatten(
    array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array. Nulls are treated as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from each item's raw bytes. For a matrix, ``offsets`` index rows."""
    values = np.ascontiguousarray(values)
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * byte_width),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slices_to_binary_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build an Arrow binary array from the given byte ranges."""
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes to limit memory usage. Texts are never split."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(start_offsets // chunk_bytes)), len(texts)]
    ):
        yield texts[start:stop]


def split_words(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans."""
    data, offsets = flatten(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, processing it in 8-byte blocks."""
    lengths = ends - starts
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[
        np.repeat(starts, block_counts) + 8 * block_indices
    ]
    blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - 8 * (block_counts - 1)]
    blocks += (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA
    prefix_sums = np.cumsum(mix64(blocks))[offsets[1:] - 1]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


def hash_windows(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of ``length`` values."""
    hashes = mix64(values + np.uint64(seed))
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes


def dense_ids(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode matrix rows as zero-based IDs in order of first appearance."""
    row_type = pa.binary(matrix.itemsize * matrix.shape[1])
    rows = pa.Array.from_buffers(
        row_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))],
    )
    return rows.dictionary_encode().indices.to_numpy()
