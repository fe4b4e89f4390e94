"""NumPy utilities for processing Arrow batches inside a task.

A batch of texts is stored as a flat array plus `offsets`: text `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size, since intermediate arrays take tens of bytes per character.
SLICE_BYTES = 2**19

# An odd multiplier (the 64-bit golden ratio constant) and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges, each totalling at most `target_size` plus the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of about `SLICE_BYTES` without splitting any text."""
    return (
        texts[start:end]
        for start, end in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of a string array without nulls."""
    data, _ = to_bytes_and_offsets(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(columns[0])]))


def argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Argsort uint64 values by their high bits. Packing indices into the low bits is much faster than `argsort`."""
    index_mask = np.uint64(2 ** len(values).bit_length() - 1)
    packed = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def bigram_hashes(codes: np.ndarray, offsets: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each character together with its predecessor in the same text, if any. Texts must be non-empty."""
    hashes = np.roll(codes, 1)
    hashes[offsets[:-1]] = 0
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= codes
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= 32 - num_bits
    return hashes


def substring_parities(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 32-bit parity sketch of each substring's code counts. A substitution flips at most two bits."""
    parities = np.zeros(len(codes) + 1, np.uint32)
    np.bitwise_xor.accumulate(np.uint32(1) << (codes & 31), out=parities[1:])
    return parities[starts] ^ parities[ends]


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche step to 64-bit hashes, so that every input bit affects all output bits."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of every sliding window, by start position. Each step combines two narrower windows."""
    hashes = codes * np.uint32(0x85EBCA6B)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 15
        combined ^= hashes[:-step]
        combined *= np.uint32(0x9E3779B1)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


class SubstringHashes:
    """Polynomial rolling hash that uses prefix sums to hash any substring in constant time."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(codes), _BASE, np.uint64)) * codes,
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(codes) + 1, _INVERSE_BASE, np.uint64)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each substring `[start, end)`. Equal substrings have equal hashes regardless of position."""
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
