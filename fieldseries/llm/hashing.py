"""Vectorised hashing of short strings and sliding windows."""

from collections.abc import Callable

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 42
) -> np.ndarray:
    """Compute XXH64 for each byte range of ``data``. The default seed matches Spark's ``xxhash64``, as unsigned.

    Per-call overhead dominates for words and shingles, so short inputs are grouped by length and hashed in batches.
    """
    hashes = np.empty(len(starts), np.uint64)
    capped_sizes = np.minimum(sizes, _STRIPE_BYTES).astype(np.uint8)
    bucket_ends = np.cumsum(np.bincount(capped_sizes, minlength=_STRIPE_BYTES + 1))
    *short_buckets, long_rows = np.split(
        np.argsort(capped_sizes, kind="stable"), bucket_ends[:-1]
    )
    for size, rows in enumerate(short_buckets):
        if len(rows):
            hashes[rows] = _short_xxh64(data, starts[rows], size, seed)
    view = memoryview(data)
    byte_ranges = zip(starts[long_rows].tolist(), sizes[long_rows].tolist())
    hashes[long_rows] = np.array(
        [
            xxhash.xxh64_intdigest(view[start : start + size], seed)
            for start, size in byte_ranges
        ],
        np.uint64,
    )
    return hashes


def _short_xxh64(
    data: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        unaligned = np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, strides=1
        )
        return unaligned[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), (seed + _P5 + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_left(
                state ^ (_rotate_left(read_uint(offset, 8) * _P2, 31) * _P1), 27
            )
            * _P1
            + _P4
        )
    if size & 4:
        state = _rotate_left(state ^ (read_uint(size & ~7, 4) * _P1), 23) * _P2 + _P3
    for offset in range(size & ~3, size):
        state = _rotate_left(state ^ (read_uint(offset, 1) * _P5), 11) * _P1
    return mix64(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 33
    values *= _P2
    values ^= values >> 29
    values *= _P3
    values ^= values >> 32
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The subwindows passed to ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left * _P1
        left ^= left >> 32
        left += right
        return left

    return sliding_reduce(hashes, width, combine_hashes)
