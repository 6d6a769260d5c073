"""Ragged array utilities: variable-length rows stored as flat NumPy arrays for vectorised batch processing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array of flat values and row offsets: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of an Arrow string or binary array. Nulls become empty rows."""
        binaries = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offsets_buffer, data_buffer = binaries.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binaries) + 1, 8 * binaries.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def cut(cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Copy slices of ``values``, which may overlap, into rows."""
        return cls(values[spans(starts, sizes)], sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Ragged":
        return self.cut(self.values, self.bounds[indices], self.sizes[indices])

    def binaries(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.bounds)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for a null."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any of the ranges ``start <= position < end``."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning an integer code for each and the distinct values in code order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The hash-based ``np.unique`` is several times slower on large integer arrays."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total at most ``max_size``. An oversized row gets its own chunk."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
