"""Convert packed sequences between Arrow columns and NumPy arrays within a task."""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Large enough to amortise NumPy's per-call overhead, and small enough to fit in the CPU cache.
_MAX_SITES_PER_BATCH = 128


class Batch(NamedTuple):
    """Stacked sequences for several sites; the site is the last axis of every array."""

    features: np.ndarray
    targets: np.ndarray
    observed: np.ndarray
    fold_no: np.ndarray


def row_arrays(column: pa.Array) -> list[np.ndarray]:
    """Return each row of an array column as a NumPy view. Nested arrays must have equal inner lengths."""
    values = column.flatten()
    if pa.types.is_nested(values.type):
        values = (
            values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        )
    else:
        values = values.to_numpy(zero_copy_only=False)
    return np.split(values, np.cumsum(column.value_lengths().to_numpy())[:-1])


def compress_site(
    features: np.ndarray, targets: np.ndarray, observed: np.ndarray
) -> bytes:
    """Serialise a site's sequence as one binary value, which is much cheaper for Spark to move than an array per day."""
    series = np.vstack([features.T, targets, observed])
    return np.array(series.shape, "<i4").tobytes() + pa.compress(
        series.astype("<f8").tobytes(), "zstd", asbytes=True
    )


def expand_site(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise the output of :func:`compress_site`."""
    n_series, n_days = np.frombuffer(packed, "<i4", 2).tolist()
    series = np.frombuffer(
        pa.decompress(packed[8:], 8 * n_series * n_days, "zstd"), "<f8"
    ).reshape(n_series, n_days)
    return series[:-2].T, series[-2], series[-1] > 0


def side_by_side(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Stack sequences along a new last axis, padding the shorter ones at the end with zeros."""
    first = sequences[0]
    stacked = np.zeros(
        (len(sequences), max(map(len, sequences)), *first.shape[1:]), first.dtype
    )
    for padded, sequence in zip(stacked, sequences):
        padded[: len(sequence)] = sequence
    return np.ascontiguousarray(np.moveaxis(stacked, 0, -1))


def batch_by_length(
    sequences: list[np.ndarray],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Batch sequences by length to minimise padding, yielding each batch's original indices and stacked sequences."""
    for indices in batched(
        sorted(range(len(sequences)), key=lambda i: len(sequences[i])),
        _MAX_SITES_PER_BATCH,
    ):
        yield list(indices), side_by_side([sequences[i] for i in indices])


def to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    """Convert one-dimensional arrays to an Arrow list column."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))
