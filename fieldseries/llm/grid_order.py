"""Grid geometry and per-task recursion for the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` are within distance ``sqrt(2 - 2c)``, and projecting them onto
orthonormal axes never increases their distance. Sorting by grid cell makes contiguous intervals compact on those
axes, so two intervals can be pruned when their bounding boxes are farther apart than that distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa

from fieldseries.llm.arrays import list_sizes, parent_indices, spans

_LEAF_VECTORS = 256
# Prevents rounding error from pruning a pair that lies exactly on the threshold.
_DISTANCE_TOLERANCE = 1e-6


def unit_vectors(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """L2-normalise non-zero vectors into the rows of a float64 matrix, zero-padded to at least ``min_width`` columns."""
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)))
    matrix[parent_indices(sizes), spans(0, sizes)] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """A grid with cells of width ``epsilon`` along the orthonormal columns of ``axes``."""

    min_cosine: float
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, min_cosine: float, dimensions: int) -> "Grid":
        """Fit the axes to the sample's top principal components. They affect pruning efficiency, never the result."""
        normalised = unit_vectors(sample)
        centred = normalised - normalised.sum(axis=0) / max(len(normalised), 1)
        return cls(
            min_cosine,
            np.linalg.eigh(centred.T @ centred)
            .eigenvectors[:, ::-1][:, :dimensions]
            .copy(),
        )

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.min_cosine) + _DISTANCE_TOLERANCE

    def project(self, normalised: np.ndarray) -> np.ndarray:
        return normalised[:, : len(self.axes)] @ self.axes[: normalised.shape[1]]

    def cells(self, vectors: pa.Array) -> pa.Array:
        cells = np.floor(self.project(unit_vectors(vectors)) / self.epsilon).astype(
            np.int32
        )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    def join(
        self, normalised: np.ndarray, interval_pairs: Iterable[tuple[slice, slice]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching row index pairs, each once, for equal or disjoint intervals of ``normalised``.

        Leaves are prefiltered in float32, allowing for worst-case rounding error. Matches are decided in float64.
        """
        points = self.project(normalised)
        stack = list(interval_pairs)
        normalised_f32 = normalised.astype(np.float32)
        prefilter_threshold = (
            self.min_cosine - (normalised.shape[1] + 2) * np.finfo(np.float32).eps
        )
        while stack:
            left, right = sorted(stack.pop(), key=_interval_length)
            left_points = points[left]
            right_points = points[right]
            gaps = np.maximum(
                left_points.min(axis=0) - right_points.max(axis=0),
                right_points.min(axis=0) - left_points.max(axis=0),
            )
            if np.linalg.norm(np.maximum(gaps, 0)) > self.epsilon:
                continue
            if _interval_length(right) > _LEAF_VECTORS:
                middle = (right.start + right.stop) // 2
                head = slice(right.start, middle)
                tail = slice(middle, right.stop)
                stack += (
                    [(head, head), (head, tail), (tail, tail)]
                    if left == right
                    else [(left, head), (left, tail)]
                )
                continue
            if (
                left != right
                and (normalised_f32[left] @ normalised_f32[right].T).max()
                < prefilter_threshold
            ):
                continue
            is_match = normalised[left] @ normalised[right].T >= self.min_cosine
            rows, columns = np.divmod(
                np.flatnonzero(np.triu(is_match, 1) if left == right else is_match),
                _interval_length(right),
            )
            if len(rows):
                yield left.start + rows, right.start + columns


def _interval_length(interval: slice) -> int:
    return interval.stop - interval.start
