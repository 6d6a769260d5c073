"""Reduce a task's edges to a spanning forest, so that it never emits every pair of a dense component."""

import numpy as np

from fieldseries.operators.components import find_component_roots

_MAX_BUFFERED_LINKS = 1 << 20


class UnionFind:
    """Tracks the connected components of nodes ``0`` to ``size - 1`` as edges are added in batches."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._held: list[np.ndarray] = []
        self._n_held = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        root_pairs = np.stack([self._roots[left], self._roots[right]])
        self._held.append(root_pairs[:, root_pairs[0] != root_pairs[1]])
        self._n_held += self._held[-1].shape[1] + 1
        if self._n_held > _MAX_BUFFERED_LINKS:
            self._merge()

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots, where a root is the smallest node in its component."""
        self._merge()
        nodes = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return nodes, self._roots[nodes]

    def _merge(self) -> None:
        if self._held:
            self._roots = find_component_roots(
                len(self._roots), *np.concatenate(self._held, axis=1)
            )[self._roots]
            self._held, self._n_held = [], 0
