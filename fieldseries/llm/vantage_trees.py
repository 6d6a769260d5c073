"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Each node partitions fingerprints by their distance from its vantage point. By the triangle inequality, if two
fingerprints are within ``radius`` of each other, those distances differ by at most ``radius``, which prunes most
branches.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np

from fieldseries.llm.hashing import mix64

# Target number of sampled fingerprints per shard.
SAMPLE_PER_SHARD = 32

_VANTAGE_CANDIDATES = 4
_LEAF_PAIRS = 1 << 16
_MAX_SPLIT_FRACTION = 0.7


class Split(NamedTuple):
    """A node's split rule: fingerprints within distance ``limit`` of ``vantage`` are on the inner side."""

    vantage: int
    limit: int

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.bitwise_count(fingerprints ^ np.uint64(self.vantage))


def _find_best_split(fingerprints: np.ndarray, radius: int) -> Split | None:
    """Return the split that minimises the larger side, overlap included, or None if the points are too clustered."""
    best_split = None
    best_size = _MAX_SPLIT_FRACTION * len(fingerprints)
    for vantage in fingerprints[
        :: ceil(len(fingerprints) / _VANTAGE_CANDIDATES)
    ].tolist():
        cumulative_counts = np.cumsum(
            np.bincount(
                Split(vantage, 0).distances(fingerprints), minlength=65 + radius
            )
        )
        larger_side = np.maximum(
            cumulative_counts[radius:], len(fingerprints) - cumulative_counts[:65]
        )
        if larger_side.min() <= best_size:
            best_split = Split(vantage, int(larger_side.argmin()))
            best_size = larger_side.min()
    return best_split


def find_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` for all fingerprints at most ``radius`` apart, each pair exactly once.

    All fingerprints traverse the tree together as queries, visiting only the branches that could hold a neighbour.
    """
    stack = [(np.arange(len(fingerprints)), np.arange(len(fingerprints)))]
    while stack:
        members, queries = stack.pop()
        if len(members) * len(queries) > _LEAF_PAIRS and (
            split := _find_best_split(fingerprints[members], radius)
        ):
            limit = split.limit + radius // 2
            query_distances = split.distances(fingerprints[queries])
            is_inner = split.distances(fingerprints[members]) <= limit
            stack.append(
                (members[is_inner], queries[query_distances <= limit + radius])
            )
            stack.append(
                (members[~is_inner], queries[query_distances > limit - radius])
            )
        elif len(members):
            leaf = fingerprints[members]
            batch_size = ceil(_LEAF_PAIRS / len(members))
            for start in range(0, len(queries), batch_size):
                query_batch = queries[start : start + batch_size]
                matches = np.flatnonzero(
                    np.bitwise_count(fingerprints[query_batch, None] ^ leaf) <= radius
                )
                left = query_batch[matches // len(leaf)]
                right = members[matches % len(leaf)]
                yield left[left < right], right[left < right]


class _Branch(NamedTuple):
    split: Split
    inner: "_Branch | _Leaf"
    outer: "_Branch | _Leaf"


class _Leaf(NamedTuple):
    """A region hash-partitioned into tiles, with one shard per pair of tiles. Most leaves have only two tiles."""

    first_shard: int
    tiles: int


class ShardTree:
    """The top levels of the tree, fitted to a sample. Any two fingerprints within ``radius`` share a shard.

    The inner side of each split overlaps the outer side by ``radius``. A dense cluster that cannot be split is
    hash-partitioned into tiles instead, so that it is still spread over shards of the usual size.
    """

    def __init__(self, sample: np.ndarray, radius: int):
        self.radius, self.shards = radius, 0
        self._root = self._grow(sample)

    def _grow(self, sample: np.ndarray) -> _Branch | _Leaf:
        if len(sample) > SAMPLE_PER_SHARD and (
            split := _find_best_split(sample, self.radius)
        ):
            return _Branch(
                split,
                *(self._grow(sample[mask]) for mask in self._sides(split, sample)),
            )
        leaf = _Leaf(self.shards, max(2, ceil(len(sample) / SAMPLE_PER_SHARD)))
        self.shards += leaf.tiles * (leaf.tiles - 1) // 2
        return leaf

    def _sides(
        self, split: Split, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = split.distances(fingerprints)
        return distances <= split.limit + self.radius, distances > split.limit

    def route(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and shard ids, with one entry per shard assignment."""
        rows_by_shard = {}
        stack = [(self._root, np.arange(len(fingerprints)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, _Leaf):
                tile_ids = mix64(fingerprints[rows]) % node.tiles
                for shard, (tile_a, tile_b) in enumerate(
                    combinations(range(node.tiles), 2), node.first_shard
                ):
                    rows_by_shard[shard] = rows[
                        (tile_ids == tile_a) | (tile_ids == tile_b)
                    ]
            elif len(rows):
                inner, outer = self._sides(node.split, fingerprints[rows])
                stack += [(node.inner, rows[inner]), (node.outer, rows[outer])]
        shards = np.repeat(
            np.array(list(rows_by_shard), np.int64),
            [len(rows) for rows in rows_by_shard.values()],
        )
        return np.concatenate([np.arange(0), *rows_by_shard.values()]), shards
