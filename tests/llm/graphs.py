"""Brute-force reference implementation of connected components."""

from collections.abc import Sequence


def find_component_min_ids(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the minimum id in each node's connected component. ``edges`` holds pairs of indices into ``ids``."""
    min_ids = list(ids)
    while any(min_ids[left] != min_ids[right] for left, right in edges):
        for left, right in edges:
            min_ids[left] = min_ids[right] = min(min_ids[left], min_ids[right])
    return min_ids
