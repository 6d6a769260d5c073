"""Counts per set of failed filters, stored as an ordered decision diagram whose levels can be swapped in place.

Each level tests one filter. Identical subdiagrams are shared, and nodes with an empty failing branch are omitted (zero
suppression; Minato, 1993). A swap rewrites only the two levels that it exchanges (Rudell, 1993).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add
from weakref import WeakValueDictionary

Counts = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """A decision node that tests ``variable``, or a leaf if it is None. ``counts`` are summed over all paths below."""

    counts: Counts
    variable: int | None = None
    passing: "Node | None" = None
    failing: "Node | None" = None


class DecisionDiagram:
    """A diagram built from a non-empty mapping of bitmasks to counts, where bit ``i`` is set if filter ``i`` fails."""

    def __init__(
        self, counts_by_mask: Mapping[int, Counts], num_variables: int
    ) -> None:
        self.order = list(range(num_variables))
        # The unique tables hold weak references, so nodes orphaned by a swap are removed automatically.
        self._shared = [WeakValueDictionary() for _ in self.order]
        self._nothing = Node((0,) * len(next(iter(counts_by_mask.values()))))
        leaves = {self._nothing.counts: self._nothing}
        level = {
            mask: leaves.setdefault(counts, Node(counts))
            for mask, counts in counts_by_mask.items()
        }
        for variable in reversed(self.order):
            bit = 1 << variable
            level = {
                mask: self._node(
                    variable,
                    level.get(mask, self._nothing),
                    level.get(mask | bit, self._nothing),
                )
                for mask in {mask & ~bit for mask in level}
            }
        self._root = level[0]

    def __len__(self) -> int:
        """Return the number of decision nodes."""
        return sum(map(len, self._shared))

    def swap(self, level: int) -> None:
        """Swap a level with the one below it, preserving the counts that each node represents."""
        upper, lower = self.order[level : level + 2]
        for children, node in list(self._shared[upper].items()):
            if lower in (node.passing.variable, node.failing.variable):
                del self._shared[upper][children]
                cofactors = zip(*(self._branches(child, lower) for child in children))
                node.passing, node.failing = (
                    self._node(upper, *branches) for branches in cofactors
                )
                node.variable = lower
                self._shared[lower][node.passing, node.failing] = node
        self.order[level : level + 2] = lower, upper

    def all_pass_path(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Yield each filter in the current order, with the counts that remain after it and the counts it removes."""
        node = self._root
        for variable in self.order:
            node, removed = self._branches(node, variable)
            yield variable, node.counts, removed.counts

    def _branches(self, node: Node, variable: int) -> tuple[Node, Node]:
        return (
            (node.passing, node.failing)
            if node.variable == variable
            else (node, self._nothing)
        )

    def _node(self, variable: int, passing: Node, failing: Node) -> Node:
        if failing is self._nothing:
            return passing
        node = Node(
            tuple(map(add, passing.counts, failing.counts)), variable, passing, failing
        )
        return self._shared[variable].setdefault((passing, failing), node)


def adjacent_swaps(count: int) -> Iterator[int]:
    """Yield adjacent swap positions that visit each permutation of ``count`` items once (Steinhaus-Johnson-Trotter)."""
    if count < 2:
        return
    leftwards = True
    for inner_swap in (*adjacent_swaps(count - 1), None):
        yield from reversed(range(count - 1)) if leftwards else range(count - 1)
        if inner_swap is not None:
            yield inner_swap + leftwards
        leftwards = not leftwards
