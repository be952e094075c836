"""An FP-tree (Han, Pei and Yin, 2000), which stores rows of ordered items with common prefixes shared."""

from collections.abc import Iterable, Iterator

import numpy as np

_ROOT = -1


class PatternTree:
    """A prefix tree whose nodes each hold an item, a parent and the total weight of the rows passing through."""

    def __init__(self) -> None:
        self._children: dict[tuple[int, int], int] = {}
        self._weights: list[int] = []

    def __len__(self) -> int:
        return len(self._weights)

    def insert(self, items: Iterable[int], weight: int) -> None:
        """Add ``weight`` to each node on the path of ``items``, creating any missing nodes."""
        node = _ROOT
        children = self._children
        weights = self._weights
        for item in items:
            node = children.setdefault((node, item), len(weights))
            if node == len(weights):
                weights.append(weight)
            else:
                weights[node] += weight

    def combinations(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (item, ancestor item, weight) arrays for all node-ancestor pairs, one ancestor level at a time.

        The weights of an item pair sum to the number of rows that contain both items.
        """
        parents, items = np.array(list(self._children), np.int64).reshape(-1, 2).T
        weights = np.array(self._weights, np.int64)
        nodes, ancestors = np.arange(len(self)), parents
        while (has_ancestor := ancestors != _ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield items[nodes], items[ancestors], weights[nodes]
            ancestors = parents[ancestors]
