"""An R-tree over count vectors, for finding sets that overlap.

The elements of a set are hashed into groups, and the numbers of elements per group are
the coordinates of a point.  Two sets share at most the sum of the smaller coordinates;
a box shares with a set at most the sum of the smaller of its upper corner and the set's
point.  A box whose bound is too low is skipped with everything below it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: The least number of groups.  More elements get more, so that large sets differ visibly in their counts.
GROUPS = 128
MOST_PER_GROUP = 8
LEAF = 16
FANOUT = 8


def groups_of(size: int) -> int:
    """The number of groups, a power of two, for a set of `size` elements."""
    return max(GROUPS, 1 << max(0, -(-size // MOST_PER_GROUP) - 1).bit_length())


def count_vector(elements: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    return np.bincount((elements & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The count vector with fewer groups."""
    return counts.reshape(-1, groups).sum(axis=0, dtype=np.int32)


def packed_counts(elements: np.ndarray) -> bytes:
    """The count vector in as few bytes per group as its greatest count needs, after one byte that says how many."""
    counts = count_vector(elements, groups_of(len(elements)))
    kind = np.min_scalar_type(counts.max(initial=0))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int32)


class CountTree:
    def __init__(self, points: np.ndarray):
        """`points` has one row per set.  Rows are ordered by halving along the widest coordinate."""
        self.points = points
        self.sizes = points.sum(axis=1)
        self.order = self._ordered(np.arange(len(points)))
        starts = np.arange(0, len(points), LEAF)
        corners = np.maximum.reduceat(points[self.order], starts, axis=0)
        smallest = np.minimum.reduceat(self.sizes[self.order], starts)
        self.levels = [(corners, smallest)]
        while len(corners) > 1:
            starts = np.arange(0, len(corners), FANOUT)
            corners, smallest = np.maximum.reduceat(corners, starts, axis=0), np.minimum.reduceat(smallest, starts)
            self.levels.append((corners, smallest))

    def _ordered(self, rows: np.ndarray) -> np.ndarray:
        if len(rows) <= LEAF:
            return rows
        own = self.points[rows]
        widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        middle = max(LEAF, len(rows) // 2 // LEAF * LEAF)
        rows = rows[np.argpartition(own[:, widest], middle)]
        return np.concatenate([self._ordered(rows[:middle]), self._ordered(rows[middle:])])

    def search(self, point: np.ndarray, needed: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """Rows whose bound reaches `needed(size of the point, sizes)`, the least overlap that counts."""
        size = int(point.sum())
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[depth]
            bound = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[bound >= needed(size, smallest[nodes])]
            width, below = (FANOUT, len(self.levels[depth - 1][0])) if depth else (LEAF, len(self.points))
            nodes = (nodes[:, None] * width + np.arange(width)).ravel()
            nodes = nodes[nodes < below]
        rows = self.order[nodes]
        return rows[np.minimum(self.points[rows], point).sum(axis=1) >= needed(size, self.sizes[rows])]
