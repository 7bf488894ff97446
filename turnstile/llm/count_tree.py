"""An R-tree over counts. Elements of a set are dealt into groups, and the set is the point
of its group counts. The sum of the smaller counts bounds how many elements two sets can
share, so boxes around points tell which sets need no closer look."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from turnstile.llm.spans import ranges

#: Groups of elements, one byte each. What a byte can't hold of all groups is the last coordinate.
GROUPS = 124
#: Bytes of a point.
POINT_BYTES = GROUPS + 4

#: Points in a leaf, and nodes below a node.
LEAF = 16


def count_points(hashes: np.ndarray, before: np.ndarray) -> pa.Array:
    """The point of each set of hashes; the k-th set's begin at before[k]."""
    sizes = np.diff(before)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * GROUPS + ((hashes >> np.uint64(9)) % np.uint64(GROUPS)).astype(np.int64), minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    held = np.minimum(counts, 255)
    rest = (sizes - held.sum(axis=1)).astype("<i4")
    raw = np.concatenate([held.astype(np.uint8), rest[:, None].view(np.uint8).reshape(-1, 4)], axis=1)
    return pa.array([row.tobytes() for row in raw], pa.binary())


def coordinates(points: pa.Array) -> np.ndarray:
    """The coordinates of points, one row each. They add up to the size of the set."""
    raw = np.frombuffer(b"".join(points.to_pylist()), np.uint8).reshape(-1, POINT_BYTES)
    return np.concatenate([raw[:, :GROUPS].astype(np.int32), raw[:, GROUPS:].copy().view("<i4").astype(np.int32)], axis=1)


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """False only where two sets can't have the Jaccard percentage."""
    return (100 + percent) * np.minimum(a, b).sum(axis=-1) >= percent * (a.sum(axis=-1) + b.sum(axis=-1))


class CountTree:
    """Packed from points in sorted order. Each level keeps, for every node, the largest
    count per dimension and the size of the smallest set below it."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self.order = np.lexsort((*points.T[:3], sizes))
        self.boxes, self.sizes = [points[self.order]], [sizes[self.order]]
        while len(self.boxes[-1]) > LEAF:
            starts = np.arange(0, len(self.boxes[-1]), LEAF)
            self.boxes.append(np.maximum.reduceat(self.boxes[-1], starts))
            self.sizes.append(np.minimum.reduceat(self.sizes[-1], starts))

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the points whose sets may have the Jaccard percentage with this one's."""
        nodes, size = np.arange(len(self.boxes[-1])), point.sum()
        for level in range(len(self.boxes) - 1, -1, -1):
            shared = np.minimum(self.boxes[level][nodes], point).sum(axis=1)
            nodes = nodes[(100 + percent) * shared >= percent * (size + self.sizes[level][nodes])]
            if level:
                nodes = ranges(nodes * LEAF, np.minimum(LEAF, len(self.boxes[level - 1]) - nodes * LEAF))
        return self.order[nodes]
