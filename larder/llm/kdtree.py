"""A balanced kd-tree in NumPy, with vectorised construction and batch queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import lengths_to_offsets, expand_spans

LEAF_SIZE = 64

# Neighbours are yielded in batches that double in size up to this limit.
MAX_RUN_LENGTH = 1024


@dataclass(frozen=True)
class KdTree:
    """A kd-tree stored as the split axis and split value of each internal node.

    Node `n` has children `2n` and `2n + 1`. The leaves cover the whole space, so points not seen
    during fitting also map to a leaf. A point on a splitting plane goes to the left child.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: float) -> KdTree:
        """Fit a tree of at least `min_leaves` leaves by median splits on highest-variance axes."""
        depth = int(np.ceil(np.log2(max(min_leaves, 1))))
        axes = np.zeros(2**depth, np.int64)
        splits = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                splits[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, splits)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - 2**self.depth

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, leaf indices and squared distances for leaves within `sq_radii`."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offsets**2
            near_nodes = 2 * nodes + (split_offsets > 0)
            visit_far = far_sq_offsets.sum(axis=1) <= sq_radii[rows]
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near_nodes, near_nodes[visit_far] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[visit_far]])
        return rows, nodes - 2**self.depth, sq_offsets.sum(axis=1)


class IndexedPoints:
    """Points indexed by a kd-tree for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray) -> None:
        self._tree = KdTree.fit(points, len(points) / LEAF_SIZE)
        leaves = self._tree.leaf_of(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._sizes = np.bincount(leaves, minlength=2**self._tree.depth)
        self._starts = lengths_to_offsets(self._sizes)

    def nearest_first(
        self, point: np.ndarray, sq_radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices and squared distances of points within `sq_radius`, in growing batches.

        Leaves are visited nearest first. A point is yielded once no unvisited leaf can contain a
        closer one, so a caller that stops early scans only a few leaves.
        """
        _, leaves, leaf_distances = self._tree.leaves_within(
            point[None], np.array([sq_radius])
        )
        leaves = leaves[np.argsort(leaf_distances)]
        leaf_distances = np.append(np.sort(leaf_distances), sq_radius)
        pending = self._rows[:0]
        distances = np.empty(0)
        num_visited = 0
        batch_size = LEAF_SIZE
        while num_visited < len(leaves):
            next_leaves = leaves[num_visited : 4 * num_visited + 4]
            num_visited += len(next_leaves)
            new_rows = expand_spans(self._starts[next_leaves], self._sizes[next_leaves])
            pending = np.concatenate([pending, new_rows])
            distances = np.concatenate(
                [distances, squared_distances(self._points, new_rows, point)]
            )

            is_ready = distances <= leaf_distances[num_visited]
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield self._rows[pending[ready[:batch_size]]], distances[
                    ready[:batch_size]
                ]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, MAX_RUN_LENGTH)
            pending = pending[~is_ready]
            distances = distances[~is_ready]


def squared_distances(
    points: np.ndarray, rows: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distances from `point` to the given rows of `points`."""
    differences = points.take(rows, axis=0)
    differences -= point
    return np.einsum("ij,ij->i", differences, differences)
