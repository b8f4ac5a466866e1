"""A k-d tree that partitions space into cells used as shuffle keys and speeds up neighbour search within a cell."""

from dataclasses import dataclass

import numpy as np

from afterward.session import register_module_by_value

register_module_by_value(__name__)

POINTS_PER_LEAF = 128
# Widen the search radius slightly when pruning nodes, so floating-point error cannot drop a neighbour.
RADIUS_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree. A node's children are ``left`` and ``left + 1``; a leaf has ``left = -1``."""

    left: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int, min_leaf_size: int) -> "KdTree":
        """Build a tree, splitting nodes above ``leaf_size`` points if both children keep at least ``min_leaf_size``."""
        unbounded = np.full(points.shape[1], np.inf)
        queue = [(points, -unbounded, unbounded)]
        nodes = []
        while len(nodes) < len(queue):
            node_points, low, high = queue[len(nodes)]
            queue[len(nodes)] = None
            split = (
                _find_best_split(node_points, min_leaf_size)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((-1, 0, 0.0, low, high))
                continue
            axis, threshold = split
            nodes.append((len(queue), axis, threshold, low, high))
            right_mask = node_points[:, axis] > threshold
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (node_points[~right_mask], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (node_points[right_mask], np.where(axis_mask, threshold, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node_ids = np.zeros(len(points), np.int64)
        while (active := np.flatnonzero(self.left[node_ids] >= 0)).size:
            parent_ids = node_ids[active]
            node_ids[active] = self.left[parent_ids] + (
                points[active, self.axis[parent_ids]] > self.cut[parent_ids]
            )
        return node_ids

    def leaves_within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs where the leaf's bounding box is within the point's squared radius."""
        point_ids = np.arange(len(points))
        node_ids = np.zeros(len(points), np.int64)
        pairs = [(point_ids[:0], node_ids[:0])]
        while point_ids.size:
            gap = np.maximum(
                self.low[node_ids] - points[point_ids],
                points[point_ids] - self.high[node_ids],
            ).clip(min=0)
            in_radius = (gap * gap).sum(axis=1) <= radius_sq[
                point_ids
            ] * RADIUS_TOLERANCE_FACTOR
            point_ids = point_ids[in_radius]
            node_ids = node_ids[in_radius]
            is_internal = self.left[node_ids] >= 0
            pairs.append((point_ids[~is_internal], node_ids[~is_internal]))
            point_ids = point_ids[is_internal].repeat(2)
            node_ids = (self.left[node_ids[is_internal], None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*pairs)))


class NeighborIndex:
    """Exact k-nearest-neighbour index over the points of one cell. Ties are broken by lowest point index."""

    def __init__(self, points: np.ndarray, count: int):
        self.points = points
        self.count = min(count, len(points))
        self.tree = KdTree.build(points, POINTS_PER_LEAF, count)
        self.members = _group(self.tree.locate(points), np.arange(len(points)))

    def search(
        self, queries: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``count`` nearest neighbours of each query within its squared search radius.

        Returns arrays of query indices, point indices and squared distances.
        """
        radius_sq = radius_sq.copy()
        for leaf, leaf_query_ids in _group(
            self.tree.locate(queries), np.arange(len(queries))
        ).items():
            kth_distance = np.partition(
                self._distances(queries[leaf_query_ids], leaf), self.count - 1
            )[:, self.count - 1]
            radius_sq[leaf_query_ids] = np.minimum(
                radius_sq[leaf_query_ids], kth_distance
            )

        candidate_query_ids, candidate_leaves = self.tree.leaves_within(
            queries, radius_sq
        )
        candidates = []
        for leaf, leaf_query_ids in _group(
            candidate_leaves, candidate_query_ids
        ).items():
            leaf_distances = self._distances(queries[leaf_query_ids], leaf)
            row, column = np.nonzero(leaf_distances <= radius_sq[leaf_query_ids, None])
            candidates.append(
                (
                    leaf_query_ids[row],
                    self.members[leaf][column],
                    leaf_distances[row, column],
                )
            )
        query_ids, point_ids, distances = map(np.concatenate, zip(*candidates))

        order = np.lexsort((point_ids, distances, query_ids))
        rank = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_k = order[rank < self.count]
        return query_ids[top_k], point_ids[top_k], distances[top_k]

    def _distances(self, queries: np.ndarray, leaf: int) -> np.ndarray:
        coords_by_axis = zip(queries.T, self.points[self.members[leaf]].T)
        return sum(
            np.square(query_coords[:, None] - point_coords)
            for query_coords, point_coords in coords_by_axis
        )


def _find_best_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the best (axis, threshold), favouring high variance and balanced splits, or None if none is valid."""
    candidates = []
    for axis, values in enumerate(np.sort(points, axis=0).T):
        left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
        smaller_child_sizes = np.minimum(left_sizes, len(values) - left_sizes)
        if left_sizes.size and smaller_child_sizes.max() >= min_leaf_size:
            lower, upper = values[left_sizes[smaller_child_sizes.argmax()] + [-1, 0]]
            candidates.append(
                (
                    values.std() * smaller_child_sizes.max(),
                    axis,
                    min((lower + upper) / 2, np.nextafter(upper, lower)),
                )
            )
    return max(candidates)[1:] if candidates else None


def _group(keys: np.ndarray, items: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(items[order], starts[1:])))
