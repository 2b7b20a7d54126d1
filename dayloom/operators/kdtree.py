"""A NumPy-backed k-d tree, used by the neighbour join to partition points and prune distant candidates."""

from collections import deque
from collections.abc import Callable

import numpy as np

from dayloom.arrays import iter_slices

# Maps rows of coordinate differences (NaN where either coordinate is missing) to distances. The distance must not
# decrease when a difference grows in magnitude or changes from 0 to NaN.
Metric = Callable[[np.ndarray], np.ndarray]

QUERIES_PER_BATCH = 512

_LEAF = -1
_LEAF_POINTS = 64
_LEAVES_PER_BATCH = 1024


class KdTree:
    """One k-d tree per group of points. Group ``g`` is rooted at node ``g``, and missing coordinates go left."""

    def __init__(
        self,
        points: np.ndarray,
        groups: np.ndarray,
        n_groups: int,
        leaf_size: int,
        min_leaf_size: int,
    ):
        order = np.argsort(groups, kind="stable")
        pending = deque(
            np.split(order, np.searchsorted(groups[order], np.arange(1, n_groups)))
        )
        nan_sentinel = np.fmin.reduce(points, axis=0, initial=0.0) - 1
        filled = np.where(np.isnan(points), nan_sentinel, points)
        nodes = []
        while pending:
            members = pending.popleft()
            split = (
                _find_balanced_split(filled[members], min_leaf_size)
                if len(members) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0.0, _LEAF))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(nodes) + len(pending) + 1))
            goes_right = filled[members, axis] >= threshold
            pending.extend((members[~goes_right], members[goes_right]))
        self.n_nodes = len(nodes)
        self.axis, self.cut, self.left = map(np.array, zip(*nodes))
        self.low = np.full((len(nodes), points.shape[1]), np.inf)
        self.high = -self.low

    def locate(self, points: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = groups.astype(np.int64)
        while len(active := np.flatnonzero(self.left[nodes] != _LEAF)):
            parents = nodes[active]
            nodes[active] = self.left[parents] + (
                points[active, self.axis[parents]] >= self.cut[parents]
            )
        return nodes

    def enclose(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding boxes of ``leaves`` and their ancestors. A NaN ``high`` makes that axis unbounded."""
        self.low[leaves] = np.where(np.isnan(high), -np.inf, low)
        self.high[leaves] = np.where(np.isnan(high), np.inf, high)
        for node in np.flatnonzero(self.left != _LEAF)[::-1]:
            left = self.left[node]
            self.low[node] = np.minimum(self.low[left], self.low[left + 1])
            self.high[node] = np.maximum(self.high[left], self.high[left + 1])

    def reach(
        self, points: np.ndarray, groups: np.ndarray, radii: np.ndarray, metric: Metric
    ) -> list[np.ndarray]:
        """Find the leaves whose bounding box is within each point's radius, excluding the point's own leaf.

        Returns the point index, leaf index and distance to the bounding box for each match.
        """
        own_leaves = self.locate(points, groups)
        query_idx = np.arange(len(points))
        nodes = groups.astype(np.int64)
        matches = []
        while len(query_idx):
            coords = points.take(query_idx, axis=0)
            low = self.low.take(nodes, axis=0)
            high = self.high.take(nodes, axis=0)
            bounds = metric(np.maximum(np.maximum(low - coords, coords - high), 0))
            in_radius = bounds <= radii[query_idx]
            is_leaf = self.left[nodes] == _LEAF
            is_match = in_radius & is_leaf & (nodes != own_leaves[query_idx])
            descend = in_radius & ~is_leaf
            matches.append((query_idx[is_match], nodes[is_match], bounds[is_match]))
            query_idx = np.repeat(query_idx[descend], 2)
            nodes = (self.left[nodes[descend], None] + (0, 1)).ravel()
        return [np.concatenate(column) for column in zip(*matches)]


class PointIndex:
    """A k-NN index over one task's points that prunes most candidates. Distance ties go to the earlier point."""

    def __init__(
        self,
        points: np.ndarray,
        groups: np.ndarray,
        k: int,
        metric: Metric,
        slack: float = 0.0,
    ) -> None:
        self.k = k
        self.metric = metric
        self.stretch = 1 + slack
        self.tree = KdTree(points, groups, groups.max() + 1, _LEAF_POINTS, k)
        leaves = self.tree.locate(points, groups)
        candidate_idx = np.delete(
            np.arange(len(points)), _find_excess_duplicates(points, leaves, k)
        )
        self.by_leaf = candidate_idx[np.argsort(leaves[candidate_idx], kind="stable")]
        self.points = points[self.by_leaf]
        self.sizes = np.bincount(leaves[candidate_idx], minlength=self.tree.n_nodes)
        self.starts = self.sizes.cumsum() - self.sizes
        nonempty_leaves = np.flatnonzero(self.sizes)
        low, high = (
            ufunc.reduceat(self.points, self.starts[nonempty_leaves])
            for ufunc in (np.minimum, np.maximum)
        )
        self.tree.enclose(nonempty_leaves, low, high)

    def nearest(
        self, queries: np.ndarray, groups: np.ndarray, radii: np.ndarray
    ) -> list[np.ndarray]:
        """Find up to k neighbours in each query's group and radius. Returns query index, point index and distance."""
        matches = []
        for batch in iter_slices(np.arange(len(queries)), QUERIES_PER_BATCH):
            query_idx, point_idx, distances = self._search(
                queries[batch], groups[batch], radii[batch]
            )
            matches.append((batch[query_idx], point_idx, distances))
        return [np.concatenate(column) for column in zip(*matches)]

    def _search(
        self, queries: np.ndarray, groups: np.ndarray, radii: np.ndarray
    ) -> list[np.ndarray]:
        """Search the nearest leaves first, shrinking ``radii`` in place to prune the remaining leaves."""
        best = [np.empty(0, int), np.empty(0, int), np.empty(0)]
        best = self._improve(
            best,
            queries,
            radii,
            np.arange(len(queries)),
            self.tree.locate(queries, groups),
            True,
        )
        query_idx, leaves, bounds = self.tree.reach(
            queries, groups, radii / self.stretch, self.metric
        )
        pending = np.argsort(
            np.divide(
                bounds, radii[query_idx], out=np.zeros_like(bounds), where=bounds > 0
            )
        )
        while len(pending):
            batch = pending[:_LEAVES_PER_BATCH]
            pending = pending[_LEAVES_PER_BATCH:]
            best = self._improve(best, queries, radii, query_idx[batch], leaves[batch])
            pending = pending[
                bounds[pending] <= radii[query_idx[pending]] / self.stretch
            ]
        return best

    def _improve(
        self,
        best: list[np.ndarray],
        queries: np.ndarray,
        radii: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
        one_leaf_per_query: bool = False,
    ) -> list[np.ndarray]:
        sizes = self.sizes[leaves]
        offsets = np.arange(sizes.sum()) + np.repeat(
            self.starts[leaves] - (sizes.cumsum() - sizes), sizes
        )
        query_idx = np.repeat(query_idx, sizes)
        distances = self.metric(
            queries.take(query_idx, axis=0) - self.points.take(offsets, axis=0)
        )
        if one_leaf_per_query and sizes.max() >= self.k:
            # Select each query's k-th distance first, so the sort below can skip most of the points in its leaf.
            distance_matrix = np.full((len(sizes), sizes.max()), np.inf)
            distance_matrix[np.arange(sizes.max()) < sizes[:, None]] = distances
            np.fmin(
                radii,
                np.partition(distance_matrix, self.k - 1)[:, self.k - 1],
                out=radii,
            )
        in_radius = distances <= radii[query_idx]
        candidates = (
            query_idx[in_radius],
            self.by_leaf[offsets[in_radius]],
            distances[in_radius],
        )
        query_idx, point_idx, distances = map(np.concatenate, zip(best, candidates))
        order = np.lexsort((point_idx, distances, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == self.k - 1]
        top_k = order[ranks < self.k]
        radii[query_idx[kth]] = distances[kth]
        return [query_idx[top_k], point_idx[top_k], distances[top_k]]


def _find_excess_duplicates(
    points: np.ndarray, leaves: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of duplicate points beyond the first k copies in oversized leaves.

    Identical points cannot be split across leaves, but only the first k can ever be selected as neighbours.
    """
    oversized_idx = np.flatnonzero(np.bincount(leaves)[leaves] > _LEAF_POINTS)
    dedup_keys = np.column_stack(
        [np.nan_to_num(points[oversized_idx], nan=np.inf), leaves[oversized_idx]]
    )
    order = np.lexsort(dedup_keys.T)
    return oversized_idx[
        order[k:][(dedup_keys[order[k:]] == dedup_keys[order[:-k]]).all(axis=1)]
    ]


def _find_balanced_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the highest-variance splittable axis and the threshold nearest its median. Ties are never split."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        split_idx = np.flatnonzero(values[1:] > values[:-1]) + 1
        split_idx = split_idx[
            (split_idx >= min_leaf_size) & (split_idx <= len(values) - min_leaf_size)
        ]
        if len(split_idx):
            return axis, values[split_idx[np.abs(2 * split_idx - len(values)).argmin()]]
    return None
