"""Learn a space partition from a bounded sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020)."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

from dayloom.arrays import iter_slices
from dayloom.llm.batches import lengths_to_offsets, normalize_rows

_GRAPH_DEGREE = 16
_MIN_PARTITION_SIZE = 16
_SMOOTHING_STEPS = 12
_SWAP_ROUNDS = 12
_TRAINING_STEPS = 60


def build_neighbour_graph(
    points: np.ndarray, degree: int = _GRAPH_DEGREE
) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, including itself."""
    degree = min(degree, len(points))
    return np.concatenate(
        [
            np.argpartition(batch @ points.T, -degree, axis=1)[:, -degree:].copy()
            for batch in iter_slices(points, 512)
        ]
    )


def _rank_within(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, groups))
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _count_partition_edges(
    graph: np.ndarray, parts: np.ndarray, n_parts: int
) -> np.ndarray:
    """Count the edges between each node and each partition, in either direction."""
    nodes = np.broadcast_to(np.arange(len(graph))[:, None], graph.shape)
    flat_indices = np.concatenate(
        [nodes * n_parts + parts[graph], graph * n_parts + parts[nodes]], axis=None
    )
    return np.bincount(flat_indices, minlength=len(graph) * n_parts).reshape(
        -1, n_parts
    )


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_bisections: int, seed: int
) -> np.ndarray:
    """Split the graph into ``2 ** n_bisections`` equal-sized partitions with a small edge cut.

    Each partition is bisected at the median of a random projection smoothed along its internal edges. Nodes that are
    better connected to each other's partitions are then swapped, which preserves partition sizes.
    """
    rng = np.random.default_rng(seed)
    parts = np.zeros(len(graph), np.int64)
    for _ in range(n_bisections):
        projection = points @ rng.normal(size=points.shape[1])
        is_internal = parts[graph] == parts[:, None]
        for _ in range(_SMOOTHING_STEPS):
            projection = (
                projection + (projection[graph] * is_internal).sum(axis=1)
            ) / (1 + is_internal.sum(axis=1))
        parts = 2 * parts + (
            2 * _rank_within(parts, projection) >= np.bincount(parts)[parts]
        )

    n_parts = 2**n_bisections
    nodes = np.arange(len(graph))
    for _ in range(_SWAP_ROUNDS):
        scores = _count_partition_edges(graph, parts, n_parts) + rng.random(
            (len(graph), n_parts)
        )
        target = scores.argmax(axis=1)
        move = parts * n_parts + target
        n_reverse = np.bincount(move, minlength=n_parts**2)[target * n_parts + parts]
        parts = np.where(
            _rank_within(move, scores[nodes, parts] - scores[nodes, target])
            < n_reverse,
            target,
            parts,
        )
    return parts


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours.

    Each class is one partition, unless a child router in ``finer`` subdivides it. Partitions are numbered depth first.
    """

    centre: np.ndarray
    weights: np.ndarray
    finer: Mapping[int, "Router"] = field(default_factory=dict)

    @property
    def width(self) -> int:
        """The number of input dimensions."""
        return len(self.centre)

    @cached_property
    def _starts(self) -> np.ndarray:
        """The first partition id of each class, followed by the total partition count."""
        classes = range(self.weights.shape[1])
        return lengths_to_offsets(
            [
                self.finer[label].n_partitions if label in self.finer else 1
                for label in classes
            ]
        )

    @property
    def n_partitions(self) -> int:
        """The total number of leaf partitions."""
        return int(self._starts[-1])

    def _logits(self, points: np.ndarray) -> np.ndarray:
        return (points - self.centre) @ self.weights

    def _log_chances(self, points: np.ndarray) -> np.ndarray:
        logits = self._logits(points)
        log_probs = np.repeat(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True),
            np.diff(self._starts),
            axis=1,
        )
        for label, router in self.finer.items():
            log_probs[
                :, self._starts[label] : self._starts[label + 1]
            ] += router._log_chances(points)
        return log_probs

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -self._log_chances(normalize_rows(vectors)), axis=1, kind="stable"
        )

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector a partition by greedily following only the most probable class at each level."""
        classes = self._logits(normalize_rows(vectors)).argmax(axis=1)
        parts = self._starts[classes]
        for label in self.finer.keys() & set(classes.tolist()):
            parts[classes == label] += self.finer[label].place(
                vectors[classes == label]
            )
        return parts

    def divided(self, routers: Mapping[int, "Router"], offset: int = 0) -> "Router":
        """Return a copy with partitions subdivided by ``routers``, keyed by partition id starting at ``offset``."""
        children = {
            label: (
                self.finer[label].divided(routers, start)
                if label in self.finer
                else routers.get(start)
            )
            for label, start in enumerate((offset + self._starts[:-1]).tolist())
        }
        return replace(
            self, finer={label: router for label, router in children.items() if router}
        )


def fit_router(sample: np.ndarray, n_partitions: int, seed: int) -> Router:
    """Partition the sample's k-NN graph and train the classifier on the partitions of each point's neighbours.

    The partition count is a power of two, at most ``n_partitions``, and is reduced if the sample is too small.
    """
    n_bisections = (
        max(1, min(n_partitions, len(sample) // _MIN_PARTITION_SIZE)).bit_length() - 1
    )
    if not n_bisections:
        return Router(np.zeros(1), np.zeros((1, 1)))
    points = normalize_rows(sample).astype(np.float32)
    graph = build_neighbour_graph(points)
    edge_counts = _count_partition_edges(
        graph, partition_graph(points, graph, n_bisections, seed), 2**n_bisections
    )
    targets = (edge_counts / edge_counts.sum(axis=1, keepdims=True)).astype(np.float32)

    centre = points.mean(axis=0)
    inputs = normalize_rows(points - centre)
    weights, velocity = np.zeros((2, inputs.shape[1], 2**n_bisections), np.float32)
    # The loss curvature is bounded by half the inputs' largest variance, so this step size is stable.
    step_size = 2 / max(np.linalg.norm(inputs.T @ inputs, 2), 1)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity + step_size * inputs.T @ (
            targets - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        weights = weights + velocity
    return Router(centre, weights)
