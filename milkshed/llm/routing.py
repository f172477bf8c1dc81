"""Learn a partitioning of vector space (after Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a sample is split into balanced partitions so that few edges are cut. A softmax
classifier is then trained to predict the partitions of a vector's neighbours, which extends the
partitioning to any vector and ranks the partitions for a query. Large partitions are split again
in the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from milkshed.llm.learning import fit_softmax, log_softmax
from milkshed.llm.tasks import sizes_to_offsets

GRAPH_NEIGHBOURS = 20
MAX_IMBALANCE = 1.05
REFINEMENT_ROUNDS = 8
L2_PENALTY = 1e-6
MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Router:
    weights: np.ndarray

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def log_chances(self, features: np.ndarray) -> np.ndarray:
        return log_softmax(features @ self.weights)


@dataclass(frozen=True)
class RouterTree:
    """A ``root`` router with one child router per branch. The leaves are the final partitions."""

    root: Router
    children: Sequence[Router]

    @property
    def partitions(self) -> int:
        return sum(child.partitions for child in self.children)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        features = _build_features(vectors)
        branches = zip(self.root.log_chances(features).T, self.children)
        log_probs = np.hstack(
            [
                log_prior[:, None] + child.log_chances(features)
                for log_prior, child in branches
            ]
        )
        return np.argsort(-log_probs, axis=1, kind="stable")

    def home(self, vectors: np.ndarray) -> np.ndarray:
        features = _build_features(vectors)
        branch_ids = np.argmax(features @ self.root.weights, axis=1)
        partition_ids = sizes_to_offsets([child.partitions for child in self.children])[
            branch_ids
        ]
        for i, child in enumerate(self.children):
            partition_ids[branch_ids == i] += np.argmax(
                features[branch_ids == i] @ child.weights, axis=1
            )
        return partition_ids


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    graph = build_knn_graph(sample)
    features = _build_features(sample).astype(np.float32)
    labels = refine_balanced_partition(
        graph, _bisect(features, num_partitions), num_partitions
    )
    neighbour_counts = _count_by_partition(
        np.arange(len(sample))[:, None], labels[graph], num_partitions
    )
    targets = (neighbour_counts / graph.shape[1]).astype(np.float32)
    return Router(fit_softmax(features, targets, L2_PENALTY))


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return each vector's top-k row indices by inner product, which may include its own."""
    scaled = (sample / np.abs(sample).max()).astype(np.float32)
    k = min(GRAPH_NEIGHBOURS, len(sample))
    batch_size = max(MAX_SCORES_PER_BATCH // len(sample), 1)
    return np.concatenate(
        [
            np.argpartition(scaled[start : start + batch_size] @ scaled.T, -k)[
                :, -k:
            ].copy()
            for start in range(0, len(sample), batch_size)
        ]
    )


def refine_balanced_partition(
    graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Refine ``labels`` by moving nodes to their most connected partition, subject to capacity."""
    nodes = np.arange(len(graph))[:, None]
    capacity = math.ceil(MAX_IMBALANCE * len(graph) / num_partitions)
    for _ in range(REFINEMENT_ROUNDS):
        edge_counts = _count_by_partition(nodes, labels[graph], num_partitions)
        edge_counts += _count_by_partition(graph, labels[nodes], num_partitions)
        labels = _assign_with_capacity(edge_counts.astype(np.float32), capacity)
    return labels


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """Normalise the vectors and add a bias term. Inner-product ranking depends only on direction."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    directions = scaled / np.sqrt(np.mean(scaled**2, axis=1, keepdims=True))
    return np.column_stack([directions, np.ones(len(vectors))])


def _bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Build initial equal-sized partitions by recursive bisection along the principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        projection = centred @ centred[0]
        for _ in range(20):
            projection = (
                centred @ (projection @ centred) / max(np.linalg.norm(projection), 1e-9)
            )
        num_left = num_partitions // 2
        left, right = np.split(
            np.argsort(projection, kind="stable"),
            [len(points) * num_left // num_partitions],
        )
        labels[left] = _bisect(points[left], num_left)
        labels[right] = num_left + _bisect(points[right], num_partitions - num_left)
    return labels


def _count_by_partition(
    nodes: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    flat_idx = nodes * num_partitions + labels
    return np.bincount(
        flat_idx.ravel(), minlength=len(flat_idx) * num_partitions
    ).reshape(-1, num_partitions)


def _assign_with_capacity(edge_counts: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its best partition with spare capacity, highest edge count first."""
    labels = np.full(len(edge_counts), -1)
    remaining = np.full(edge_counts.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.argmax(
            np.where(remaining > 0, edge_counts[unassigned], -1), axis=1
        )
        order = np.lexsort((-edge_counts[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < remaining[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        remaining -= np.bincount(preferred[accepted], minlength=len(remaining))
    return labels
