"""Learned partitioning of a vector space from a bounded sample (Dong et al., 2020)."""

import math
from typing import NamedTuple

import numpy as np

from velocensus.llm.batches import index_within_group
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_SAMPLE_PER_PARTITION = 24
_HOLDOUT_FRACTION = 0.15
_PARTITIONING_PASSES = 8
_TRAINING_STEPS = 40
_BATCH_SIZE = 512


class Router(NamedTuple):
    """A softmax classifier that routes unit vectors to partitions, with a per-query probe count."""

    weights: np.ndarray
    biases: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.weights)

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.biases)

    def odds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the partition logits for each vector."""
        return unit_vectors @ self.weights + self.biases


def fit_router(unit_vectors: np.ndarray, num_partitions: int, recall: float) -> Router:
    """Fit a router with up to ``num_partitions`` partitions, limited by the sample size.

    The probe count is the smallest at which held-out vectors reach the target ``recall`` on the
    sample. Neighbours in the full table are closer, and therefore easier to retrieve.
    """
    unit_vectors = np.random.default_rng(0).permutation(
        np.unique(unit_vectors.astype(np.float32), axis=0)
    )
    holdout_size = math.ceil(len(unit_vectors) * _HOLDOUT_FRACTION)
    train = unit_vectors[holdout_size:]
    num_partitions = min(num_partitions, len(train) // _SAMPLE_PER_PARTITION)
    if num_partitions < 2:
        return Router(np.zeros((unit_vectors.shape[1], 1)), np.zeros(1), 1)

    graph = build_knn_graph(train, len(train))
    assignments = partition_graph(
        graph, _assign_balanced_partitions(train @ train[:num_partitions].T)
    )
    one_hot = np.eye(num_partitions, dtype=np.float32)[assignments]
    # Soft labels include the neighbours' partitions, since those are what a query must probe.
    targets = (one_hot + sum(one_hot[column] for column in graph.T)) / (
        _GRAPH_DEGREE + 1
    )
    router = Router(*_fit_softmax_regression(train, targets), num_partitions)

    logits = router.odds(unit_vectors)
    partition_ranks = np.argsort(np.argsort(-logits[:holdout_size]))
    neighbour_partitions = logits.argmax(axis=1)[
        build_knn_graph(unit_vectors, holdout_size)
    ]
    ranks = np.take_along_axis(partition_ranks, neighbour_partitions, axis=1)
    return router._replace(probes=int(np.quantile(ranks, recall, method="higher")) + 1)


def build_knn_graph(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Return nearest-neighbour indices for the first ``count`` vectors, excluding self-matches."""
    neighbour_batches = []
    for start in range(0, count, _BATCH_SIZE):
        rows = np.arange(start, min(start + _BATCH_SIZE, count))
        distances = -unit_vectors[rows] @ unit_vectors.T
        distances[rows - start, rows] = np.inf
        neighbour_batches.append(
            np.argpartition(distances, _GRAPH_DEGREE)[:, :_GRAPH_DEGREE].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(graph: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Refine balanced partition ``assignments`` by label propagation to reduce the edge cut."""
    nodes = np.arange(len(graph))
    num_partitions = assignments.max() + 1
    src, dst = np.repeat(nodes, graph.shape[1]), graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    candidates = [assignments]
    for _ in range(_PARTITIONING_PASSES):
        edge_counts = np.bincount(
            src * num_partitions + assignments[dst],
            minlength=len(graph) * num_partitions,
        )
        affinity = edge_counts.reshape(-1, num_partitions).astype(np.float32)
        affinity[nodes, assignments] += 0.5
        candidates.append(assignments := _assign_balanced_partitions(affinity))
    return min(
        candidates,
        key=lambda candidate: np.count_nonzero(candidate[src] != candidate[dst]),
    )


def _assign_balanced_partitions(affinity: np.ndarray) -> np.ndarray:
    """Assign each node to its best partition with spare capacity, highest affinity first."""
    capacity = np.full(
        affinity.shape[1], math.ceil(len(affinity) / affinity.shape[1] * _MAX_IMBALANCE)
    )
    assignments = np.full(len(affinity), -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort([-affinity[unassigned, preferred], preferred])
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = index_within_group(preferred) < capacity[preferred]
        assignments[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=len(capacity))
    return assignments


def _fit_softmax_regression(
    unit_vectors: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by gradient descent with momentum on whitened vectors."""
    mean = unit_vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (unit_vectors - mean).T @ (unit_vectors - mean) / len(unit_vectors)
    )
    whitening = eigenvectors / np.sqrt(np.abs(eigenvalues) + eigenvalues.mean() / 10)
    inputs = np.column_stack(
        [(unit_vectors - mean) @ whitening, np.ones(len(unit_vectors), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        velocity = 0.8 * velocity - 2 * inputs.T @ (probs - targets) / len(inputs)
        weights += velocity
    input_space_weights = (whitening @ weights[:-1]).astype(np.float64)
    return input_space_weights, weights[-1] - mean @ input_space_weights
