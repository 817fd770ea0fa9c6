"""Learned partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained on those partitions so that any vector can be assigned to one.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from flybyte.llm.arrays import lengths_to_offsets, rank_within_groups

_NEIGHBOURS = 10
_ROWS_PER_PASS = 512
_SMOOTHING_STEPS = 60
_SWAP_ROUNDS = 12
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.1
_RIDGE = 1e-4


class Router(NamedTuple):
    """A linear softmax classifier over unit vectors. Each class is a partition or has an `inner` router."""

    weights: np.ndarray
    biases: np.ndarray
    inner: tuple["Router", ...] = ()

    @property
    def n_partitions(self) -> int:
        """The number of leaf partitions."""
        return sum(router.n_partitions for router in self.inner) or len(self.biases)

    def refined(self, routers: Iterator["Router"]) -> "Router":
        """Return a copy with each leaf partition subdivided by the next router from `routers`."""
        inner = (router.refined(routers) for router in self.inner)
        return self._replace(
            inner=tuple(inner) or tuple(islice(routers, len(self.biases)))
        )

    def log_probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the log probability of every leaf partition for each unit vector."""
        log_probs = points @ self.weights + self.biases
        log_probs -= np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        leaf_log_probs = [
            log_probs[:, [i]] + router.log_probabilities(points)
            for i, router in enumerate(self.inner)
        ]
        return np.hstack(leaf_log_probs) if leaf_log_probs else log_probs

    def place(self, points: np.ndarray) -> np.ndarray:
        """Assign each unit vector to a partition by taking the most probable class at each level."""
        classes = (points @ self.weights + self.biases).argmax(axis=1)
        if not self.inner:
            return classes
        partitions = lengths_to_offsets([router.n_partitions for router in self.inner])[
            classes
        ]
        for class_id in np.unique(classes):
            partitions[classes == class_id] += self.inner[class_id].place(
                points[classes == class_id]
            )
        return partitions


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. The vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def fit_router(sample: np.ndarray, levels: int, seed: int) -> Router:
    """Train a router with 2 ** `levels` partitions on `sample`."""
    if not levels:
        return Router(
            np.zeros((sample.shape[1], 1), np.float32), np.zeros(1, np.float32)
        )
    points = l2_normalize(sample)
    neighbours = build_knn_graph(points)
    partitions = partition_graph(neighbours, levels, np.random.default_rng(seed))
    # A point should be routed to its neighbours' partitions, so use their distribution as a soft label.
    labels = np.eye(1 << levels, dtype=np.float32)[partitions]
    targets = sum((labels[column] for column in neighbours.T), labels) / (
        neighbours.shape[1] + 1
    )
    return _fit_softmax(points, targets)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours by inner product, excluding the point itself."""
    k, nearest = min(_NEIGHBOURS, len(points) - 1), []
    for start in range(0, len(points), _ROWS_PER_PASS):
        similarities = points[start : start + _ROWS_PER_PASS] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        nearest.append(np.argpartition(similarities, -k, axis=1)[:, -k:].copy())
    return np.concatenate(nearest)


def partition_graph(
    neighbours: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph `levels` times at the spectral median, refining each cut with swaps."""
    sources = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    edges = np.stack([np.append(sources, neighbours), np.append(neighbours, sources)])
    partitions = np.zeros(len(neighbours), np.int64)
    for _ in range(levels):
        edges = edges[:, partitions[edges[0]] == partitions[edges[1]]]
        ranks = rank_within_groups(
            partitions, _approximate_fiedler_vector(edges, partitions, rng)
        )
        partitions = 2 * partitions + (2 * ranks >= np.bincount(partitions)[partitions])
        for _ in range(_SWAP_ROUNDS):
            partitions = _refine_bisection(edges, partitions, rng)
    return partitions


def _approximate_fiedler_vector(
    edges: np.ndarray, partitions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the second eigenvector of each partition's lazy random walk by power iteration."""
    vector = rng.standard_normal(len(partitions))
    degrees = np.bincount(edges[0], minlength=len(partitions)).clip(1)
    for _ in range(_SMOOTHING_STEPS):
        vector = (
            vector + np.bincount(edges[0], vector[edges[1]], len(partitions)) / degrees
        ) / 2
        vector -= (np.bincount(partitions, vector) / np.bincount(partitions))[
            partitions
        ]
    return vector


def _refine_bisection(
    edges: np.ndarray, partitions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Pair points in sibling partitions by edge-cut gain, and swap pairs with a positive combined gain."""
    gains = np.bincount(
        edges[0],
        np.where(partitions[edges[0]] == partitions[edges[1]], -1.0, 1.0),
        len(partitions),
    )
    # Only a random subset may move in each round; otherwise neighbours would oscillate between partitions.
    gains = np.where(rng.random(len(partitions)) < 0.5, gains, -np.inf)
    ranks = rank_within_groups(partitions, -gains)
    ranked_gains = np.full(((partitions.max() | 1) + 1, ranks.max() + 1), -np.inf)
    ranked_gains[partitions, ranks] = gains
    return partitions ^ (gains + ranked_gains[partitions ^ 1, ranks] > 0)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Fit a softmax classifier on standardized inputs, minimizing cross-entropy with Adam."""
    mean = points.mean(axis=0)
    std = (points - mean).std() + 1e-6
    inputs = np.column_stack([(points - mean) / std, np.ones(len(points), np.float32)])
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        gradient = inputs.T @ errors / len(inputs) + _RIDGE * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        weights -= (
            lr
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)
