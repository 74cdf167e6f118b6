"""Learned space partitions (Dong et al., 2020), fitted on a bounded sample of vectors.

The sample's k-NN graph is split into balanced partitions with few cut edges. A small classifier is then trained to
predict which partitions contain a vector's neighbours, extending the partitioning to the whole vector space.
"""

from typing import NamedTuple

import numpy as np

_GRAPH_ROWS_PER_STEP = 256
_DIFFUSION_STEPS, _SHARPENING_STEPS = 60, 10
_TRAINING_STEPS, _LEARNING_RATE = 60, 0.1


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(np.float64).tiny
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


class Router(NamedTuple):
    """A softmax classifier that maps L2-normalised vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(_normalize_vectors(vectors) @ self.weights + self.biases),
            axis=1,
            kind="stable",
        )


def build_knn_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each unit vector's `degree` nearest neighbours, including itself."""
    batches = np.array_split(
        unit_vectors, len(unit_vectors) // _GRAPH_ROWS_PER_STEP + 1
    )
    return np.concatenate(
        [
            np.argpartition(-batch @ unit_vectors.T, degree - 1)[:, :degree].copy()
            for batch in batches
        ]
    )


def _bisect(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Bisect each partition in `labels` using its internal edges, and return a mask of the upper-half vertices.

    Diffusing random values isolates each partition's slowest-decaying mode, whose median gives the spectral cut.
    Refinement then moves vertices to their neighbours' side, keeping the halves balanced, to reduce the edge cut.
    """
    sizes = np.bincount(labels)
    degrees = np.bincount(src, minlength=len(labels))

    def diffuse(values: np.ndarray) -> np.ndarray:
        return (values + np.bincount(src, values[dst], len(labels))) / (degrees + 1)

    def average_by_partition(values: np.ndarray) -> np.ndarray:
        return (np.bincount(labels, values) / sizes)[labels]

    def split_at_median(*sort_keys: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.lexsort((*sort_keys, labels)))
        return ranks >= (np.cumsum(sizes) - sizes // 2)[labels]

    for _ in range(_DIFFUSION_STEPS):
        values = diffuse(values)
        values -= average_by_partition(values)
        values /= average_by_partition(np.abs(values)) + 1e-12
    is_upper = split_at_median(values)
    for _ in range(_SHARPENING_STEPS):
        is_upper = split_at_median(values, diffuse(is_upper - 0.5))
    return is_upper


def partition_graph(graph: np.ndarray, levels: int, seed: int) -> np.ndarray:
    """Split a graph from `build_knn_graph` into 2 ** `levels` partitions whose sizes differ by at most one."""
    endpoints = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    src = np.concatenate(endpoints)
    dst = np.concatenate(endpoints[::-1])
    labels = np.zeros(len(graph), np.int64)
    rng = np.random.default_rng(seed)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        labels = 2 * labels + _bisect(
            labels, src[is_internal], dst[is_internal], rng.standard_normal(len(labels))
        )
    return labels


def _fit_softmax(unit_vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise the cross-entropy against soft targets with AdaGrad, on standardised inputs."""
    mean = unit_vectors.mean(axis=0)
    std = (unit_vectors - mean).std() + 1e-6
    inputs = np.column_stack([(unit_vectors - mean) / std, np.ones(len(unit_vectors))])
    weights, squared_grad_sum = np.zeros((2, inputs.shape[1], targets.shape[1]))
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1e-8)
    return Router(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)


def fit_router(
    sample: np.ndarray, max_partitions: int, degree: int, seed: int
) -> Router:
    """Fit a router with a power-of-two partition count, up to `max_partitions`, and at least `degree` samples each."""
    levels = max(min(max_partitions, len(sample) // degree), 1).bit_length() - 1
    if not levels:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    unit_vectors = _normalize_vectors(sample)
    graph = build_knn_graph(unit_vectors, degree)
    targets = np.zeros((len(sample), 1 << levels))
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], partition_graph(graph, levels, seed)[graph]),
        1 / degree,
    )
    return _fit_softmax(unit_vectors, targets)
