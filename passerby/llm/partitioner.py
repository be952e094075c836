"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier then generalises
the partitions to the whole space, predicting how likely each one is to contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from passerby.llm.arrays import enumerate_runs
from passerby.llm.optimiser import descend, softmax

_GRAPH_DEGREE = 10
_ROW_BATCH_SIZE = 256
_SMOOTHING_STEPS, _SWAP_STEPS = 30, 30
_TRAINING_STEPS, _RATE, _DECAY = 80, 0.5, 1e-5


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.weights)

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(_normalize_vectors(vectors) @ self.weights + self.bias),
            axis=1,
            kind="stable",
        )


def train_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and train a classifier on the labels of each point and its neighbours."""
    weights = np.zeros((sample.shape[1], num_partitions), np.float32)
    bias = np.zeros(num_partitions, np.float32)
    if num_partitions > 1:
        graph = build_knn_graph(sample)
        labels = balanced_partition(graph, num_partitions, np.random.default_rng(seed))
        neighbourhood_labels = np.column_stack([labels, labels[graph]])
        targets = (
            np.eye(num_partitions, dtype=np.int8)[neighbourhood_labels].sum(axis=1)
            / neighbourhood_labels.shape[1]
        ).astype(np.float32)
        inputs = _normalize_vectors(sample).astype(np.float32)

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            errors = (softmax(inputs @ weights + bias) - targets) / len(inputs)
            return inputs.T @ errors + _DECAY * weights, errors.sum(axis=0)

        descend([weights, bias], compute_gradients, _TRAINING_STEPS, _RATE)
    return Router(weights, bias)


def build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return each point's nearest neighbours by inner product, excluding itself. Requires at least two points."""
    degree = min(_GRAPH_DEGREE, len(sample) - 1)
    points = (sample / np.abs(sample).max()).astype(np.float32)
    graph = np.empty((len(points), degree), int)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        scores = points[start : start + _ROW_BATCH_SIZE] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + _ROW_BATCH_SIZE] = np.argpartition(
            scores, -degree, axis=1
        )[:, -degree:]
    return graph


def balanced_partition(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to equal-sized partitions by spectral bisection, then swap nodes to reduce the edge cut."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    edges = np.array([np.concatenate([src, dst]), np.concatenate([dst, src])])
    labels = _spectral_bisect(edges, len(graph), num_partitions, rng)
    for _ in range(_SWAP_STEPS):
        _refine_by_swaps(labels, edges, num_partitions, rng)
    return labels


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


def _spectral_bisect(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph using a random signal smoothed along its edges.

    The smoothed signal varies little between adjacent nodes, so splitting near its median cuts few edges.
    """
    labels = np.zeros(num_nodes, int)
    if num_partitions == 1:
        return labels
    signal = rng.normal(size=num_nodes)
    degrees = np.bincount(edges[0], minlength=num_nodes).clip(min=1)
    for _ in range(_SMOOTHING_STEPS):
        signal = (
            signal + np.bincount(edges[0], signal[edges[1]], num_nodes) / degrees
        ) / 2
    is_left = np.zeros(num_nodes, bool)
    left_partitions = num_partitions // 2
    is_left[np.argsort(signal)[: num_nodes * left_partitions // num_partitions]] = True
    for mask, offset, count in (
        (is_left, 0, left_partitions),
        (~is_left, left_partitions, num_partitions - left_partitions),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = offset + _spectral_bisect(subgraph_edges, mask.sum(), count, rng)
    return labels


def _refine_by_swaps(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> None:
    """Move nodes in place to the partition with the most of their neighbours, pairing moves to preserve balance.

    Each call considers a random half of the nodes, so that two neighbours don't keep swapping with each other.
    """
    neighbour_counts = np.bincount(
        edges[0] * num_partitions + labels[edges[1]],
        minlength=len(labels) * num_partitions,
    )
    nodes = (rng.random(len(labels)) < 0.5).nonzero()[0]
    neighbour_counts = neighbour_counts.reshape(-1, num_partitions)[nodes]
    current_idx = (np.arange(len(nodes)), labels[nodes])
    internal_degree = neighbour_counts[current_idx]
    neighbour_counts[current_idx] = -1
    target = neighbour_counts.argmax(axis=1)
    gain = neighbour_counts.max(axis=1) - internal_degree

    move_key = labels[nodes] * num_partitions + target
    reverse_key = target * num_partitions + labels[nodes]
    order = np.lexsort((-gain, move_key))
    move_counts = np.bincount(move_key, minlength=num_partitions**2)
    rank = enumerate_runs(move_counts)[1]
    has_partner = rank < move_counts[reverse_key[order]]
    moves = order[has_partner]
    partners = order[
        (np.cumsum(move_counts) - move_counts)[reverse_key[moves]] + rank[has_partner]
    ]
    moves = moves[gain[moves] + gain[partners] >= 0]
    labels[nodes[moves]] = target[moves]
