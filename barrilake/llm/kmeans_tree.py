"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_N_LLOYD_ITERATIONS = 10


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored in flat arrays, root first. Leaves have separate IDs, with siblings numbered adjacently.

    ``promise`` is the expected margin by which a node's best vector outscores its centroid for a unit-norm query.
    """

    centers: np.ndarray
    promise: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_nodes := self.children[node]:
                labels = _find_nearest_centroids(
                    vectors[rows], self.centers[child_nodes.start : child_nodes.stop]
                )
                stack += [
                    (child_nodes[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaf_ids[rows] = self.leaf_numbers[node]
        return leaf_ids

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order. A node's children are scored only when the node is dequeued."""
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            node = heapq.heappop(queue)[1]
            if child_nodes := self.children[node]:
                span = slice(child_nodes.start, child_nodes.stop)
                for entry in zip(
                    (
                        -(self.centers[span] @ query) - query_norm * self.promise[span]
                    ).tolist(),
                    child_nodes,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield self.leaf_numbers[node]


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization and return the row indices of each non-empty cluster."""
    centroids = [vectors[rng.integers(len(vectors))]]
    sq_distances = np.inf
    while len(centroids) < n_clusters:
        sq_distances = np.minimum(
            sq_distances, ((vectors - centroids[-1]) ** 2).sum(axis=1)
        )
        if not 0 < sq_distances.sum() < np.inf:
            break
        centroids.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
    for _ in range(_N_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(vectors, np.array(centroids))
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = [vectors[rows].mean(axis=0) for rows in clusters]
    return clusters


def fit_kmeans_tree(sample: np.ndarray, branching: int, leaf_rows: int) -> KMeansTree:
    """Recursively split a non-empty sample until each leaf has at most ``leaf_rows`` rows or only identical rows."""
    rng = np.random.default_rng(0)
    node_rows, children, leaf_numbers, stack = [np.arange(len(sample))], {}, {}, [0]
    while stack:
        node = stack.pop()
        rows = node_rows[node]
        n_clusters = min(branching, math.ceil(2 * len(rows) / leaf_rows))
        clusters = (
            _run_kmeans(sample[rows], n_clusters, rng) if len(rows) > leaf_rows else []
        )
        if len(clusters) < 2:
            leaf_numbers[node] = len(leaf_numbers)
            continue
        children[node] = range(len(node_rows), len(node_rows) + len(clusters))
        node_rows += [rows[cluster] for cluster in clusters]
        stack += children[node]
    centroids = np.array([sample[rows].mean(axis=0) for rows in node_rows])
    # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above their mean.
    margins = np.sqrt(
        [
            2 * math.log(len(rows)) * sample[rows].var(axis=0).mean()
            for rows in node_rows
        ]
    )
    return KMeansTree(
        centroids,
        margins,
        [children.get(node, range(0)) for node in range(len(node_rows))],
        leaf_numbers,
    )
