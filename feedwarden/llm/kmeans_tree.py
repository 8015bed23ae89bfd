"""A hierarchical k-means tree with best-bin-first traversal.

See Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration" (2009).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 8


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Use einsum: with so few centres, the thread startup cost of matmul outweighs the computation.
    return (
        (centres**2).sum(axis=1) - 2 * np.einsum("ij,kj->ik", vectors, centres)
    ).argmin(axis=1)


class KMeansTree(NamedTuple):
    """A tree stored in breadth-first order. The children of node ``i`` are ``range(bounds[i], bounds[i + 1])``."""

    centres: np.ndarray
    bounds: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.bounds[node : node + 2]
            leaves[indices] = node
            if start < end:
                nearest = _nearest_centres(vectors[indices], self.centres[start:end])
                stack += [
                    (start + child, indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, using a priority queue to expand the node whose centre is nearest to the query."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.bounds[node : node + 2]
            if start == end:
                yield node
                continue
            for entry in zip(
                ((self.centres[start:end] - query) ** 2).sum(axis=1).tolist(),
                range(start, end),
            ):
                heapq.heappush(queue, entry)


def _run_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm seeded with distinct random rows and return the row indices of each non-empty cluster."""
    _, unique_indices = np.unique(
        vectors @ rng.standard_normal(vectors.shape[1]), return_index=True
    )
    centres = vectors[rng.permutation(unique_indices)[:k]]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centres(vectors, centres)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centres = np.array([vectors[indices].mean(axis=0) for indices in clusters])
    return clusters


def fit_tree(sample: np.ndarray, branching: int, leaf_rows: int) -> KMeansTree:
    """Fit a tree by splitting a non-empty sample until each leaf has at most ``leaf_rows`` rows, or only duplicates."""
    rng = np.random.default_rng(0)
    node_members, bounds = [np.arange(len(sample))], [1]
    for indices in node_members:
        n_clusters = min(branching, -(-len(indices) // leaf_rows))
        clusters = (
            _run_kmeans(sample[indices], n_clusters, rng) if n_clusters > 1 else []
        )
        if len(clusters) > 1:
            node_members += [indices[cluster] for cluster in clusters]
        bounds.append(len(node_members))
    return KMeansTree(
        np.array([sample[indices].mean(axis=0) for indices in node_members]),
        np.array(bounds),
    )
