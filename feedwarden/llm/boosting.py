"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``. A node with no
useful split has an infinite threshold and routes all rows left. This makes prediction branchless: it advances all rows
through all trees one level at a time.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 5
    min_gain: float = 3.0
    """Minimum log loss reduction required to split a node. Limits overfitting to label noise."""


@dataclass(frozen=True)
class Forest:
    """Fitted tree ensemble. Each array has one row per tree."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(self.base + self.leaves[trees, nodes - n_splits].sum(axis=1))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    how: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a level. The highest bin means no split."""
    n_features = flat_bins.shape[1]
    histogram_indices = (flat_bins + (nodes * n_features * how.bins)[:, None]).ravel()

    def split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        repeated_weights = None if weights is None else np.repeat(weights, n_features)
        histograms = np.bincount(
            histogram_indices, repeated_weights, n_nodes * n_features * how.bins
        )
        left = histograms.reshape(n_nodes, n_features, how.bins).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    def leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + how.l2) / 2

    (left_gradient, right_gradient), (left_hessian, right_hessian) = split_sums(
        gradients
    ), split_sums(hessians)
    gains = leaf_gain(left_gradient, left_hessian) + leaf_gain(
        right_gradient, right_hessian
    )
    gains -= leaf_gain(left_gradient + right_gradient, left_hessian + right_hessian)
    gains = np.where(
        np.minimum(*split_sums(None)) >= how.min_leaf_rows, gains, 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), how.bins)
    return features, np.where(gains.max(axis=1) > how.min_gain, bins, how.bins - 1)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins, each midway to the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values).astype(np.float64), np.inf)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (distinct[quantile_indices] + distinct[quantile_indices + 1]) / 2


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, how: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees to 0/1 labels, minimizing log loss with Newton steps. With no samples, the model predicts 0.5."""
    n_splits = 2**how.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((how.trees, n_splits), np.intp),
        thresholds=np.full((how.trees, n_splits), np.inf),
        leaves=np.zeros((how.trees, n_splits + 1)),
    )
    if not len(labels):
        return forest
    edges = np.array([_bin_edges(column, how.bins) for column in samples.T])
    binned = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    flat_bins = binned + np.arange(len(edges)) * how.bins
    margins = np.full(len(labels), forest.base)
    for tree in range(how.trees):
        predicted = _logistic(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(how.depth):
            features, bins = _best_splits(
                flat_bins, nodes, n_nodes, gradients, hessians, how
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                binned[np.arange(len(labels)), features[nodes]] > bins[nodes]
            )
        steps = np.bincount(nodes, gradients, n_splits + 1) / (
            np.bincount(nodes, hessians, n_splits + 1) + how.l2
        )
        forest.leaves[tree] = -how.learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest
