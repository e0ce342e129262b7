"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``l2`` regularizes leaf values, and ``min_rows`` is the minimum number of rows per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 5.0
    min_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, with one tree per row of each array.

    Node ``n`` routes a sample to ``2n + 2`` if its feature exceeds the threshold, and to ``2n + 1`` otherwise.
    A node that does not split has an infinite threshold, so every sample takes the same number of steps.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble to 0/1 labels using Newton steps on the logistic loss. With no samples, it always predicts 0.5."""
    n_leaves = 2**settings.depth
    ensemble = TreeEnsemble(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, n_leaves - 1), np.int64),
        thresholds=np.full((settings.trees, n_leaves - 1), np.inf),
        leaves=np.zeros((settings.trees, n_leaves)),
    )
    if len(labels) == 0:
        return ensemble
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), ensemble.bias)
    for tree in range(settings.trees):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(settings.depth):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            ensemble.features[tree, level], ensemble.thresholds[tree, level] = (
                features,
                bin_edges[features, bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(labels))] > bins[nodes]
            )
        newton_steps = -np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + settings.l2
        )
        ensemble.leaves[tree] = settings.learning_rate * newton_steps
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute each bin's upper edge as the midpoint of a quantile and the next larger value. The last edge is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, n_bins + 1) / n_bins, method="inverted_cdf"
    )
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the left child's last bin."""
    histogram_indices = binned + nodes * settings.bins
    histograms = [
        [
            np.bincount(indices, weights, n_nodes * settings.bins)
            for indices in histogram_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), n_nodes, settings.bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2)

    has_min_rows = np.minimum(left[2], right[2]) >= settings.min_rows
    gains = np.where(
        has_min_rows, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, settings.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
