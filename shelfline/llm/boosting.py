"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete: node ``i`` has children ``2i + 1`` and ``2i + 2``. A node with no useful
split sends all rows left, so prediction is vectorised over rows and trees, one level at a time.
"""

from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Hyperparameters for training :class:`BoostedTrees`."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0


class BoostedTrees(NamedTuple):
    """A tree ensemble with one array row per tree: split features, thresholds and leaf log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of class 1 for each row of a feature matrix."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no samples, the model predicts 0.5."""
    num_splits = 2**config.depth - 1
    model = BoostedTrees(
        features=np.zeros((config.trees, num_splits), np.int64),
        thresholds=np.full((config.trees, num_splits), np.inf),
        leaves=np.zeros((config.trees, num_splits + 1)),
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    edges = np.array([_compute_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(upper, column) for upper, column in zip(edges, samples.T)]
    )
    log_odds = np.full(len(samples), model.prior)
    sample_ids = np.arange(len(samples))

    for tree in range(config.trees):
        predicted = _sigmoid(log_odds)
        grad_hess = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, grad_hess, config
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_ids] > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, num_splits + 1) for weights in grad_hess
        )
        model.leaves[tree] = -config.learning_rate * gradient / (hessian + config.l2)
        log_odds += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edge of each histogram bin. The last edge is infinite.

    Half of the edges are quantiles. The rest fall in the widest gaps between values, which tend
    to separate the classes.
    """
    edges = np.full(bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        quantiles = np.quantile(
            values, np.arange(1, bins // 2) / (bins // 2), method="lower"
        )
        quantile_indices = np.minimum(
            np.searchsorted(distinct, quantiles), len(midpoints) - 1
        )
        gap_indices = np.argsort(np.diff(distinct), kind="stable")[-(bins // 2) :]
        selected_edges = midpoints[np.union1d(quantile_indices, gap_indices)]
        edges[: len(selected_edges)] = selected_edges
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: tuple,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin sent left, for each node of one level."""
    bins = config.bins
    histogram_indices = binned + nodes * config.bins
    gradient, hessian = (
        np.array(
            [np.bincount(row, weights, num_nodes * bins) for row in histogram_indices]
        )
        .reshape(-1, num_nodes, bins)
        .cumsum(axis=2)
        for weights in grad_hess
    )
    left = gradient**2 / (hessian + config.l2)
    right = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + config.l2
    )
    # The last bin leaves the right child empty, so it is selected when no split has positive gain.
    return np.divmod(
        (left + right).transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), bins
    )
