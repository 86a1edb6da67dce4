"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile once. Each tree grows level by level from histograms of the logistic
loss's gradient and Hessian (Chen and Guestrin, "XGBoost", 2016; Ke et al., "LightGBM", 2017).
"""

from dataclasses import dataclass

import numpy as np

from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 100
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    feature_share: float = 0.3
    ridge: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorized over samples and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int32)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between adjacent values, padded with infinity.

    Most edges follow the quantiles. The rest fall in the widest gaps, which are the best split
    points for well-separated classes.
    """
    uniques, counts = np.unique(values, return_counts=True)
    quantiles = np.linspace(0, 1, bins - bins // 8, endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts), quantiles * len(values))
    indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(uniques), kind="stable")[: bins // 8]
    )
    indices = indices[indices < len(uniques) - 1]
    return np.r_[
        (uniques[indices] + uniques[indices + 1]) / 2,
        np.full(bins - len(indices), np.inf),
    ]


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    grad_stats: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature (row of ``binned``) and last left-child bin for each node in a level."""
    hist_indices = nodes * params.bins + binned
    histograms = [
        [np.bincount(row, stat, width * params.bins) for row in hist_indices]
        for stat in grad_stats
    ]
    left = np.reshape(histograms, (2, len(binned), width, params.bins)).cumsum(axis=3)
    total = left[..., -1:]

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    gains = (
        (score(left) + score(total - left) - score(total))
        .swapaxes(0, 1)
        .reshape(width, -1)
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit a classifier to 0/1 labels. With no training samples, the model predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    features_per_tree = max(round(params.feature_share * len(edges)), 1)

    trees = []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        grad_stats = np.stack([labels - probs, probs * (1 - probs)])
        feature_subset = rng.choice(len(edges), features_per_tree, replace=False)
        binned_subset, nodes, features, thresholds = (
            binned[feature_subset],
            np.zeros(len(labels), int),
            [],
            [],
        )
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned_subset, nodes, 1 << level, grad_stats, params
            )
            nodes = 2 * nodes + (
                binned_subset[feature[nodes], row_indices] > split_bin[nodes]
            )
            features.extend(feature_subset[feature])
            thresholds.extend(edges[feature_subset[feature], split_bin])
        residual_sums, hessian_sums = (
            np.bincount(nodes, stat, 1 << params.depth) for stat in grad_stats
        )
        leaves = params.learning_rate * residual_sums / (hessian_sums + params.ridge)
        margins += leaves[nodes]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees)))
