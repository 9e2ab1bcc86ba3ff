"""Histogram-based gradient-boosted trees for 0/1 classification, stored as flat arrays.

Splits maximise the second-order gain of the logistic loss (Chen and Guestrin, KDD 2016).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 1.0
    min_leaf_rows: int = 3
    # Fraction of features sampled per tree, so that no single feature dominates the model.
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes with no positive-gain
    split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        row_idx = np.arange(len(matrix))[:, None]
        nodes = np.zeros((len(matrix), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = matrix[row_idx, self.features[tree_idx, nodes]]
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_forest(
    matrix: np.ndarray, labels: np.ndarray, options: BoostingOptions
) -> Forest:
    """Fit the trees sequentially. With no training rows, the model always predicts 0.5."""
    edges = np.array([_compute_bin_edges(values, options.bins) for values in matrix.T])
    binned = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, matrix.T)])
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base_log_odds)
    rng = np.random.default_rng(options.seed)
    num_features = matrix.shape[1]
    trees = []
    for _ in range(options.trees):
        sampled_cols = rng.permutation(num_features)[
            : max(1, round(options.feature_share * num_features))
        ]
        probs = sigmoid(log_odds)
        derivatives = probs - labels, probs * (1 - probs)
        features, split_bins, leaf_values, leaf_idx = _grow_tree(
            binned[:, sampled_cols], *derivatives, options
        )
        log_odds += leaf_values[leaf_idx]
        trees.append(
            (
                sampled_cols[features],
                edges[sampled_cols[features], split_bins],
                leaf_values,
            )
        )
    return Forest(base_log_odds, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values and padded with inf."""
    distinct = np.unique(values)
    edges = np.full(num_bins, np.inf)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    options: BoostingOptions,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf.

    A split bin is the last bin assigned to the left child.
    """
    num_features = binned.shape[1]
    weights = [
        np.repeat(gradients, num_features),
        np.repeat(hessians, num_features),
        None,
    ]
    nodes = np.zeros(len(binned), np.int64)
    splits = []
    for level in range(options.depth):
        shape = (1 << level, num_features, options.bins)
        flat_idx = (
            (nodes[:, None] * num_features + np.arange(num_features)) * options.bins
            + binned
        ).ravel()
        histograms = [
            np.bincount(flat_idx, w, np.prod(shape)).reshape(shape) for w in weights
        ]
        features, split_bins = _find_best_splits(np.array(histograms, float), options)
        nodes = 2 * nodes + (
            binned[np.arange(len(binned)), features[nodes]] > split_bins[nodes]
        )
        splits.append((features, split_bins))
    sums = [np.bincount(nodes, w, 1 << options.depth) for w in (gradients, hessians)]
    leaf_values = -options.learning_rate * sums[0] / (sums[1] + options.l2_penalty)
    return *np.hstack(splits), leaf_values, nodes


def _find_best_splits(
    histograms: np.ndarray, options: BoostingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin of the highest-gain split for each node.

    ``histograms`` holds gradient sums, hessian sums and row counts by node, feature and bin.
    """

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + options.l2_penalty)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    gains = compute_score(left) + compute_score(right) - compute_score(parent)
    gains[np.minimum(left[2], right[2]) < options.min_leaf_rows] = 0
    gains = gains.reshape(len(gains), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), options.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, options.bins - 1)
