"""Histogram gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from typing import NamedTuple

import numpy as np

from wordprint.functions.network import sigmoid

N_BINS = 64
# Added to each leaf's Hessian sum to shrink the values of leaves with few examples.
L2_REGULARIZATION = 1.0
MIN_LEAF_EXAMPLES = 2
# Fraction of features sampled per tree, so that no single feature dominates the model.
FEATURE_SAMPLE_FRACTION = 0.4


class Forest(NamedTuple):
    """Complete binary trees stored as arrays, with one row per tree.

    The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Attributes:
        base: The initial log odds, before any tree is applied.
        features: The split feature of each internal node.
        cuts: The split threshold, above which rows go right; infinite if the node does not split.
        leaves: Each leaf's contribution to the log odds.
    """

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over rows and trees at each level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> Forest:
    """Fit boosted trees to 0/1 labels using Newton steps on the cross-entropy loss.

    With fewer than two classes, no trees are fitted and the model predicts the positive rate,
    smoothed with a pseudocount of 0.5 per class.
    """
    n_positive = labels.sum()
    n_trees = n_trees if 0 < n_positive < len(labels) else 0
    forest = Forest(
        base=float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5))),
        features=np.zeros((n_trees, 2**depth - 1), np.intp),
        cuts=np.full((n_trees, 2**depth - 1), np.inf),
        leaves=np.zeros((n_trees, 2**depth)),
    )
    if not n_trees:
        return forest

    rng = np.random.default_rng(seed)
    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    logits = np.full(len(rows), forest.base)
    for features, thresholds, leaves in zip(
        forest.features, forest.cuts, forest.leaves
    ):
        predicted = sigmoid(logits)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        sampled = rng.permutation(len(bins))[
            : int(np.ceil(FEATURE_SAMPLE_FRACTION * len(bins)))
        ]
        nodes = np.zeros(len(rows), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                bins[sampled], nodes, n_nodes, residuals, hessians
            )
            split_features = sampled[split_features]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[split_features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        leaves += learning_rate * np.bincount(nodes, residuals, len(leaves))
        leaves /= np.bincount(nodes, hessians, len(leaves)) + L2_REGULARIZATION
        logits += leaves[nodes]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between adjacent values, or infinity if it is unused.

    Most edges are placed at quantiles. The rest are placed in the widest gaps between values,
    which often separate the classes.
    """
    distinct = np.unique(values)
    n_gaps = N_BINS // 8
    quantiles = np.quantile(
        values, np.linspace(0, 1, N_BINS - n_gaps - 1), method="lower"
    )
    widest_gaps = np.argsort(np.diff(distinct))[-n_gaps:]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(edges, (0, N_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    node_bins = nodes * N_BINS + bins

    def left_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(feature, weights, n_nodes * N_BINS) for feature in node_bins
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, N_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + L2_REGULARIZATION)

    left = np.stack([left_sums(residuals), left_sums(hessians), left_sums(None)])
    parent = left[..., -1:]
    right = parent - left
    gains = score(*left[:2]) + score(*right[:2]) - score(*parent[:2])
    gains[np.minimum(left[2], right[2]) < MIN_LEAF_EXAMPLES] = 0
    gains = gains.reshape(n_nodes, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), N_BINS)
    return split_features, np.where(gains.max(axis=1) > 0, split_bins, N_BINS - 1)
