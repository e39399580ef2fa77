"""Gradient-boosted trees for binary classification with monotonic constraints, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

_N_SPLIT_THRESHOLDS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble as flat node arrays. A node's right child is at ``left + 1``, and a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorized over all rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_split_thresholds(features: np.ndarray) -> np.ndarray:
    """Return sorted candidate thresholds per feature: quantiles for dense regions, uniform steps for sparse ones."""
    if not len(features):
        return np.zeros((features.shape[1], 1))
    quantiles = np.quantile(features, np.linspace(0, 1, _N_SPLIT_THRESHOLDS), axis=0)
    return np.sort(
        np.vstack(
            [quantiles, np.linspace(quantiles[0], quantiles[-1], _N_SPLIT_THRESHOLDS)]
        ),
        axis=0,
    ).T


def _compute_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step for a set of rows, clipped to ``bounds``, and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
    return value, -value * (gradient + value * (hessian + _L2_PENALTY) / 2)


def _find_best_split(
    cumulative_sums: np.ndarray, constraints: np.ndarray, bounds: tuple
) -> tuple[int, int, float] | None:
    """Find the highest-gain split that satisfies the monotonic constraints.

    Return the feature index, the threshold index and the mean of the child values, or None if the gain is too small.
    ``cumulative_sums`` holds the gradient and Hessian sums up to each threshold of each feature, with the totals last.
    """
    total = cumulative_sums[:, :, -1:]
    left_value, left_gain = _compute_newton_step(*cumulative_sums[:, :, :-1], bounds)
    right_value, right_gain = _compute_newton_step(
        *(total - cumulative_sums[:, :, :-1]), bounds
    )
    gain = left_gain + right_gain - _compute_newton_step(*total, bounds)[1]
    gain[constraints[:, None] * (right_value - left_value) < 0] = 0
    feature = int(gain.max(axis=1).argmax())
    if gain[feature].max() < _MIN_GAIN:
        return None
    # All thresholds in a gap between training values have equal gain. The middle one is safest for unseen data.
    tied_bins = np.flatnonzero(gain[feature] == gain[feature].max())
    split_bin = int(tied_bins[len(tied_bins) // 2])
    return (
        feature,
        split_bin,
        (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees by minimizing logistic loss under per-feature monotonic constraints.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with -1. A split on a
    constrained feature sets an upper bound on the values in one subtree and a lower bound in the other. With no
    training rows, the model predicts a probability of 0.5.
    """
    thresholds = _compute_split_thresholds(features)
    n_features = thresholds.shape[0]
    n_bins = thresholds.shape[1] + 1
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
    flat_bins = bins + n_bins * np.arange(n_features)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)

    roots, nodes = [], []
    for _ in range(n_trees):
        probabilities = sigmoid(log_odds)
        derivatives = np.stack(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        roots.append(len(nodes))
        # Build the tree breadth-first. The queue grows during iteration, and nodes are stored in queue order.
        queue = [(np.arange(len(labels)), (-np.inf, np.inf), 0)]
        for rows, bounds, depth in queue:
            split = None
            if depth < max_depth:
                bin_weights = np.repeat(derivatives[:, rows], n_features, axis=1)
                histograms = np.stack(
                    [
                        np.bincount(
                            flat_bins[rows].ravel(), weights, n_features * n_bins
                        )
                        for weights in bin_weights
                    ]
                )
                split = _find_best_split(
                    histograms.reshape(2, n_features, n_bins).cumsum(axis=2),
                    constraints,
                    bounds,
                )
            if split is None:
                leaf_value = (
                    learning_rate
                    * _compute_newton_step(*derivatives[:, rows].sum(axis=1), bounds)[0]
                )
                log_odds[rows] += leaf_value
                nodes.append((0, np.inf, len(nodes), leaf_value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (feature, thresholds[feature, split_bin], roots[-1] + len(queue), 0.0)
            )
            increasing_bounds = (bounds[0], midpoint), (midpoint, bounds[1])
            left_bounds, right_bounds = (
                increasing_bounds[:: constraints[feature]]
                if constraints[feature]
                else (bounds, bounds)
            )
            goes_left = bins[rows, feature] <= split_bin
            queue += (rows[goes_left], left_bounds, depth + 1), (
                rows[~goes_left],
                right_bounds,
                depth + 1,
            )
    return BoostedTrees(np.array(roots), *map(np.array, zip(*nodes)), max_depth, bias)
