"""Gradient-boosted trees for binary classification on a bounded-size dense matrix, and isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees in heap order. A row takes the right branch when its feature exceeds the threshold."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(rows, self.features[tree, node], 1)
                    > self.thresholds[tree, node]
                )
            )
        return self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class GradientBoosting:
    """Histogram-based second-order boosting with logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.25
    l2: float = 1.0
    min_gain: float = 2.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margin = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(self.trees):
            probs = 1 / (1 + np.exp(-margin))
            features, split_bins, leaf_values, leaf_indices = self._grow(
                bins, probs - labels, probs * (1 - probs)
            )
            margin += leaf_values[leaf_indices]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], leaf_values)
            )
        return TreeEnsemble(prior, *map(np.array, zip(*fitted_trees)))

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level. A node with no split above ``min_gain`` sends all its rows left."""
        node, features, split_bins = np.zeros(len(gradients), np.int64), [], []
        for num_nodes in (1 << level for level in range(self.depth)):
            grad_sums, hess_sums = (
                np.array(
                    [
                        np.bincount(node * _BINS + column, weights, num_nodes * _BINS)
                        for column in bins
                    ],
                    float,
                )
                .reshape(len(bins), num_nodes, _BINS)
                .transpose(1, 0, 2)
                .cumsum(axis=2)
                for weights in (gradients, hessians)
            )
            left_score = grad_sums**2 / (hess_sums + self.l2)
            right_score = (grad_sums[..., -1:] - grad_sums) ** 2 / (
                hess_sums[..., -1:] - hess_sums + self.l2
            )
            gain = (left_score + right_score - left_score[..., -1:]).reshape(
                num_nodes, -1
            )
            best_split = np.where(
                gain.max(axis=1) > self.min_gain, gain.argmax(axis=1), _BINS - 1
            )
            feature, split_bin = np.divmod(best_split, _BINS)
            node = 2 * node + (
                bins[feature[node], np.arange(len(node))] > split_bin[node]
            )
            features = [*features, *feature]
            split_bins = [*split_bins, *split_bin]
        grad_sums, hess_sums = (
            np.bincount(node, weights, 1 << self.depth)
            for weights in (gradients, hessians)
        )
        return (
            np.array(features),
            np.array(split_bins),
            -self.learning_rate * grad_sums / (hess_sums + self.l2),
            node,
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values at evenly spaced ranks, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm (PAVA).

        Interpolating between pool centroids preserves strict ranking. With no samples, the model predicts 0.
        """
        values, inverse_indices = np.unique(margins, return_inverse=True)
        counts, pools = np.bincount(inverse_indices), []
        for pool in np.column_stack(
            [counts, values * counts, np.bincount(inverse_indices, labels)]
        ):
            while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        pool_sizes, margin_sums, positive_counts = np.array(
            pools or [[1.0, 0.0, 0.0]]
        ).T
        return cls(margin_sums / pool_sizes, positive_counts / pool_sizes)
