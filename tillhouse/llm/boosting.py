"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays.

Follows Friedman, "Greedy Function Approximation" (2001), with the second-order gain of Chen and Guestrin (2016). A
split on a constrained feature is allowed only if its child weights satisfy the constraint, and their midpoint then
bounds every descendant leaf. Each tree is therefore monotonic in that feature, and so is the ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as node arrays. A row goes to `left` if its `feature` is at most `threshold`, else to `right`.

    Leaves point to themselves, so traversal is vectorized over all rows and trees in `depth` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit an ensemble with logistic loss. A direction of 1 (increasing) or -1 (decreasing) makes a feature monotonic.

    Unless both classes are present, no trees are trained and every predicted probability is 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(directions), settings)
    roots, prior = [], 0.0
    if 0 < labels.sum() < len(labels):
        prior = float(np.log(labels.mean() / (1 - labels.mean())))
        margins = np.full(len(labels), prior)
        for _ in range(settings.trees):
            predicted = _sigmoid(margins)
            root, leaf_values = builder.add_tree(
                predicted - labels, predicted * (1 - predicted)
            )
            roots.append(root)
            margins += leaf_values
    feature, threshold, left, right, value = (
        np.array(builder.nodes, float).reshape(-1, 5).T
    )
    feature, left, right, roots = (
        np.array(column, np.intp) for column in (feature, left, right, roots)
    )
    return Forest(feature, threshold, left, right, value, roots, settings.depth, prior)


class _TreeBuilder:
    """Builds trees on binned features and stores their nodes as (feature, threshold, left, right, value)."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingParams
    ):
        self.features = features
        self.directions = directions
        self.settings = settings
        self.nodes: list[tuple] = []
        self.bins = np.zeros(features.shape, np.intp)
        for index, column in enumerate(features.T if len(features) else ()):
            bin_edges = np.unique(
                np.quantile(column, np.arange(1, settings.bins) / settings.bins)
            )
            self.bins[:, index] = np.searchsorted(bin_edges, column)

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Build one tree and return its root index and the leaf value for each training row."""
        leaf_values = np.empty(len(gradients))

        def build_node(rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
            node = len(self.nodes)
            weight, _ = self._leaf(
                gradients[rows].sum(), hessians[rows].sum(), lower, upper
            )
            leaf_values[rows] = value = weight * self.settings.learning_rate
            self.nodes.append((0, np.inf, node, node, value))
            split = (
                self._best_split(rows, gradients[rows], hessians[rows], lower, upper)
                if depth
                else None
            )
            if split:
                feature, split_bin, mid = split
                goes_left = self.bins[rows, feature] <= split_bin
                left_rows = rows[goes_left]
                right_rows = rows[~goes_left]
                bounds = {
                    0: [(lower, upper)] * 2,
                    1: [(lower, mid), (mid, upper)],
                    -1: [(mid, upper), (lower, mid)],
                }
                left_bounds, right_bounds = bounds[self.directions[feature]]
                threshold = (
                    self.features[left_rows, feature].max()
                    + self.features[right_rows, feature].min()
                ) / 2
                left = build_node(left_rows, depth - 1, *left_bounds)
                right = build_node(right_rows, depth - 1, *right_bounds)
                self.nodes[node] = (feature, threshold, left, right, 0.0)
            return node

        return (
            build_node(np.arange(len(gradients)), self.settings.depth, -np.inf, np.inf),
            leaf_values,
        )

    def _leaf(self, gradient, hessian, lower: float, upper: float):
        """Return the optimal leaf weight within the bounds and its loss reduction."""
        curvature = hessian + self.settings.l2
        weight = np.clip(-gradient / curvature, lower, upper)
        return weight, -weight * (gradient + curvature * weight / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, child weight midpoint), or None if none has enough gain."""
        n_features = self.bins.shape[1]
        n_bins = self.settings.bins
        flat_bins = (self.bins[rows] + np.arange(n_features) * n_bins).ravel()
        left_gradient, left_hessian, left_count = (
            np.bincount(flat_bins, weights, n_features * n_bins)
            .reshape(n_features, n_bins)
            .cumsum(axis=1)
            for weights in (
                gradients.repeat(n_features),
                hessians.repeat(n_features),
                None,
            )
        )
        left_weight, left_gain = self._leaf(left_gradient, left_hessian, lower, upper)
        right_weight, right_gain = self._leaf(
            gradients.sum() - left_gradient, hessians.sum() - left_hessian, lower, upper
        )
        gain = (
            left_gain
            + right_gain
            - self._leaf(gradients.sum(), hessians.sum(), lower, upper)[1]
        )
        gain[
            np.minimum(left_count, len(rows) - left_count) < self.settings.min_leaf_rows
        ] = 0
        gain[self.directions[:, None] * (right_weight - left_weight) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_weight[best] + right_weight[best]) / 2)
            if gain[best] > 1e-6
            else None
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
