"""Gradient-boosted trees that are fitted on a bounded sample and applied as a SQL expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from boutbook.llm.calibration import sigmoid

L2_PENALTY = 1.0
MIN_GAIN = 2.0


class Split(NamedTuple):
    """A node that routes rows with ``feature`` at most ``level`` to ``low``. Leaves are floats."""

    feature: int
    level: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    max_depth: int = 6,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees on integer features, one Newton step each. Their outputs sum to the log-odds."""
    bin_values, bin_indices = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    num_features = len(bin_values)
    max_bins = max(map(len, bin_values))
    flat_bins = np.stack(bin_indices, axis=1) + max_bins * np.arange(num_features)

    def build_tree(rows: np.ndarray, remaining_depth: int) -> Tree:
        grad_sum = gradients[rows].sum()
        hess_sum = hessians[rows].sum()
        if remaining_depth:
            left_grad, left_hess = (
                build_cumulative_histogram(rows, stat) for stat in (gradients, hessians)
            )
            gains = _gain(left_grad, left_hess) + _gain(
                grad_sum - left_grad, hess_sum - left_hess
            )
            if gains.max() - _gain(grad_sum, hess_sum) >= MIN_GAIN:
                feature, bin_index = divmod(int(gains.argmax()), max_bins)
                threshold = int(bin_values[feature][bin_index])
                is_left = features[rows, feature] <= threshold
                children = (
                    build_tree(rows[mask], remaining_depth - 1)
                    for mask in (is_left, ~is_left)
                )
                return Split(feature, threshold, *children)
        return round(float(-learning_rate * grad_sum / (hess_sum + L2_PENALTY)), 4)

    def build_cumulative_histogram(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            flat_bins[rows].ravel(),
            values[rows].repeat(num_features),
            num_features * max_bins,
        )
        return sums.reshape(num_features, max_bins).cumsum(axis=1)

    trees, logits = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(logits)
        gradients, hessians = probs - labels, probs * (1 - probs)
        trees.append(build_tree(np.arange(len(labels)), max_depth))
        logits += margins(trees[-1:], features)
    return trees


def _gain(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return grad_sum**2 / (hess_sum + L2_PENALTY)


def margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row of features."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.level,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def build_margin_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build SQL that sums the tree outputs for the array expression ``features_expr``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree}D"
        condition = f"{features_expr}[{tree.feature}] <= {tree.level}"
        return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"({' + '.join(map(tree_to_sql, trees))})"
