"""Gradient-boosted trees with logistic loss (Friedman, 2001), compiled to a single SQL expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from deedbook.llm.support.calibration import sigmoid

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1
# Larger feature values are clipped to this maximum.
_MAX_FEATURE_VALUE = 63


class Split(NamedTuple):
    """A tree node that routes rows with ``feature`` at most ``limit`` to ``low``. Leaves are margin contributions."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


class BoostedTrees(NamedTuple):
    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int = 80,
        max_depth: int = 5,
        learning_rate: float = 0.3,
    ):
        """Fit ``count`` trees on non-negative integer features, taking one Newton step per tree."""
        features, margins, trees = (
            np.minimum(features, _MAX_FEATURE_VALUE),
            np.zeros(len(features)),
            [],
        )
        for _ in range(count):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def as_sql(self, features_expr: str) -> str:
        """Return a SQL expression that computes the margin for the feature array ``features_expr``."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (total, output) -> total + output)"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = round(
        float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)), 6
    )
    if not max_depth:
        return leaf_value

    num_features = features.shape[1]
    num_bins = _MAX_FEATURE_VALUE + 1
    bin_indices = (features + np.arange(num_features) * num_bins).ravel()
    left_residual, left_hessian = (
        np.bincount(
            bin_indices, np.repeat(values, num_features), num_features * num_bins
        )
        .reshape(num_features, num_bins)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    gains = (
        _structure_score(left_residual, left_hessian)
        + _structure_score(residual_sum - left_residual, hessian_sum - left_hessian)
        - _structure_score(residual_sum, hessian_sum)
    )
    feature, threshold = divmod(int(gains.round(9).argmax()), num_bins)
    if gains[feature, threshold] < _MIN_SPLIT_GAIN:
        return leaf_value
    left_mask = features[:, feature] <= threshold
    return Split(
        feature,
        threshold,
        *(
            _grow_tree(
                features[mask],
                residuals[mask],
                hessians[mask],
                max_depth - 1,
                learning_rate,
            )
            for mask in (left_mask, ~left_mask)
        ),
    )


def _structure_score(residual_sum, hessian_sum):
    return residual_sum * residual_sum / (hessian_sum + _L2_PENALTY)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({features_expr}[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low, features_expr)}, {_tree_to_sql(tree.high, features_expr)})"
