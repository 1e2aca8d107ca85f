"""Probability calibration and threshold selection for classifier margins."""

import math
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Calibration(NamedTuple):
    """Platt scaling: a logistic function that maps margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on examples held out from classifier training. Label smoothing keeps the slope finite."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
        return cls(*weights.tolist())

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(np.float64) + self.intercept)


def recall_threshold(positive_probs: np.ndarray, recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves at least ``recall`` on the positive examples."""
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, not {recall}")
    if not len(positive_probs):
        return 0.5
    return min(
        0.5, float(np.sort(positive_probs)[-math.ceil(recall * len(positive_probs))])
    )
