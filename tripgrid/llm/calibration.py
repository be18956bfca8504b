"""Probability calibration for raw model scores."""

from typing import NamedTuple

import numpy as np


class Calibration(NamedTuple):
    """A non-decreasing, piecewise-linear calibration curve, constant outside the fitted range."""

    evidence: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, is_positive: np.ndarray, pos_weight: float = 1.0
    ) -> "Calibration":
        """Fit an isotonic regression by pooling adjacent violators (Zadrozny and Elkan, 2002).

        Positive examples have weight ``pos_weight`` and negative examples have weight 1.
        """
        unique_scores, score_idx = np.unique(scores, return_inverse=True)
        weights = np.where(is_positive, pos_weight, 1.0)
        totals = np.bincount(score_idx, weights)
        positives = np.bincount(score_idx, weights * is_positive)

        blocks: list[tuple[float, float, float, float]] = []
        for high, n_positive, total in zip(
            unique_scores.tolist(), positives.tolist(), totals.tolist()
        ):
            low = high
            while blocks and blocks[-1][2] * total >= n_positive * blocks[-1][3]:
                low, _, prev_positive, prev_total = blocks.pop()
                n_positive = n_positive + prev_positive
                total = total + prev_total
            blocks.append((low, high, n_positive, total))
        table = np.array(blocks or [(0, 0, 0, 1)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, giving the rescaled raw score 1% weight to break ties."""
        fitted = np.interp(scores, self.evidence, self.probabilities)
        return 0.99 * fitted + 0.005 * (1 + scores / (1 + np.abs(scores)))
