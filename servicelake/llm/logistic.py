"""A small logistic regression for features of a bounded sample."""

from __future__ import annotations

import numpy as np


class Logistic:
    """Standardized features, ridge penalty, fitted by Newton's method."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25):
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        x, penalty = self._columns(features), ridge * np.eye(features.shape[1] + 1)
        penalty[0, 0] = 1e-6
        self.weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ self.weights)
            self.weights += np.clip(change, -5, 5)
            if np.abs(change).max() < 1e-6:
                break

    def _columns(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.spread, -10, 10)
        return np.column_stack([np.ones(len(scaled)), scaled])

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        return np.clip(self._columns(features) @ self.weights, -30, 30)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(features)))
