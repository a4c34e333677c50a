"""NumPy utilities for gradient-based training."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum ``rows`` into a zero matrix at ``indices`` (the gradient of an embedding lookup)."""
    n_cols = rows.shape[1]
    flat_indices = indices.astype(np.int64)[:, None] * n_cols + np.arange(n_cols)
    sums = np.bincount(flat_indices.ravel(), rows.ravel(), n_rows * n_cols)
    return sums.reshape(n_rows, n_cols).astype(rows.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(
        self, weights: Weights, betas: tuple[float, float] = (0.9, 0.99)
    ) -> None:
        self._weights = weights
        self._decays = betas
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one optimization step with learning rate ``rate``."""
        self._steps += 1
        beta1, beta2 = self._decays
        rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # The offset keeps unused rows from decaying into denormal numbers, which are slow.
            gradient = gradient + 1e-15
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            self._weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-7)
