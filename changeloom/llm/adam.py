"""Adam optimiser for the small neural networks."""

import numpy as np

from changeloom.llm.batches import lengths_to_offsets

Weights = dict[str, np.ndarray]

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Adam (Kingma and Ba, 2015), updating the given arrays in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._offsets = lengths_to_offsets(
            [param.size for param in weights.values()]
        ).tolist()
        self._mean, self._square = np.zeros((2, self._offsets[-1]), np.float32)
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        learning_rate *= (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        gradient = np.concatenate([gradients[name].ravel() for name in self._weights])
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient * gradient - self._square)
        update = learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        for param, start in zip(self._weights.values(), self._offsets):
            param -= update[start : start + param.size].reshape(param.shape)


def sum_by_row(
    row_indices: np.ndarray, gradients: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return a lookup ``table``'s gradient by summing ``gradients`` per row index. Their axis -2 holds its columns."""
    columns = (column.astype(float).ravel() for column in np.moveaxis(gradients, -2, 0))
    return np.stack(
        [np.bincount(row_indices.ravel(), column, len(table)) for column in columns],
        axis=1,
        dtype=table.dtype,
    )
