"""Sparse updates for embedding tables, with a cost that scales with batch size rather than vocabulary size."""

from dataclasses import dataclass

import numpy as np

# Prevents rarely accessed rows from taking a full-size step.
_INITIAL_ACCUMULATOR = 1e-5


@dataclass(frozen=True)
class RowGradient:
    """The sparse gradient of a table with ``length`` rows: ``values`` at the distinct ``rows``, zero elsewhere."""

    rows: np.ndarray
    values: np.ndarray
    length: int

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        dense = np.zeros(
            (self.length, self.values.shape[1]), dtype or self.values.dtype
        )
        dense[self.rows] = self.values
        return dense


class EmbeddingLookup:
    """Tracks the row ``indices``, possibly repeated, that a batch looked up in tables with ``length`` rows."""

    def __init__(self, indices: np.ndarray, length: int):
        is_used = np.zeros(length, bool)
        slots = np.empty(length, np.intp)
        is_used[indices] = True
        self._rows = np.flatnonzero(is_used)
        self._length = length
        slots[self._rows] = np.arange(len(self._rows))
        self._slots = slots.take(indices)

    def gradient(self, d_output: np.ndarray) -> RowGradient:
        """Sum the per-lookup gradients by row into a sparse table gradient."""
        sums = np.zeros((len(self._rows), d_output.shape[1]), d_output.dtype)
        for total, column in zip(sums.T, d_output.T):
            np.add.at(total, self._slots, column)
        return RowGradient(self._rows, sums, self._length)


class RowAdagrad:
    """Adagrad (Duchi, Hazan and Singer, 2011) with one step size per row, updating the given table in place."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._squares = np.full(len(table), _INITIAL_ACCUMULATOR, table.dtype)

    def step(self, gradient: RowGradient, learning_rate: float) -> None:
        """Apply an Adagrad update to the rows present in ``gradient``."""
        rows, values = gradient.rows, gradient.values
        self._squares[rows] = squares = self._squares.take(rows) + np.einsum(
            "rd,rd->r", values, values
        )
        self._table[rows] = (
            self._table.take(rows, axis=0)
            - values * (learning_rate / np.sqrt(squares))[:, None]
        )
