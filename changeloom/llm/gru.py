"""A bidirectional GRU in NumPy that classifies every byte of a window.

Both directions run in one pass over stacked arrays. Hidden states have shape (time, direction, unit, window), so that
every step operates on long contiguous vectors.
"""

import numpy as np

from changeloom.llm.adam import Adam, Weights, sum_by_row
from changeloom.llm.batches import lengths_to_offsets

WINDOW_BYTES = 64

# The symbol that pads a text's last window. Its update gate is zero, so it leaves the hidden state unchanged.
PADDING = 256

_VOCAB_SIZE = 257
_BATCH_WINDOWS = 96
_LEARNING_RATE = 0.03


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ragged texts into padded, non-overlapping windows. Also return each window's text index."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    padded_offsets = lengths_to_offsets(window_counts) * WINDOW_BYTES
    padded = np.full(padded_offsets[-1], PADDING, np.uint16)
    for base, start, end in zip(padded_offsets, offsets, offsets[1:]):
        padded[base : base + end - start] = data[start:end]
    return padded.reshape(-1, WINDOW_BYTES), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def init_weights(units: int, labels: int) -> Weights:
    """Return seeded random weights. A symbol's row holds its inputs to the update gate, reset gate and candidate."""
    rng = np.random.default_rng(0)
    input_weights = np.zeros((2, _VOCAB_SIZE, 3 * units))
    # Vary the update gate bias so that units start with different memory timescales.
    input_weights[:, :, :units] = np.linspace(-3, 1, units)
    input_weights[:, :, 2 * units :] = rng.normal(0, 0.1, (2, _VOCAB_SIZE, units))
    input_weights[:, PADDING, :units] = -1000
    weights = {
        "input": input_weights.reshape(2 * _VOCAB_SIZE, -1),
        "recurrent": rng.normal(0, 0.5 / units**0.5, (2, 3 * units, units)),
        "output": rng.normal(0, 1 / units**0.5, (2, labels, units)),
        "bias": np.zeros((labels, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window). Padding positions are all zero."""
    return _probabilities(weights, _forward(weights, _input_indices(windows)), windows)


def fit(windows: np.ndarray, labels: np.ndarray, units: int, steps: int) -> Weights:
    """Train by backpropagation through time with class-balanced sampling. Each position uses its window's label."""
    class_counts = np.bincount(labels)
    weights = init_weights(units, len(class_counts))
    optimizer = Adam(weights)
    inv_freq = 1 / class_counts[labels]
    batches = np.random.default_rng(0).choice(
        len(windows), (steps, _BATCH_WINDOWS), p=inv_freq / inv_freq.sum()
    )
    for step, batch in enumerate(batches):
        optimizer.step(
            gradients(weights, windows[batch], labels[batch]),
            _LEARNING_RATE * (1 - step / steps),
        )
    return weights


def gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy over all non-padding positions."""
    indices, gate_cache = _input_indices(windows), []
    states = _forward(weights, indices, gate_cache)
    valid_mask = (windows != PADDING).T
    d_logits = _probabilities(weights, states, windows)
    d_logits[:, labels, np.arange(len(windows))] -= valid_mask
    d_logits /= valid_mask.sum()
    d_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = weights["output"].mT @ d_by_direction

    units = states.shape[2]
    d_inputs = np.empty((*indices.shape[:2], 3 * units, len(windows)), states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_carry = 0
    for t in reversed(range(len(indices))):
        update, reset, candidate_proj, candidate = gate_cache[t]
        prev_state = states[t]
        d_state = d_states[t] + d_carry
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_inputs[t])
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_carry = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return {
        "input": sum_by_row(indices, d_inputs, weights["input"]),
        "recurrent": d_recurrent,
        "output": (d_by_direction @ states[1:].mT).sum(axis=0),
        "bias": d_logits.sum(axis=(0, 2))[:, None],
    }


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, window)."""
    symbols = windows.T.astype(np.intp)
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1)


def _forward(
    weights: Weights, indices: np.ndarray, gate_cache: list | None = None
) -> np.ndarray:
    """Return the initial zero state and each step's state. Append each step's gates to ``gate_cache`` if given."""
    recurrent = weights["recurrent"]
    units = recurrent.shape[2]
    states = np.zeros((len(indices) + 1, 2, units, indices.shape[2]), recurrent.dtype)
    for t, step_indices in enumerate(indices):
        prev_state = states[t]
        inputs = weights["input"].take(step_indices, axis=0).mT
        hidden_proj = recurrent @ prev_state
        gates = _sigmoid(
            np.add(
                hidden_proj[:, : 2 * units],
                inputs[:, : 2 * units],
                out=hidden_proj[:, : 2 * units],
            )
        )
        update = gates[:, :units]
        reset = gates[:, units:]
        candidate_proj = hidden_proj[:, 2 * units :]
        candidate = reset * candidate_proj
        candidate += inputs[:, 2 * units :]
        np.tanh(candidate, out=candidate)
        np.add(prev_state, update * (candidate - prev_state), out=states[t + 1])
        if gate_cache is not None:
            gate_cache.append((update, reset, candidate_proj, candidate))
    return states


def _probabilities(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    by_direction = weights["output"] @ states[1:]
    logits = by_direction[:, 0] + by_direction[::-1, 1] + weights["bias"]
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs *= ((windows != PADDING).T / probs.sum(axis=1))[:, None]
    return probs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using ``tanh`` to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
