"""A one-layer causal self-attention network in numpy.

With a single head, the key projection folds into the query's and the output projection into the value's, so one
matrix represents each pair. The network reads symbols and predicts the next one using a hierarchical softmax over the
vocabulary: first its class, then the symbol within the class, both from the same hidden state.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from changeloom.llm.adam import Adam, Weights
from changeloom.llm.batches import enumerate_rows, lengths_to_offsets
from changeloom.llm.lookup import EmbeddingLookup, RowAdagrad, RowGradient
from changeloom.llm.symbol_tree import SymbolTree

# The symbol before a text's start and after its end. It is never predicted.
PADDING = 0

_BATCH_WINDOWS = 384
_MIN_ODDS = 1e-30

# The weights with a row per symbol. Adagrad's steps shrink as a row is used, so they start larger than Adam's.
_LOOKUP_TABLES = ("embedding", "forks", "fork_bias")
_TABLE_LEARNING_RATE_FACTOR = 30


@dataclass(frozen=True)
class AttentionShape:
    """The network's dimensions. Each window predicts its last ``stride`` tokens; the rest overlaps the previous window.

    ``symbols`` is the size of the vocabulary, padding included, and ``classes`` that of the softmax's first level.
    The other defaults are small because every token of a corpus is used for both training and scoring.
    """

    width: int = 8
    window: int = 16
    stride: int = 12
    classes: int = 16
    symbols: int = 2**16

    def __post_init__(self):
        if not 0 < self.stride <= self.window or not 0 < self.classes < self.symbols:
            raise ValueError(
                "the stride must fit the window, and there must be more symbols than classes"
            )


def init_weights(shape: AttentionShape, class_priors: np.ndarray) -> Weights:
    """Return seeded random weights whose initial predictions approximate the class priors."""
    rng = np.random.default_rng(0)
    weights = {
        "embedding": rng.normal(0, 0.3, (shape.symbols, shape.width)),
        "position": rng.normal(0, 0.3, (shape.window, shape.width)),
        "query": rng.normal(0, 0.1, (shape.width, shape.width)),
        "value": rng.normal(0, 0.1, (shape.width, shape.width)),
        "output": rng.normal(0, 0.1, (shape.classes, shape.width)),
        "bias": np.log(class_priors)[:, None],
        "forks": rng.normal(0, 0.03, (shape.symbols, shape.width)),
        "fork_bias": np.zeros((shape.symbols, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def split_into_windows(
    symbols: np.ndarray, offsets: np.ndarray, shape: AttentionShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows, with each symbol of the ragged texts a target once, and each text's window offset.

    A row holds ``window + 1`` symbols of one text: all but the last are inputs, and the last ``stride`` are targets.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // shape.stride)
    left_padding = shape.window + 1 - shape.stride
    padded_offsets = lengths_to_offsets(left_padding + counts * shape.stride)
    padded = np.full(padded_offsets[-1] + shape.window + 1, PADDING, symbols.dtype)
    for padded_start, start, end in zip(
        padded_offsets + left_padding, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = symbols[start:end]
    text_indices, window_indices = enumerate_rows(counts)
    return sliding_window_view(padded, shape.window + 1)[
        padded_offsets[text_indices] + window_indices * shape.stride
    ], lengths_to_offsets(counts)


class AttentionNetwork:
    """A network defined by its weights, each symbol's class, and optional positive symbol ``counts`` (default: uniform).

    Inputs and hidden states have a row per token, matching the lookup layout. Attention, context and exponentiated logits
    have a column per token, so that a softmax works on long contiguous vectors however small the network is.
    """

    def __init__(
        self,
        shape: AttentionShape,
        weights: Weights,
        symbol_class: np.ndarray,
        counts: np.ndarray | None = None,
    ):
        self.shape = shape
        self.weights = weights
        self._symbol_class = symbol_class
        self._tree = SymbolTree(
            symbol_class, np.ones(len(symbol_class)) if counts is None else counts
        )
        # The causal mask of a whole batch: no query attends to a later position.
        is_future = np.arange(shape.window)[:, None] > np.arange(
            shape.window - shape.stride, shape.window
        )
        self._mask = np.tile(
            np.where(is_future, np.float32(-np.inf), 0), _BATCH_WINDOWS
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's targets, with zero for padding."""
        result = np.empty((len(windows), self.shape.stride), self.weights["bias"].dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = windows[start : start + _BATCH_WINDOWS].astype(np.intp)
            *_, hidden, exp_logits = self._forward(batch)
            targets, class_indices, target_mask = self._targets(batch)
            log_probs = (
                np.log(
                    exp_logits.take(class_indices).clip(_MIN_ODDS)
                    / exp_logits.sum(axis=0)
                )
                * target_mask
            )
            log_probs += self._tree.log_probabilities(self.weights, hidden, targets)
            result[start : start + _BATCH_WINDOWS] = log_probs.reshape(len(batch), -1)
        return result

    def learn(self, windows: np.ndarray, learning_rate: float) -> None:
        """Train for one epoch, in seeded random order, with a linearly decaying learning rate."""
        optimiser = Adam(
            {
                name: value
                for name, value in self.weights.items()
                if name not in _LOOKUP_TABLES
            }
        )
        table_optimisers = {
            name: RowAdagrad(self.weights[name]) for name in _LOOKUP_TABLES
        }
        order = np.random.default_rng(0).permutation(len(windows))
        for start in range(0, len(order), _BATCH_WINDOWS):
            gradients = self.gradients(
                windows.take(order[start : start + _BATCH_WINDOWS], axis=0)
            )
            decayed_rate = learning_rate * (1 - start / len(order))
            optimiser.step(gradients, decayed_rate)
            for name, table_optimiser in table_optimisers.items():
                table_optimiser.step(
                    gradients[name], decayed_rate * _TABLE_LEARNING_RATE_FACTOR
                )

    def gradients(self, windows: np.ndarray) -> dict[str, np.ndarray | RowGradient]:
        """Return the gradients of the targets' mean negative log-likelihood."""
        weights = self.weights
        batch = windows.astype(np.intp)
        inputs, query_inputs, queries, attention, context, hidden, exp_logits = (
            self._forward(batch)
        )
        targets, class_indices, target_mask = self._targets(batch)
        target_weight = exp_logits.dtype.type(1 / np.count_nonzero(target_mask))
        d_logits = np.multiply(
            exp_logits,
            target_mask * target_weight / exp_logits.sum(axis=0),
            out=exp_logits,
        )
        d_logits.ravel()[class_indices] -= target_mask * target_weight
        d_tree, d_hidden = self._tree.gradients(weights, hidden, targets, target_weight)
        d_hidden += d_logits.T @ weights["output"]
        d_hidden *= hidden > 0
        d_context = d_hidden @ weights["value"]
        d_context_t = np.ascontiguousarray(d_context.T)
        d_scores = _matmul_per_window(inputs, d_context_t)
        d_scores -= np.einsum("dt,dt->t", d_context_t, context)
        d_scores *= attention
        d_queries = _matmul_per_window(inputs.mT, d_scores)
        windowed_shape = len(batch), self.shape.stride, self.shape.width
        d_inputs = _reshape_by_window(attention, len(batch)) @ d_context.reshape(
            windowed_shape
        )
        d_inputs += _reshape_by_window(d_scores, len(batch)) @ queries.reshape(
            windowed_shape
        )
        d_inputs[:, -self.shape.stride :] += (
            d_queries.T @ weights["query"] + d_hidden
        ).reshape(windowed_shape)
        lookup = EmbeddingLookup(batch[:, :-1].ravel(), len(weights["embedding"]))
        return {
            "embedding": lookup.gradient(d_inputs.reshape(-1, self.shape.width)),
            "position": d_inputs.sum(axis=0),
            "query": d_queries @ query_inputs,
            "value": (context @ d_hidden).T,
            "output": d_logits @ hidden,
            "bias": d_logits.sum(axis=1, keepdims=True),
            **d_tree,
        }

    def _forward(self, batch: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return every layer's output, ending with the unnormalised class probabilities."""
        weights = self.weights
        inputs = weights["embedding"].take(batch[:, :-1], axis=0)
        inputs += weights["position"]
        query_inputs = inputs[:, -self.shape.stride :].reshape(-1, self.shape.width)
        queries = query_inputs @ weights["query"].T.copy()
        scores = _matmul_per_window(inputs, np.ascontiguousarray(queries.T))
        for start in range(0, len(query_inputs), self._mask.shape[1]):
            scores[:, start : start + self._mask.shape[1]] += self._mask[
                :, : len(query_inputs) - start
            ]
        attention = _stable_exp(scores)
        attention *= 1 / attention.sum(axis=0)
        context = _matmul_per_window(inputs.mT, attention)
        hidden = context.T @ weights["value"].T.copy()
        hidden += query_inputs
        hidden.clip(0, np.inf, out=hidden)
        logits = weights["output"] @ np.ascontiguousarray(hidden.T)
        logits += weights["bias"]
        return (
            inputs,
            query_inputs,
            queries,
            attention,
            context,
            hidden,
            _stable_exp(logits),
        )

    def _targets(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the targets, the index of each one's class in the flattened logits, and a non-padding mask."""
        targets = batch[:, -self.shape.stride :].ravel()
        return (
            targets,
            self._symbol_class.take(targets) * len(targets) + np.arange(len(targets)),
            targets != PADDING,
        )


def _reshape_by_window(columns: np.ndarray, num_windows: int) -> np.ndarray:
    """Return a view of the token columns as one matrix per window."""
    return columns.reshape(len(columns), num_windows, -1).swapaxes(0, 1)


def _matmul_per_window(matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply each token's column by the matrix of its window."""
    result = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
    np.matmul(
        matrices,
        _reshape_by_window(columns, len(matrices)),
        out=_reshape_by_window(result, len(matrices)),
    )
    return result


def _stable_exp(logits: np.ndarray) -> np.ndarray:
    """Subtract each column's maximum and exponentiate in place. Clipping would give wrong gradients for large logits."""
    logits -= logits.max(axis=0)
    return np.exp(logits, out=logits)
