"""The lower levels of a hierarchical softmax (Morin and Bengio, 2005), which predict a symbol within its class.

Each class is a binary tree with one leaf per symbol. At each internal node, a logistic regression on the network's
hidden state chooses the branch. Leaf probabilities sum to exactly one, and scoring a symbol only evaluates the nodes
on its path.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from changeloom.llm.adam import Weights
from changeloom.llm.batches import lengths_to_offsets
from changeloom.llm.lookup import EmbeddingLookup, RowGradient

_LOGIT_LIMIT = 30


class _Paths(NamedTuple):
    """Root-to-leaf paths for a batch of targets, stored level by level.

    For each step, ``forks`` holds the internal node and ``sides`` the branch taken (1 for left, -1 for right).
    ``order`` sorts targets by descending depth, so the targets that reach any level form a prefix of it.
    """

    order: np.ndarray
    levels: list[tuple[int, int]]
    forks: np.ndarray
    sides: np.ndarray

    def scale(
        self, step_values: np.ndarray, target_values: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Multiply each step's row by its target's row."""
        sorted_values = target_values.take(self.order, axis=0)
        for start, end in self.levels:
            np.multiply(
                step_values[start:end], sorted_values[: end - start], out=out[start:end]
            )
        return out

    def total(self, step_values: np.ndarray) -> np.ndarray:
        """Sum the step values along each target's path."""
        sums = np.zeros((len(self.order), *step_values.shape[1:]), step_values.dtype)
        for start, end in self.levels:
            sums[: end - start] += step_values[start:end]
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(self.order))
        return sums.take(inverse_order, axis=0)


class SymbolTree:
    """Binary trees that store the path from each class root to its symbols. Symbol 0 is padding and has no path.

    Each internal node splits a contiguous range of symbols into halves of roughly equal weight, so frequent symbols
    have short paths. A node's id is the index of the first leaf in its right subtree, and selects its row in the
    ``forks`` and ``fork_bias`` tables. With all-zero rows, each branch's probability is proportional to its weight.
    """

    def __init__(self, symbol_class: np.ndarray, symbol_weight: np.ndarray):
        symbols = 1 + np.argsort(symbol_class[1:], kind="stable")
        classes = symbol_class[symbols]
        weights = symbol_weight[symbols]
        leaves = np.arange(len(symbols))
        self._depth = np.zeros(len(symbol_class), np.uint8)
        self._log_odds = np.zeros(len(symbol_class), np.float32)
        # The node each symbol visits at each level, negated if the path branches right.
        self._turns = [np.zeros(len(symbol_class), np.int32)]

        cum_weights = np.append(0, np.cumsum(weights))
        midpoints = cum_weights[:-1] + weights / 2
        low = np.searchsorted(classes, classes)
        high = np.searchsorted(classes, classes, "right")
        while (needs_split := high - low > 1).any():
            leaves = leaves[needs_split]
            low = low[needs_split]
            high = high[needs_split]
            split = np.searchsorted(
                midpoints, (cum_weights[low] + cum_weights[high]) / 2
            ).clip(low + 1, high - 1)
            left, right = np.diff(cum_weights[[low, split, high]], axis=0).clip(
                weights.min()
            )
            self._log_odds[split] = np.log(right / left)
            self._depth[symbols[leaves]] += 1
            self._turns[-1][symbols[leaves]] = np.where(leaves < split, split, -split)
            self._turns.append(np.zeros(len(symbol_class), np.int32))
            low = np.where(leaves < split, low, split)
            high = np.where(leaves < split, split, high)

    def log_probabilities(
        self, weights: Weights, hidden: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target within its class, given its row of ``hidden``."""
        paths = self._paths(targets)
        node_weights = weights["forks"].take(paths.forks, axis=0)
        odds_against = self._odds_against(
            weights, paths, paths.scale(node_weights, hidden, out=node_weights)
        )
        odds_against += 1
        return -paths.total(np.log(odds_against, out=odds_against))

    def gradients(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_scale: float,
    ) -> tuple[dict[str, RowGradient], np.ndarray]:
        """Return the loss gradients with respect to both tables and ``hidden``.

        The loss is the summed negative log-likelihood multiplied by ``loss_scale``.
        """
        paths = self._paths(targets)
        node_weights = weights["forks"].take(paths.forks, axis=0)
        odds_against = self._odds_against(
            weights,
            paths,
            paths.scale(node_weights, hidden, out=np.empty_like(node_weights)),
        )
        d_logits = (odds_against / (1 + odds_against) * paths.sides * loss_scale)[
            :, None
        ]
        d_terms = d_logits.repeat(hidden.shape[1]).reshape(node_weights.shape)
        d_hidden = paths.total(np.multiply(node_weights, d_terms, out=node_weights))
        lookup = EmbeddingLookup(paths.forks, len(weights["forks"]))
        d_node_weights = lookup.gradient(paths.scale(d_terms, hidden, out=d_terms))
        return {
            "forks": d_node_weights,
            "fork_bias": lookup.gradient(d_logits),
        }, d_hidden

    def _paths(self, targets: np.ndarray) -> _Paths:
        depths = self._depth.take(targets)
        order = np.argsort(~depths, kind="stable")
        targets, level_sizes = (
            targets.take(order),
            (len(order) - np.cumsum(np.bincount(depths))).tolist(),
        )
        signed_nodes = np.concatenate(
            [
                nodes.take(targets[:count])
                for nodes, count in zip(self._turns, level_sizes)
            ]
        )
        levels = list(pairwise(lengths_to_offsets(level_sizes).tolist()))
        return _Paths(
            order,
            levels,
            np.abs(signed_nodes).astype(np.intp),
            np.sign(signed_nodes).astype(np.float32),
        )

    def _odds_against(
        self, weights: Weights, paths: _Paths, terms: np.ndarray
    ) -> np.ndarray:
        """Return the odds against each step's branch. ``terms`` is node weights times hidden state, elementwise."""
        logits = terms @ np.ones(terms.shape[1], terms.dtype)
        logits += weights["fork_bias"].take(paths.forks)
        logits += self._log_odds.take(paths.forks)
        logits *= paths.sides
        return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
