"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008), fitted in NumPy.

Shallow boosted trees generate candidate rules: every root-to-node path is a conjunction of threshold conditions.
Lasso logistic regression then selects and weights a small subset of them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_THRESHOLDS = 255
_SHRINKAGE = 0.3
_MIN_GAIN = 0.5


class Condition(NamedTuple):
    """A split condition on one feature: ``value > threshold`` if ``above``, else ``value <= threshold``."""

    feature: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


class Ensemble(NamedTuple):
    """A linear model whose log odds are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]


def fit_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, penalty: float
) -> Ensemble:
    """Fit an ensemble to 0/1 labels. ``penalty`` is the L1 regularization strength, relative to the summed log loss."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return Ensemble(prior, {})
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(_boosted_paths(features, labels, prior, trees, depth), key=len):
        rules_by_coverage.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())
    rows_by_rule = [
        np.flatnonzero(evaluate_rule(rule, features)).astype(np.int32) for rule in rules
    ]
    intercept, weights = lasso_logistic(rows_by_rule, labels, prior, penalty)
    return Ensemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy all of a rule's conditions."""
    return np.logical_and.reduce(
        [
            (features[:, feature] > threshold) == above
            for feature, above, threshold in rule
        ]
    )


def lasso_logistic(
    rows_by_feature: list[np.ndarray],
    labels: np.ndarray,
    intercept: float,
    penalty: float,
    max_iter: int = 100,
) -> tuple[float, np.ndarray]:
    """Fit and return the intercept and weights for binary features, each given as the row indices where it is 1.

    Uses coordinate descent with soft-thresholded Newton steps. Most iterations update only the non-zero weights.
    """
    rows_by_feature = [np.arange(len(labels)), *rows_by_feature]
    weights = np.zeros(len(rows_by_feature))
    margins = np.full(len(labels), intercept)
    probs = _sigmoid(margins)
    for iteration in range(max_iter):
        is_full_pass, max_step = iteration % 10 == 0, 0.0
        for column in (
            range(len(rows_by_feature))
            if is_full_pass
            else [0, *np.flatnonzero(weights[1:]) + 1]
        ):
            rows = rows_by_feature[column]
            row_probs = probs[rows]
            hessian = row_probs @ (1 - row_probs) + 1e-9
            unpenalized = weights[column] + (labels[rows] - row_probs).sum() / hessian
            new_weight = np.sign(unpenalized) * max(
                abs(unpenalized) - (penalty if column else 0) / hessian, 0
            )
            if step := np.clip(new_weight - weights[column], -1, 1):
                weights[column] += step
                margins[rows] += step
                probs[rows] = _sigmoid(margins[rows])
                max_step = max(max_step, abs(step))
        if is_full_pass and max_step < 1e-3:
            break
    return float(intercept + weights[0]), weights[1:]


def _boosted_paths(
    features: np.ndarray, labels: np.ndarray, prior: float, trees: int, depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees, each on a random half of the features, and yield the path to every node."""
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, features.T)
        ]
    )
    rng = np.random.default_rng(0)
    margins = np.full(len(labels), prior)
    for _ in range(trees):
        probs = _sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_ids = np.sort(rng.permutation(len(bins))[: (len(bins) + 1) // 2])
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < depth and _find_best_split(
                bins[feature_ids][:, rows], residuals[rows], hessians[rows]
            )
            if not split:
                margins[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            feature = int(feature_ids[split[0]])
            values = features[rows, feature]
            above = bins[feature, rows] > split[1]
            threshold = float(values[~above].max() + values[above].min()) / 2
            for side in (False, True):
                nodes.append(
                    ((*path, Condition(feature, side, threshold)), rows[above == side])
                )
                yield nodes[-1][0]


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return candidate split points: quantiles, plus the values just below the widest gaps, which separate clusters."""
    values = np.unique(column)
    gap_starts = values[
        np.argsort(-np.diff(values), kind="stable")[: _MAX_THRESHOLDS // 4]
    ]
    return np.union1d(
        np.quantile(column, np.linspace(0, 1, _MAX_THRESHOLDS), method="lower"),
        gap_starts,
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the best split as (row of ``bins``, last bin of the left child), or None if its gain is too small."""
    num_bins = bins.max() + 1
    left_residual = np.stack(
        [np.bincount(row, residuals, num_bins) for row in bins]
    ).cumsum(axis=1)
    left_hessian = np.stack(
        [np.bincount(row, hessians, num_bins) for row in bins]
    ).cumsum(axis=1)
    residual = residuals.sum()
    hessian = hessians.sum()
    gains = left_residual**2 / (left_hessian + 1) + (
        residual - left_residual
    ) ** 2 / (hessian - left_hessian + 1)
    return (
        divmod(int(gains.argmax()), num_bins)
        if gains.max() - residual**2 / (hessian + 1) > _MIN_GAIN
        else None
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
