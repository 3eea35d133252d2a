"""Numerical checks for analytic gradients."""

import numpy as np
import pytest


def assert_gradients_match(loss_fn, weights: dict, gradients: dict) -> None:
    """Assert that each gradient matches the central finite difference of ``loss_fn()`` along a random direction."""
    for name, weight in weights.items():
        perturbation = 1e-6 * np.random.default_rng(0).normal(size=weight.shape)
        weight += perturbation
        loss_plus = loss_fn()
        weight -= 2 * perturbation
        loss_minus = loss_fn()
        weight += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        ), name
