"""Helpers for comparing a plan's output with its brute-force reference implementation."""

from pathlib import Path

import pytest

from tests.naive import estimates, loading, logs, runs
from tests.naive.world import World, nulls_last

# Expected column names and types for each plan.
COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("plan_columns.txt").read_text().splitlines()
)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: nulls_last(*row))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def check_plan(spark, plan, dataset: World) -> None:
    """Run a plan on the dataset, check its schema, and check its rows against the reference function of the same name."""
    result_df = plan(spark, dataset.folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[plan.__name__]
    rows = list(map(tuple, result_df.collect()))
    if hasattr(estimates, plan.__name__):
        getattr(estimates, plan.__name__)(dataset, rows)
    else:
        (reference_module,) = (
            module for module in (loading, logs, runs) if hasattr(module, plan.__name__)
        )
        assert_same_rows(rows, getattr(reference_module, plan.__name__)(dataset))
