"""Model each table's run duration as a function of record count, and flag slow runs."""

from pyspark.sql import DataFrame

from changeloom.operators.grouping import aggregate_by
from changeloom.operators.run_events import IS_SUCCESS, TARGET, get_apply_events

SLOW_FACTOR = 3


def timed_runs(events: DataFrame) -> DataFrame:
    """Return the successful loads that processed rows and logged a duration. Duplicate log rows count once."""
    runs = get_apply_events(events.where(IS_SUCCESS).distinct())
    return runs.where("record_processed > 0 AND duration_seconds IS NOT NULL").select(
        *TARGET, "logged_at", "record_processed", "duration_seconds"
    )


def fit(runs: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on record count for each table with at least two distinct counts."""
    coefficients = aggregate_by(
        runs,
        ["table_name"],
        runs="count(*)",
        intercept="regr_intercept(duration_seconds, record_processed)",
        slope="regr_slope(duration_seconds, record_processed)",
        varied="min(record_processed) < max(record_processed)",
    )
    return coefficients.where("varied").drop("varied")


def score(runs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``expected_seconds`` and ``is_slow``; both are null for a table without a fitted model."""
    expected = "intercept + slope * record_processed"
    return runs.join(coefficients, "table_name", "left").selectExpr(
        *runs.columns,
        f"{expected} AS expected_seconds",
        f"duration_seconds > {SLOW_FACTOR} * ({expected}) AS is_slow",
    )
