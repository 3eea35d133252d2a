"""Aggregation helpers built on SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(
    df: DataFrame, group_exprs: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``group_exprs`` and compute one named aggregate per keyword argument."""
    agg_columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return df.groupBy(*map(F.expr, group_exprs)).agg(*agg_columns)


def latest_value_expr(value: str, condition: str | None = None) -> str:
    """Build an aggregate expression for the value on the decoded record with the highest position.

    Unlike a ranking window, it is partially aggregated before the shuffle, so even a hot key
    shuffles only one row per input task.
    """
    position = f"IF({condition}, position, NULL)" if condition else "position"
    return f"max_by({value}, {position})"


def hll_sketch_expr(value: str) -> str:
    """Build an aggregate expression for a mergeable HyperLogLog sketch of non-null values (0.8% standard error).

    Values are hashed first because the sketch would skip empty strings.
    """
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), 14)"
