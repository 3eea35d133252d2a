"""Helpers for building small DataFrames from driver-side data, such as per-table job results."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, ignoring keys that are not in the schema.

    Unlike with ``createDataFrame`` on a list, evaluating the result does not start Python workers.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_array = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), ArrayType(row_type)
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be eliminated."""
    return create_local_df(spark, [], schema).limit(0)
