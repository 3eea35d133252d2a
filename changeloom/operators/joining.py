"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.sql import quoted

_SALT_COLUMN = "lookup_salt"


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted ``inner`` or ``left`` join to a lookup table with one row per key. Null keys never match.

    A hash of the ``salt_by`` columns distributes each key's rows over as many buckets as there are shuffle partitions.
    Lookup rows are replicated only for salts that occur, so only frequent keys are duplicated. ``df`` is read
    twice: pass a materialized table, not a parsed log.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*map(quoted, salt_by)), F.lit(num_partitions))
    )
    salted_lookup = (
        salted.select(*map(quoted, join_keys), _SALT_COLUMN)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
