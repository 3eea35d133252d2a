"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions.sql import quoted

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a non-null join ``key``. Ids may be null or duplicated, so the key also hashes the text."""
    digest = F.xxhash64(doc_id(), text_or_empty()).alias("digest")
    return F.struct(F.coalesce(doc_id(), F.lit(0)).alias("id"), digest).alias("key")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with an operator's own columns."""
    return F.struct(*map(quoted, df.columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise recompute it in every call of a lambda that uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a ``salt`` column that spreads each key's rows over as many buckets as there are shuffle partitions."""
    return df.withColumn(
        "salt",
        F.pmod(F.xxhash64(*hash_cols), F.lit(get_shuffle_partitions(df))).cast("int"),
    )


def with_group_min(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per non-null ``key_col`` to each row, salting the key to avoid skew."""
    salted = with_salt(df, *df.columns)
    partial_mins = salted.groupBy(key_col, "salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key_col))
    )
    return salted.join(group_mins, [key_col, "salt"]).drop("salt")
