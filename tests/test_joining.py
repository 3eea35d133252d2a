"""Tests for salted lookup joins on skewed join keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeloom.operators.joining import salted_lookup_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_nulls_unmatched_keys_and_duplicates(
    spark, how
):
    left_df = spark.range(300).selectExpr(
        "id % 200 AS id", "nullif(id % 10, 3) AS `the key`"
    )
    lookup_df = spark.range(8).selectExpr(
        "nullif(id, 3) AS `the key`", "id * 2 AS value"
    )
    actual_df = salted_lookup_join(left_df, lookup_df, ["the key"], ["id"], how)
    expected_df = left_df.join(lookup_df, "the key", how)
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())


def test_salted_join_distributes_skewed_key_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(6000).selectExpr("id", "IF(id % 3 = 0, id, 0) AS key")
    lookup_df = session.range(6000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], ["id"]).select(
        "value", F.spark_partition_id().alias("task")
    )
    rows_per_partition = Counter(row.task for row in joined_df.collect())
    assert (
        rows_per_partition.total() == 6000 and max(rows_per_partition.values()) < 1000
    )
