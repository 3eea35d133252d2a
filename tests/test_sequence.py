"""Test ordered scans over skewed keys and link chain resolution."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from changeloom.functions.blocks import blocks_above, blocks_containing
from changeloom.operators import sequence
from changeloom.operators.history import find_field_changes
from changeloom.operators.lineage import resolve_link_chains
from changeloom.operators.sequence import KeyedSequence
from changeloom.sources.frames import create_local_df
from tests.builders import add_rows, make_record
from tests.items import ITEM

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a sequence in which half the rows share one key and one leading sort value.

    The ``rare`` column is entirely null in some segments.
    """
    df = spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, -1, id % 5001) AS key",
        "array(0L, xxhash64(id)) AS position",
        "IF(id % 3001 = 0, id, NULL) AS rare",
    )
    return KeyedSequence.of(df, ["key"])


def test_only_hot_key_is_split_into_small_segments(skewed):
    assert (
        skewed.rows.groupBy(*skewed.partition).count().agg({"count": "max"}).first()[0]
        < ROWS / 16
    )
    assert skewed.rows.where("key <> -1").select("segment").distinct().count() == 1


def test_scans_match_native_window_functions(skewed):
    scanned = skewed.scan(
        a=sequence.previous_non_null("rare"),
        b=sequence.next_non_null("rare"),
        c=sequence.count_before("id % 3 = 0"),
        d=sequence.count_after("id % 3 = 0"),
        e=sequence.max_before("rare"),
        f=sequence.max_after("rare"),
        g=sequence.min_after("rare"),
    )
    preceding_window, following_window = (
        f"OVER (PARTITION BY key ORDER BY position {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    expected_df = skewed.rows.selectExpr(
        "id",
        f"last(rare, true) {preceding_window}",
        f"last(rare, true) {following_window}",
        f"count_if(id % 3 = 0) {preceding_window}",
        f"count_if(id % 3 = 0) {following_window}",
        f"max(rare) {preceding_window}",
        f"max(rare) {following_window}",
        f"min(rare) {following_window}",
    )
    assert sorted(scanned.rows.select("id", *"abcdefg").collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize("carried", ["text", "struct(text)", "CAST(text AS VARIANT)"])
def test_sort_bytes_per_task_are_bounded_for_highly_compressible_data(
    spark, set_conf, carried
):
    set_conf("spark.changeloom.sortBytes", "500000")
    text_df = spark.range(2000).selectExpr("id", "repeat('x', 5000) AS text")
    input_df = text_df.selectExpr(
        "id AS key", "array(id) AS position", f"{carried} AS carried"
    )
    scanned_df = (
        KeyedSequence.of(input_df, ["key"])
        .scan(older=sequence.count_before("true"))
        .rows.where("older = 0")
    )
    rows_per_task = Counter(scanned_df.select(F.spark_partition_id()).collect())
    assert (
        rows_per_task.total() == 2000
        and max(rows_per_task.values()) * 5000 < 2 * 500_000
    )


@pytest.mark.parametrize("hot_records", [0, 400])
def test_field_changes_of_wide_records_are_correct_and_distributed_across_tasks(
    spark, set_conf, data, hot_records
):
    set_conf("spark.changeloom.sortBytes", "150000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = [0 if i < hot_records else 1 + i // 2 for i in range(800)]
    # The "rare" field is absent from entire segments of the hot key.
    payloads = [{f"f{field}": i or None for field in range(30)} for i in range(800)]
    for i in range(0, 800, 90):
        payloads[i]["rare"] = i // 180
    add_rows(
        data,
        "log",
        [make_record(i, "u", {"id": keys[i]}, payloads[i]) for i in range(800)],
    )
    values = sorted(
        (keys[i], name, i, value if value is None else str(value))
        for i in range(800)
        for name, value in payloads[i].items()
    )
    expected = [
        (*new, old[3])
        for old, new in pairwise(values)
        if old[:2] == new[:2] and old[3] != new[3]
    ]

    changes_df = find_field_changes(spark.read.parquet(str(data / "log.parquet")), ITEM)
    rows = changes_df.select(
        "id",
        "column_name",
        "landing_key",
        "new_text",
        "old_text",
        F.spark_partition_id(),
    ).collect()
    assert sorted(row[:-1] for row in rows) == expected
    assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 6


def test_resolves_long_link_chains_and_terminates_on_cycles(spark):
    chain = {node: node + 1 for node in range(70)}
    cycles = {100: 101, 101: 102, 102: 100, 103: 100, 104: 104}
    links = (
        {"origin": node, "successor": successor}
        for node, successor in (chain | cycles | {200: 69}).items()
    )
    resolved_rows = resolve_link_chains(
        create_local_df(spark, links, "origin BIGINT, successor BIGINT")
    ).collect()
    expected = (
        {node: (70, 70 - node) for node in chain}
        | dict.fromkeys(cycles, (None, None))
        | {200: (70, 2)}
    )
    assert sorted(
        (row.origin, (row.final, row.hops)) for row in resolved_rows
    ) == sorted(expected.items())


def test_value_shares_one_block_with_each_smaller_bound_and_none_with_others(spark):
    rows = (
        spark.range(70)
        .selectExpr("id", blocks_containing("id"), blocks_above("id", "69"))
        .collect()
    )
    for value, value_blocks, _ in rows:
        assert [
            len(set(value_blocks) & set(bound_blocks)) for _, _, bound_blocks in rows
        ] == [value > bound for bound in range(70)]
