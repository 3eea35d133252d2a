"""Delivery checks for invalid, conflicting, duplicate, out-of-order and missing records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from changeloom.functions.documents import evaluate_once, text
from changeloom.functions.sql import literal
from changeloom.functions.times import seconds_between
from changeloom.functions.values import try_cast_text
from changeloom.operators.batches import is_pending
from changeloom.operators.decode import (
    IS_TOMBSTONE,
    OPERATION,
    key_value_exprs,
    message_key_expr,
    parse,
    parse_metadata,
    payload_value,
    with_record_time,
)
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.logs import (
    TableLogs,
    decode_all_changes,
    decode_all,
    key_label_exprs,
    transform_and_union,
)
from changeloom.operators.naming import AliasedTarget
from changeloom.operators.sequence import KeyedSequence, max_before, previous_non_null
from changeloom.tables import TableSpec

# 32-byte hash of a record's metadata and content. Length prefixes disambiguate nulls and the field boundary.
MESSAGE_DIGEST = """unhex(sha2(concat_ws(':',
    CAST(coalesce(octet_length(record_metadata), -1) AS STRING),
    CAST(coalesce(octet_length(record_content), -1) AS STRING),
    record_metadata, record_content), 256))"""


def find_rejected_records(logs: TableLogs) -> DataFrame:
    """Return the raw records that can never be applied, with reason BAD_PAYLOAD or NULL_KEY."""

    def find_for_table(spec: TableSpec, records: DataFrame) -> DataFrame:
        has_null_key = " OR ".join(
            f"{value} IS NULL" for value in key_value_exprs(spec).values()
        )
        rejected = parse(records.where(f"NOT {IS_TOMBSTONE}")).where(
            f"payload IS NULL OR {has_null_key}"
        )
        return rejected.selectExpr(
            "table_name",
            "landing_key",
            "IF(payload IS NULL, 'BAD_PAYLOAD', 'NULL_KEY') AS reason",
            "record_metadata",
            "record_content",
        )

    return transform_and_union(logs, find_for_table)


def find_key_conflicts(logs: TableLogs) -> DataFrame:
    """Return one row per record and key column where the message key and payload values differ."""

    def find_for_table(spec: TableSpec, records: DataFrame) -> DataFrame:
        comparison_structs = ", ".join(
            f"struct({literal(column.name)} AS column_name,"
            f" {message_key_expr(column)} AS message_value, {payload_value(column)} AS payload_value)"
            for column in spec.key_columns
        )
        comparisons = parse(records).selectExpr(
            "*", f"inline(array({comparison_structs}))"
        )
        return comparisons.where("message_value <> payload_value").selectExpr(
            "table_name",
            "landing_key",
            "column_name",
            "message_value",
            "payload_value",
            f"{OPERATION} AS operation",
        )

    return transform_and_union(logs, find_for_table)


def find_duplicate_messages(records: DataFrame) -> DataFrame:
    """Return each group of duplicate records with parseable metadata, and the spread of its load times."""
    messages = aggregate_by(
        parse_metadata(records).where("metadata IS NOT NULL"),
        ["table_name", f"{MESSAGE_DIGEST} AS digest"],
        first_landing_key="min(landing_key)",
        last_landing_key="max(landing_key)",
        copies="count(*)",
        spread_seconds=seconds_between("min(dw_created_date)", "max(dw_created_date)"),
    )
    return messages.where("copies > 1").drop("digest")


def find_out_of_order_changes(
    logs: TableLogs, checkpoints: Mapping[str, int]
) -> DataFrame:
    """Return changes that landed after a newer change to the same key.

    ``crosses_checkpoint`` marks pending changes for which a newer change was already
    applied: the next load would overwrite newer state with stale data.
    """
    timestamped = decode_all_changes(logs).where("source_ts_ms IS NOT NULL")
    entries = timestamped.selectExpr(
        "table_name",
        "row_id",
        "row_key",
        "landing_key",
        "source_ts_ms",
        "array(landing_key) AS position",
    )
    pending = is_pending(checkpoints)
    scanned = KeyedSequence.of(entries, ["row_id", "table_name"]).scan(
        latest=max_before("source_ts_ms"),
        latest_applied=max_before(f"IF({pending}, NULL, source_ts_ms)"),
    )
    return scanned.rows.where("latest > source_ts_ms").selectExpr(
        "table_name",
        "landing_key",
        "row_key",
        "latest - source_ts_ms AS behind_ms",
        f"({pending} AND latest_applied > source_ts_ms) IS TRUE AS crosses_checkpoint",
    )


def find_tombstones_without_delete(logs: TableLogs, targets: TableLogs) -> DataFrame:
    """Return keys whose last message is a tombstone but whose latest change, if any, is not a delete.

    The connector emits a tombstone after every delete, and loads ignore tombstones.
    The delete for such a key was probably lost, so its ``live_rows`` stay live indefinitely.
    Message order falls back to the landing key when a record time is missing.
    """
    messages = with_record_time(decode_all(logs)).where("row_id IS NOT NULL")
    messages = messages.selectExpr(
        "*", f"{IS_TOMBSTONE} AS is_tombstone", "payload IS NOT NULL AS is_change"
    )

    def get_live_rows(spec: TableSpec, target: DataFrame) -> DataFrame:
        aliased = AliasedTarget.of(target, spec)
        live_rows = aliased.rows.where(f"NOT {aliased['is_deleted']}")
        return live_rows.selectExpr(
            f"{literal(spec.name)} AS table_name", *key_label_exprs(spec), "stored"
        )

    key_states = aggregate_by(
        messages.unionByName(
            transform_and_union(targets, get_live_rows), allowMissingColumns=True
        ),
        ["table_name", "row_id", "row_key"],
        tombstone="max(struct(record_time, landing_key)) FILTER (WHERE is_tombstone)",
        change=latest_value_expr(
            "struct(record_time, landing_key, operation)", "is_change"
        ),
        live_rows="count(stored)",
    )
    is_last = "coalesce(tombstone.record_time >= change.record_time, tombstone.landing_key > change.landing_key, true)"
    return key_states.where(
        f"tombstone IS NOT NULL AND change.operation IS DISTINCT FROM 'd' AND {is_last}"
    ).selectExpr(
        "table_name",
        "row_key",
        "tombstone.landing_key AS tombstone_landing_key",
        "tombstone.record_time AS tombstone_time",
        "change.landing_key AS last_change_landing_key",
        "change.operation AS last_operation",
        "live_rows",
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, which deduplicates
    redeliveries and leaves one row for up to 64 messages.
    """
    partition_keys = ["table_name", "topic", "partition_no"]
    offsets = evaluate_once(
        parse_metadata(records),
        topic=text("metadata", "topic"),
        partition_no=try_cast_text(text("metadata", "partition"), "BIGINT"),
        offset_no=try_cast_text(text("metadata", "offset"), "BIGINT"),
    ).dropna(subset=[*partition_keys, "offset_no"])
    bitmaps = aggregate_by(
        offsets,
        [*partition_keys, "offset_no & -64 AS base"],
        bits="bit_or(shiftleft(1L, CAST(offset_no & 63 AS INT)))",
    ).selectExpr("*", "array(base) AS position")
    scanned = KeyedSequence.of(bitmaps, partition_keys).scan(
        before=previous_non_null("base + (length(bin(bits)) - 1)")
    )
    unpack_expr = (
        "transform(sequence(0, 63), bit -> IF(getbit(bits, bit) = 1, base + bit, NULL))"
    )
    unpacked = scanned.rows.selectExpr(
        *partition_keys, f"array_compact(array_prepend({unpack_expr}, before)) AS seen"
    )
    offset_pairs = unpacked.selectExpr(
        *partition_keys, "inline(arrays_zip(seen, slice(seen, 2, 64))) AS (low, high)"
    )
    return offset_pairs.where("high - 1 > low").selectExpr(
        *partition_keys,
        "low + 1 AS gap_start",
        "high - 1 AS gap_end",
        "try_subtract(high - 1, low) AS missing_count",
    )
