"""Compact a change log to the records and values that are still needed."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from changeloom.functions.documents import get_field, get_object_fields
from changeloom.functions.sql import literal
from changeloom.functions.values import JsonKind, is_placeholder_variant
from changeloom.operators.decode import (
    IS_UPSERT,
    OPERATION_CLASS,
    decode_change_records,
    decode,
    is_field_available,
    payload_value,
    with_record_time,
)
from changeloom.operators.fields import IS_DATA_FIELD, with_value_kind
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.joining import salted_lookup_join
from changeloom.operators.naming import AliasedTarget, select_with_target_names
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec


def get_latest_per_operation_class(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's latest upsert, latest delete and latest change with a null operation.

    ``rn_primary`` is the change's rank among all changes for its key, latest first. Selection and
    ranking use only keys and positions, and only the selected records are read again.
    """
    keys = spec.key_aliases
    key_positions = materialize(
        decode_change_records(records, spec).selectExpr(
            *keys, "position", f"{OPERATION_CLASS} AS class"
        )
    )
    max_positions = ", ".join(
        f"max(position) FILTER (WHERE class <=> {op_class})"
        for op_class in ("'rcu'", "'d'", "NULL")
    )
    joined = salted_lookup_join(
        key_positions,
        aggregate_by(
            key_positions, keys, heads=f"array_compact(array({max_positions}))"
        ),
        keys,
        ["position"],
    )
    ranks = aggregate_by(
        joined.selectExpr("position", "explode(heads) AS head").where(
            "position >= head"
        ),
        ["element_at(head, -1) AS landing_key"],
        rn_primary="count(*)",
    )
    return select_with_target_names(
        with_record_time(decode(records.join(ranks, "landing_key"), spec)),
        spec,
        "landing_key",
        "operation",
        f"{OPERATION_CLASS} AS operation_class",
        "rn_primary",
        "record_time AS record_created_date",
        *keys,
        *((column, payload_value(column)) for column in spec.value_columns),
    )


def get_retention_reasons(
    records: DataFrame, spec: TableSpec, checkpoint: int
) -> DataFrame:
    """Return the ``landing_key`` and ``keep_reason`` of each record that a compacted log must retain.

    PENDING: above the checkpoint. LATEST: the latest applied change for a key and operation
    class. VALUE: the latest applied change that provides a value for one of a key's fields.
    """
    applied = records.where(f"landing_key <= {literal(checkpoint)}")
    is_available = f"(column_name, value) -> {IS_DATA_FIELD} AND NOT {is_placeholder_variant('value')}"
    # Most changes for a key have the same set of fields, so deduplicate them before the explode.
    field_sets = aggregate_by(
        decode_change_records(applied, spec),
        [
            *spec.key_aliases,
            f"coalesce({OPERATION_CLASS}, '') AS class",
            f"map_keys(map_filter({get_object_fields('payload')}, {is_available})) AS sent",
        ],
        position="max(position)",
    )
    exploded = field_sets.selectExpr(
        *spec.key_aliases,
        "position",
        "posexplode(array_prepend(sent, class)) AS (place, role)",
    )
    retained = aggregate_by(
        exploded,
        [*spec.key_aliases, "place = 0 AS is_latest", "role"],
        landing_key="element_at(max(position), -1)",
    )
    reasons = aggregate_by(
        retained,
        ["landing_key"],
        keep_reason="IF(bool_or(is_latest), 'LATEST', 'VALUE')",
    )
    pending = records.where(f"landing_key > {literal(checkpoint)}")
    return reasons.union(pending.selectExpr("landing_key", "'PENDING' AS keep_reason"))


def recovered_values(
    records: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    placeholder_columns: Collection[str],
) -> DataFrame:
    """Return the value a merge would use, and its origin, for each upserted key and placeholder column.

    ``origin`` is OWN (the latest upsert), BATCH (another change), TARGET (the
    target row keeps its value) or NONE.
    """
    columns = [
        column for column in spec.value_columns if column.name in placeholder_columns
    ]
    latest_exprs = {
        f"sender_{index}": latest_value_expr(
            f"struct(landing_key, {get_field('payload', column.name)} AS value)",
            is_field_available(column),
        )
        for index, column in enumerate(columns)
    }
    per_key = aggregate_by(
        decode_change_records(records, spec),
        spec.key_aliases,
        upsert=latest_value_expr("landing_key", IS_UPSERT),
        **latest_exprs,
    )
    target_keys = (
        AliasedTarget.of(target, spec)
        .rows.select(*spec.key_aliases, "stored")
        .distinct()
    )
    map_entries = ", ".join(
        f"{literal(column.name)}, {alias}"
        for column, alias in zip(columns, latest_exprs)
    )
    latest_by_column = f"CAST(map({map_entries}) AS MAP<STRING, STRUCT<landing_key: BIGINT, value: VARIANT>>)"
    cells = (
        per_key.where("upsert IS NOT NULL")
        .join(target_keys, spec.key_aliases, "left")
        .selectExpr("*", f"explode({latest_by_column}) AS (column_name, sender)")
    )
    return select_with_target_names(
        cells,
        spec,
        *spec.key_aliases,
        "column_name",
        """CASE
            WHEN sender.landing_key = upsert THEN 'OWN'
            WHEN sender IS NOT NULL THEN 'BATCH'
            WHEN stored THEN 'TARGET'
            ELSE 'NONE' END AS origin""",
        "sender.landing_key AS from_landing_key",
        "CAST(sender.value AS STRING) AS value_text",
    )


def unmapped_values(
    applied: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return, for each target key, the latest value of every field in its latest upsert that ``spec`` does not map.

    The result has the key aliases, ``column_name``, ``value_text``, ``from_landing_key`` and the value's ``kind``.
    """
    mapped_names = ", ".join(
        literal(column.name.upper()) for column in (*spec.columns, *spec.key_columns)
    )
    is_unmapped = f"(column_name, value) -> {IS_DATA_FIELD} AND upper(column_name) NOT IN ({mapped_names})"
    # Use explode_outer so that an upsert with no unmapped fields can still count as the latest for its key.
    field_values = (
        decode_change_records(applied, spec)
        .where(IS_UPSERT)
        .selectExpr(
            *spec.key_aliases,
            "position",
            "landing_key",
            f"explode_outer(map_filter({get_object_fields('payload')}, {is_unmapped})) AS (column_name, value)",
        )
    )
    latest_per_field = aggregate_by(
        with_value_kind(field_values),
        [*spec.key_aliases, "column_name"],
        last_seen="max(position)",
        sender=latest_value_expr(
            "struct(landing_key, value, kind)", f"kind <> {JsonKind.PLACEHOLDER:d}"
        ),
    )
    # Each key now has one row per field, so window partitions are bounded by the number of fields.
    current_fields = latest_per_field.selectExpr(
        "*",
        f"last_seen = max(last_seen) OVER (PARTITION BY {', '.join(spec.key_aliases)}) AS is_current",
    ).where("is_current AND column_name IS NOT NULL")
    target_keys = (
        AliasedTarget.of(target, spec).rows.select(*spec.key_aliases).distinct()
    )
    return current_fields.join(target_keys, spec.key_aliases).selectExpr(
        *spec.key_aliases,
        "column_name",
        "CAST(sender.value AS STRING) AS value_text",
        "sender.landing_key AS from_landing_key",
        "sender.kind",
    )
