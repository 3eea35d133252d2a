"""Data quality checks on typed targets: log reconciliation, table constraints and referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.sql import literal, quoted
from changeloom.functions.values import is_placeholder
from changeloom.operators.decode import (
    decode_change_records,
    is_field_available,
    payload_value,
)
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.logs import TableLogs, transform_and_union
from changeloom.operators.merge import full_outer_join_target
from changeloom.operators.naming import AliasedTarget, select_with_target_names
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec


def find_drifted_keys(
    applied: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys whose target rows do not match their latest applied change.

    ``finding`` is STILL_LIVE after a delete; after an upsert it is MISSING,
    NOT_LIVE, or STALE_VALUES with the mismatches listed in ``differing_columns``.
    """
    aliased = AliasedTarget.of(target, spec)
    indexed_columns = sorted(
        enumerate(spec.value_columns), key=lambda entry: entry[1].name
    )
    latest_changes = aggregate_by(
        decode_change_records(applied, spec).where("operation IS NOT NULL"),
        spec.key_aliases,
        change=latest_value_expr("struct(landing_key, operation, payload)"),
    ).selectExpr(
        *spec.key_aliases,
        "change.landing_key",
        "change.operation = 'd' AS is_delete",
        *(
            f"{payload_value(column, 'change.payload')} AS value_{index}"
            for index, column in indexed_columns
        ),
        *(
            f"{is_field_available(column, 'change.payload')} AS sent_{index}"
            for index, column in indexed_columns
        ),
    )
    joined = full_outer_join_target(
        aliased.rows, materialize(latest_changes), spec.key_aliases
    )
    diff_exprs = (
        f"IF(bool_or(sent_{index} AND value_{index} IS DISTINCT FROM {aliased[column]}), {literal(column.name)}, NULL)"
        for index, column in indexed_columns
    )
    is_live = f"{aliased['is_deleted']} IS FALSE"
    findings = aggregate_by(
        joined.where("landing_key IS NOT NULL"),
        [*spec.key_aliases, "landing_key"],
        finding=f"""CASE
            WHEN bool_or(is_delete) THEN IF(bool_or({is_live}), 'STILL_LIVE', NULL)
            WHEN count(stored) = 0 THEN 'MISSING'
            WHEN NOT bool_and({is_live}) THEN 'NOT_LIVE'
            ELSE 'STALE_VALUES' END""",
        differing=f"concat_ws(',', array({', '.join(diff_exprs)}))",
    )
    return select_with_target_names(
        findings.where(
            "finding <> 'STALE_VALUES' OR (finding IS NOT NULL AND differing <> '')"
        ),
        spec,
        *spec.key_aliases,
        "landing_key",
        "finding",
        "IF(finding = 'STALE_VALUES', differing, NULL) AS differing_columns",
    )


def check_integrity(targets: TableLogs) -> DataFrame:
    """Count, per target, the rows that violate each key and audit constraint that merges rely on."""
    return transform_and_union(targets, _check_table_integrity)


def find_orphans(
    child: DataFrame, parent: DataFrame, key: Sequence[str], amount: str
) -> DataFrame:
    """Count live child rows with no live parent and sum their ``amount``, grouped by the join key ``key``.

    Both sides are aggregated to one row per key before the join, so duplicates on
    either side cause neither fan-out nor skew.
    """
    key_columns = [quoted(name) for name in key]
    children = (
        child.where("NOT is_deleted")
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS orphan_rows"),
            F.sum(F.zeroifnull(quoted(amount))).alias("orphan_amount"),
        )
    )
    parents = parent.groupBy(*key_columns).agg(
        F.expr("bool_or(is_deleted IS FALSE) AS has_live_parent")
    )
    return (
        children.join(parents, list(key), "left")
        .where("has_live_parent IS NOT TRUE")
        .select(
            *key_columns,
            F.expr(
                "IF(has_live_parent IS NULL, 'MISSING', 'NOT_LIVE') AS parent_state"
            ),
            "orphan_rows",
            "orphan_amount",
        )
    )


def _check_table_integrity(spec: TableSpec, target: DataFrame) -> DataFrame:
    aliased = AliasedTarget.of(target, spec)
    required_columns = ("dw_created_date", "is_deleted", "record_change_flag")
    is_deleted = f"({aliased['is_deleted']} IS TRUE)"
    string_columns = [
        aliased[column] for column in spec.columns if column.sql_type == "STRING"
    ]
    per_key = aggregate_by(
        aliased.rows,
        spec.key_aliases,
        copies="count(*)",
        unaudited=f"count_if({' OR '.join(f'{aliased[name]} IS NULL' for name in required_columns)})",
        mismatched=(
            f"count_if({is_deleted} <> ({aliased['record_change_flag']} <=> 'd')"
            f" OR {is_deleted} <> ({aliased['dw_deleted_date']} IS NOT NULL))"
        ),
        placeholders=f"count_if({' OR '.join(map(is_placeholder, string_columns)) or 'false'})",
    )
    has_null_key = " OR ".join(f"{alias} IS NULL" for alias in spec.key_aliases)
    checks = {
        "NULL_KEY": f"IF({has_null_key}, copies, 0)",
        "REPEATED_KEY": f"IF({has_null_key} OR copies = 1, 0, copies)",
        "MISSING_AUDIT": "unaudited",
        "DELETE_MISMATCH": "mismatched",
        "STORED_PLACEHOLDER": "placeholders",
    }
    map_entries = ", ".join(
        f"'{name}', coalesce(sum({count_expr}), 0)"
        for name, count_expr in checks.items()
    )
    totals = aggregate_by(
        per_key, [], counts=f"map({map_entries})", total_rows="coalesce(sum(copies), 0)"
    )
    return totals.selectExpr(
        f"{literal(spec.name)} AS table_name",
        "explode(counts) AS (check_name, bad_rows)",
        "total_rows",
    )
