"""Merge a batch of changes into a typed target table.

The latest change per key determines the outcome. An upsert overwrites existing rows and
restores soft-deleted ones. A new key is inserted from its latest upsert, even if a delete
follows. A delete soft-deletes the live rows, unless the guard column shows that the
row changed at or after the delete. Rows are never physically deleted.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.documents import get_field
from changeloom.functions.sql import literal
from changeloom.functions.values import try_cast_text
from changeloom.operators.decode import (
    IS_DELETE,
    IS_UPSERT,
    decode_change_records,
    is_field_available,
    payload_value,
    with_record_time,
)
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.naming import AliasedTarget, select_with_target_names
from changeloom.sources.scratch import materialize
from changeloom.tables import DELETE_GUARD_COLUMN, MappedColumn, TableSpec


@dataclass(frozen=True)
class ReducedBatch:
    """A batch reduced to one row per key.

    ``rows`` contains the key aliases, the ``changes`` count, the ``winner_`` columns of the
    latest change, ``upsert_operation`` of the latest upsert, and ``value_n`` for the n-th
    value column. A flagged column also has ``sent_n``, which is true if a value was available.
    """

    spec: TableSpec
    flagged: Collection[str]
    rows: DataFrame


def reduce_batch(
    records: DataFrame, spec: TableSpec, flagged_columns: Collection[str]
) -> ReducedBatch:
    """Find each key's latest change and row image in one aggregation.

    The row image comes from the latest upsert, except that flagged columns use the latest
    available value from any change. Only the selected values are cast to their column types.
    """
    last_available, image_exprs = {}, []
    for index, column in enumerate(spec.value_columns):
        if column.name in flagged_columns:
            last_available[f"recovered_{index}"] = latest_value_expr(
                get_field("payload", column.name), is_field_available(column)
            )
            image_exprs.append(
                f"{try_cast_text(f'CAST(recovered_{index} AS STRING)', column.sql_type)} AS value_{index}"
            )
            image_exprs.append(f"recovered_{index} IS NOT NULL AS sent_{index}")
        else:
            image_exprs.append(
                f"{payload_value(column, 'upsert.payload')} AS value_{index}"
            )
    latest_per_key = aggregate_by(
        with_record_time(decode_change_records(records, spec), only_if=IS_DELETE),
        spec.key_aliases,
        changes="count(*)",
        winner=latest_value_expr("struct(landing_key, operation, record_time)"),
        upsert=latest_value_expr("struct(operation, payload)", IS_UPSERT),
        **last_available,
    )
    rows = latest_per_key.selectExpr(
        *spec.key_aliases,
        "changes",
        "winner.landing_key AS winner_landing_key",
        "winner.operation AS winner_operation",
        "winner.record_time AS winner_delete_time",
        "upsert.operation AS upsert_operation",
        *image_exprs,
    )
    return ReducedBatch(spec, flagged_columns, rows)


def full_outer_join_target(
    target: DataFrame, source: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Full outer join the target with a source DataFrame that has one row per key.

    Spark can neither broadcast a full outer join nor split its skewed
    partitions, so this uses a left join and unions in the unmatched source
    rows. ``source`` is read more than once and should be materialized first.
    """
    matched_keys = (
        target.select(*join_keys).join(source, join_keys, "left_semi").distinct()
    )
    unmatched = source.join(matched_keys, join_keys, "left_anti")
    return target.join(source, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def compute_merge_effects(
    target: DataFrame, batch: ReducedBatch, run_time: datetime
) -> DataFrame:
    """Compute the merge outcome for each target row and each batch key missing from the target.

    ``before`` and ``after`` hold the row images; ``stored``, ``inserted``, ``updated``,
    ``deleted`` and ``blocked`` flag the outcome. The target must have every column
    in the batch's spec (see ``TableSpec.target_schema`` and ``stored_as``).
    """
    spec = batch.spec
    aliased = AliasedTarget.of(target, spec)
    joined = full_outer_join_target(
        aliased.rows, batch.rows, spec.key_aliases
    ).selectExpr(
        "* EXCEPT (stored)",
        "stored IS NOT NULL AS stored",
        "stored IS NULL AND upsert_operation IS NOT NULL AS inserted",
        "(stored AND winner_operation <> 'd') IS TRUE AS updated",
    )

    after_exprs = {name: aliased[name] for name in aliased.names}
    for alias, column in zip(spec.key_aliases, spec.key_columns):
        after_exprs[column.stored.name] = alias
    for index, column in enumerate(spec.value_columns):
        sent_clause = f" AND sent_{index}" if column.name in batch.flagged else ""
        after_exprs[column.stored.name] = (
            f"IF((inserted OR updated){sent_clause}, value_{index}, {aliased[column]})"
        )

    delete_requested = (
        f"winner_operation = 'd' AND (inserted OR NOT {aliased['is_deleted']})"
    )
    guard = spec.find(DELETE_GUARD_COLUMN)
    delete_allowed = (
        f"{_as_timestamp(guard, after_exprs[guard.stored.name])} < winner_delete_time"
        if guard
        else "true"
    )
    with_delete_flags = joined.selectExpr(
        "*",
        f"({delete_requested}) IS TRUE AS deleting",
        f"({delete_requested} AND {delete_allowed}) IS TRUE AS deleted",
    )
    return with_delete_flags.selectExpr(
        *spec.key_aliases,
        "changes",
        "winner_landing_key",
        "winner_operation",
        "upsert_operation",
        "stored",
        "inserted",
        "updated",
        "deleted",
        "deleting AND NOT deleted AS blocked",
        f"{_named_struct_expr({name: aliased[name] for name in aliased.names})} AS before",
        f"{_named_struct_expr({**after_exprs, **_audit_column_exprs(aliased, run_time)})} AS after",
    )


def rows_after(effects: DataFrame) -> DataFrame:
    """Return the target rows after the merge."""
    return effects.where("stored OR inserted").select("after.*")


def changed_rows(effects: DataFrame) -> DataFrame:
    """Filter merge effects to modified rows. The first predicate lets Spark skip unmatched target rows in the join."""
    return effects.where("changes IS NOT NULL AND (inserted OR updated OR deleted)")


def change_feed(effects: DataFrame) -> DataFrame:
    """Build a change feed of the rows modified by a merge, for consumers that read the table incrementally.

    ``change_type`` is BEFORE for an existing row's before image, and INSERT, UPDATE or
    DELETE for an after image.
    """
    change_type = (
        "CASE WHEN deleted THEN 'DELETE' WHEN inserted THEN 'INSERT' ELSE 'UPDATE' END"
    )
    images = changed_rows(effects).selectExpr(
        f"stack(2, IF(stored, 'BEFORE', NULL), before, {change_type}, after) AS (change_type, image)"
    )
    return images.where("change_type IS NOT NULL").select("change_type", "image.*")


def preview_merge(target: DataFrame, batch: ReducedBatch) -> DataFrame:
    """Dry-run the merge and return one row per batch key with its outcome."""
    spec = batch.spec
    batch = replace(batch, rows=materialize(batch.rows))
    outcomes = aggregate_by(
        compute_merge_effects(target, batch, run_time=datetime.min).where(
            "changes IS NOT NULL"
        ),
        [*spec.key_aliases, "changes", "winner_landing_key", "winner_operation"],
        stored_rows="count_if(stored)",
        outcome="""CASE
            WHEN bool_or(updated AND before.is_deleted IS NOT FALSE) THEN 'REVIVE'
            WHEN bool_or(updated) THEN 'UPDATE'
            WHEN bool_or(inserted AND deleted) THEN 'INSERT_DELETE'
            WHEN bool_or(inserted) THEN 'INSERT'
            WHEN bool_or(deleted) THEN 'DELETE'
            ELSE 'NONE' END""",
        blocked_rows="count_if(blocked)",
        upsert_discarded="bool_or(stored AND upsert_operation IS NOT NULL AND NOT updated)",
    )
    return select_with_target_names(outcomes, spec, *outcomes.columns)


def _audit_column_exprs(target: AliasedTarget, run_time: datetime) -> dict[str, str]:
    now = literal(run_time)
    return {
        "dw_created_date": f"IF(inserted, {now}, {target['dw_created_date']})",
        "dw_updated_date": (
            f"IF(updated OR (inserted AND upsert_operation = 'u'), {now}, {target['dw_updated_date']})"
        ),
        "dw_deleted_date": f"IF(deleted, winner_delete_time, IF(updated, NULL, {target['dw_deleted_date']}))",
        "is_deleted": f"IF(deleted OR inserted OR updated, deleted, {target['is_deleted']})",
        "record_change_flag": (
            f"IF(deleted, 'd', IF(inserted OR updated, upsert_operation, {target['record_change_flag']}))"
        ),
    }


def _as_timestamp(column: MappedColumn, value: str) -> str:
    if column.sql_type in ("TIMESTAMP_NTZ", "DATE"):
        return f"CAST({value} AS TIMESTAMP_NTZ)"
    return try_cast_text(f"CAST({value} AS STRING)", "TIMESTAMP_NTZ")


def _named_struct_expr(fields: dict[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )
