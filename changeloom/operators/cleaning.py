"""Deduplicate, repair or quarantine target rows that violate the constraints that merges rely on."""

from pyspark.sql import DataFrame

from changeloom.functions.documents import text
from changeloom.functions.times import to_micros
from changeloom.functions.values import is_placeholder
from changeloom.operators.decode import (
    IS_UPSERT,
    decode_change_records,
    is_field_available,
)
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.naming import AliasedTarget
from changeloom.tables import MappedColumn, TableSpec


def find_invalid_keys(target: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys that contain nulls, are duplicated, or whose row has a placeholder or a null ``is_deleted``.

    For a non-null key, ``survivor`` is the row to keep: the last updated, then the last created, then the one with
    the lowest column values, with nulls last throughout. ``repaired`` indicates whether that row needs repair.
    """
    aliased = AliasedTarget.of(target, spec)
    timestamp_columns = ["dw_updated_date", "dw_created_date"]
    sort_keys = [
        *(f"-{to_micros(aliased[name])}" for name in timestamp_columns),
        *(aliased[name] for name in aliased.names),
    ]
    sort_order = ", ".join(f"{sort_key} IS NULL, {sort_key}" for sort_key in sort_keys)
    row_fields = ", ".join(aliased[name] for name in aliased.names)
    key_not_null = " AND ".join(f"{alias} IS NOT NULL" for alias in spec.key_aliases)
    per_key = aggregate_by(
        aliased.rows,
        spec.key_aliases,
        copies="count(*)",
        survivor=f"min_by(struct({row_fields}), struct({sort_order})) FILTER (WHERE {key_not_null})",
    )
    repair_conditions = [f"survivor.{aliased['is_deleted']} IS NULL"]
    repair_conditions += [
        is_placeholder(f"survivor.{aliased[column]}") for column in _text_columns(spec)
    ]
    with_repair_flag = per_key.selectExpr(
        "*", f"survivor IS NOT NULL AND ({' OR '.join(repair_conditions)}) AS repaired"
    )
    return with_repair_flag.where("survivor IS NULL OR copies > 1 OR repaired")


def quarantined_rows(
    target: DataFrame, spec: TableSpec, invalid_keys: DataFrame
) -> DataFrame:
    """Return the rows to quarantine, with ``outcome`` NULL_KEY for null keys or SURPLUS for discarded duplicates."""
    aliased = AliasedTarget.of(target, spec)
    null_key_rows = aliased.rows.where(
        " OR ".join(f"{alias} IS NULL" for alias in spec.key_aliases)
    )
    survivors = invalid_keys.where("survivor IS NOT NULL").select("survivor.*")
    duplicates = (
        aliased.rows.join(invalid_keys, spec.key_aliases, "left_semi")
        .select(*survivors.columns)
        .exceptAll(survivors)
    )
    return aliased.named(null_key_rows, outcome="'NULL_KEY'").union(
        aliased.named(duplicates, outcome="'SURPLUS'")
    )


def cleaned_rows(
    target: DataFrame, spec: TableSpec, invalid_keys: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return one row per non-null key, replacing placeholders with the latest value from the ``applied`` upserts."""
    aliased = AliasedTarget.of(target, spec)
    keys = spec.key_aliases
    string_columns = {
        f"sent_{index}": column for index, column in enumerate(_text_columns(spec))
    }
    survivors = invalid_keys.where("survivor IS NOT NULL").select(*keys, "survivor.*")
    if string_columns:
        upserts = decode_change_records(applied, spec).where(IS_UPSERT)
        latest_exprs = {
            name: latest_value_expr(
                text("payload", column.name), is_field_available(column)
            )
            for name, column in string_columns.items()
        }
        survivors = survivors.join(
            aggregate_by(upserts, keys, **latest_exprs), keys, "left"
        )
    repair_exprs = {
        "is_deleted": f"coalesce({aliased['is_deleted']}, {aliased['record_change_flag']} <=> 'd')"
    }
    for name, column in string_columns.items():
        repair_exprs[column.stored.name] = (
            f"IF({is_placeholder(aliased[column])}, {name}, {aliased[column]})"
        )
    valid_rows = aliased.rows.dropna(subset=keys).join(invalid_keys, keys, "left_anti")
    return aliased.named(valid_rows).union(aliased.named(survivors, **repair_exprs))


def _text_columns(spec: TableSpec) -> list[MappedColumn]:
    return [column for column in spec.value_columns if column.sql_type == "STRING"]
