"""Backfill fields that earlier loads skipped because no schema sync had registered them."""

from time import monotonic

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.functions.values import infer_sql_type, try_cast_text
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.operators.compaction import unmapped_values
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.naming import AliasedTarget, select_with_target_names
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.scratch import write_and_read_parquet
from changeloom.sources.snapshots import Snapshot
from changeloom.sources.targets import TargetTable
from changeloom.tables import DEFAULT_SCHEMA, MappedColumn, TableSpec

BACKFILL_OPERATION = "BACKFILL"


def backfill_columns(
    lake: Lakehouse, spec: TableSpec, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Backfill fields missing from ``spec`` using the consumed log records, and return the recovered values.

    ``spec`` lists the columns mapped in previous loads. Missing columns are added to
    the target; its set of rows, other columns and checkpoint are unchanged. Later loads
    update the new columns only after a schema sync has mapped them.
    """
    start_time = monotonic()
    target = lake.target(spec.name, schema)
    target_df = target.widened(spec).read()
    spec = spec.stored_as(target_df.schema)
    log_df = Checkpoints(lake, [spec.name], schema).applied()
    values_df = write_and_read_parquet(
        unmapped_values(log_df, target_df, spec), lake.new_output("recovered_values")
    )

    types_df = aggregate_by(
        values_df,
        ["column_name"],
        data_type=infer_sql_type("coalesce(bit_or(kind), 0)"),
    )
    if field_types := types_df.collect():
        new_snapshot = _write_backfill(
            target, spec, _build_column_mappings(sorted(field_types)), values_df
        )
        attrs = {
            "operation": BACKFILL_OPERATION,
            "new_columns": len(new_snapshot.schema) - len(target_df.schema),
            "duration_seconds": round(monotonic() - start_time, 3),
        }
        target.publish(lake.now(), attrs, new_snapshot)
    return select_with_target_names(
        values_df,
        spec,
        *spec.key_aliases,
        "column_name",
        "value_text",
        "from_landing_key",
    )


def _build_column_mappings(
    field_types: list[tuple[str, str]],
) -> dict[str, MappedColumn]:
    """Map each field to a column, appending underscores to resolve case-insensitive name collisions."""
    columns, used_names = {}, set()
    for field, data_type in field_types:
        name = field
        while name.upper() in used_names:
            name += "_"
        used_names.add(name.upper())
        columns[field] = MappedColumn.of(name, data_type)
    return columns


def _write_backfill(
    target: TargetTable,
    spec: TableSpec,
    columns: dict[str, MappedColumn],
    values_df: DataFrame,
) -> Snapshot:
    snapshot = target.widened(spec.with_columns(columns.values()))
    spec = spec.with_columns(columns.values()).stored_as(snapshot.schema)
    # Each key has one entry per field, so the map size is bounded by the number of columns.
    by_key_df = aggregate_by(
        values_df.where("from_landing_key IS NOT NULL"),
        spec.key_aliases,
        texts="map_from_entries(collect_list(struct(column_name, value_text)))",
    )
    with snapshot.bucketed_by(spec.stored_keys).touched_by(
        by_key_df, spec.key_aliases
    ) as (updates_df, affected, unaffected):
        existing = AliasedTarget.of(affected.read(), spec)
        assignments = {}
        for field, column in columns.items():
            column, map_key = spec.column(column.name), literal(field)
            cast_expr = try_cast_text(f"texts[{map_key}]", column.sql_type)
            assignments[column.stored.name] = (
                f"IF(map_contains_key(texts, {map_key}), {cast_expr}, {existing[column]})"
            )
        return unaffected.plus(
            existing.named(
                existing.rows.join(updates_df, spec.key_aliases, "left"), **assignments
            ),
            target.folder,
        )
