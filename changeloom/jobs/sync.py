"""Schema sync: register the keys and new columns discovered in the records, and evolve the target schemas.

Schema evolution is additive only. Stored keys never change, and columns are never dropped,
renamed or retyped.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from time import monotonic

from pyspark.sql import functions as F

from changeloom.jobs.concurrency import JobPool
from changeloom.jobs.results import RunReport, Status, SyncResult
from changeloom.operators import discovery
from changeloom.operators.discovery import RunMode
from changeloom.sources.control import mapped_columns
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import RecordReader
from changeloom.sources.run_log import SYNC_OPERATION
from changeloom.tables import DEFAULT_SCHEMA, MappedColumn, TableSpec, split_names

_PROBE_INTERVAL = 16


@dataclass
class _DiscoveredSchema:
    """One table's discovered keys (None without a keyed record), and its unmapped fields with their types."""

    keys: tuple[str, ...] | None = None
    fields: dict[str, str] = field(default_factory=dict)
    has_fields: bool = False
    keyed_records: int | None = None


def sync_table(
    lake: Lakehouse, table: str, schema: str = DEFAULT_SCHEMA, mode: str = ""
) -> SyncResult:
    """Sync one table. ``mode`` is a case-insensitive :class:`RunMode` name."""
    return sync_tables(lake, [table], schema, mode).results[0]


def sync_groups(
    lake: Lakehouse,
    groups: str | Iterable[str] | None = None,
    schema: str = DEFAULT_SCHEMA,
    mode: str = "",
) -> RunReport[SyncResult]:
    """Sync the tables of the given groups, or all configured tables."""
    return sync_tables(lake, lake.configured_tables(groups), schema, mode)


def sync_tables(
    lake: Lakehouse,
    tables: Iterable[str],
    schema: str = DEFAULT_SCHEMA,
    mode: str = "",
    count_keyed: bool = False,
) -> RunReport[SyncResult]:
    """Sync several tables in one scan of their discovery windows. A failure in one table does not stop the others.

    ``count_keyed`` reads the metadata of the full logs to also report ``keyed_records``.
    """
    run_mode = RunMode.parse(mode)
    return sync_from_records(
        lake,
        tables,
        window=lambda names: discovery.window(
            lake.landing.read(names), run_mode, lake.now()
        ),
        log=lake.landing.read,
        schema=schema,
        always_write=run_mode is not RunMode.DEFAULT,
        count_keyed=count_keyed,
    )


def sync_from_records(
    lake: Lakehouse,
    tables: Iterable[str],
    window: RecordReader,
    log: RecordReader,
    schema: str = DEFAULT_SCHEMA,
    always_write: bool = False,
    count_keyed: bool = False,
) -> RunReport[SyncResult]:
    """Sync tables using caller-supplied record readers.

    Given table names, ``window`` returns their latest records, from which fields
    are inferred, and ``log`` returns all their records. The log is only read for a table whose
    window has no keyed record. ``always_write`` also updates the timestamp of unchanged control rows.
    """
    started = monotonic()

    def sync(names: list[str]) -> list[SyncResult]:
        try:
            discovered = _discover_schemas(
                {name: lake.control.lookup(name) for name in names},
                window,
                log,
                count_keyed,
            )
        except Exception as error:
            if len(names) > 1:
                # Bisect to isolate an unreadable log without a separate scan for each healthy table.
                return sync(names[: len(names) // 2]) + sync(names[len(names) // 2 :])
            return [
                _log_failure(lake, schema, SyncResult(names[0], Status.FAILED, error))
            ]
        with JobPool(lake.spark) as pool:
            futures = [
                pool.submit(
                    _register_table,
                    lake,
                    schema,
                    name,
                    discovered[name],
                    always_write,
                    started,
                )
                for name in names
            ]
            return [
                replace(future.result(), keyed_records=discovered[name].keyed_records)
                for name, future in zip(names, futures)
            ]

    names = list(dict.fromkeys(tables))
    if not names:
        raise ValueError("there are no tables to sync")
    return RunReport(tuple(sync(names))).announce("sync")


def _discover_schemas(
    stored_specs: dict[str, TableSpec | None],
    window: RecordReader,
    log: RecordReader,
    count_keyed: bool,
) -> dict[str, _DiscoveredSchema]:
    """Discover keys and unmapped fields, collecting only one or two rows per table plus one per new column."""
    records_df = window(stored_specs)
    registered_specs = [spec for spec in stored_specs.values() if spec]
    # Stored keys never change, so a registered table needs only one keyed record, which a small sample nearly always has.
    has_keys = F.col("table_name").isin([spec.name for spec in registered_specs])
    probe_df = (
        log(stored_specs)
        if count_keyed
        else records_df.where(
            ~has_keys | (F.hash("landing_key") % _PROBE_INTERVAL == 0)
        )
    )
    keys_df = discovery.discover_message_keys(probe_df).select(
        "table_name", "primary_keys", "keyed_records"
    )
    fields_df = discovery.infer_field_types(discovery.extract_field_values(records_df))
    unmapped_df = discovery.find_unmapped_fields(
        fields_df, mapped_columns(records_df.sparkSession, registered_specs)
    )

    discovered = {
        table: _DiscoveredSchema(keyed_records=0 if count_keyed else None)
        for table in stored_specs
    }
    key_names = {}
    for row in keys_df.unionByName(unmapped_df, allowMissingColumns=True).collect():
        found = discovered[row.table_name]
        if row.keyed_records is None:
            found.has_fields = True
            found.fields |= (
                {} if row.column_name is None else {row.column_name: row.data_type}
            )
        elif row.keyed_records:
            key_names[row.table_name] = row.primary_keys
            found.keyed_records = row.keyed_records if count_keyed else None
    if not count_keyed and (
        unkeyed_tables := [table for table in stored_specs if table not in key_names]
    ):
        key_names.update(
            discovery.discover_message_keys(log(unkeyed_tables))
            .select("table_name", "primary_keys")
            .dropna()
            .collect()
        )
    for table, names in key_names.items():
        discovered[table].keys = split_names(names)
    return discovered


def _plan_sync(
    table: str, stored_spec: TableSpec | None, found: _DiscoveredSchema
) -> SyncResult:
    if found.keys is None:
        return SyncResult(table, Status.NO_RECORDS, spec=stored_spec)
    spec = stored_spec or TableSpec(table, found.keys)
    result = SyncResult(
        table, Status.UNCHANGED, spec=spec, first_time=stored_spec is None
    )
    if not found.has_fields:
        return replace(result, status=Status.NO_COLUMNS)

    discovered_names = {name.upper() for name in found.fields}
    candidates = {
        **{key: "STRING" for key in spec.keys if key.upper() not in discovered_names},
        **found.fields,
    }
    new_columns = tuple(
        MappedColumn.of(*entry)
        for entry in sorted(candidates.items())
        if not spec.find(entry[0])
    )
    evolved_spec = spec.with_columns(new_columns)
    if case_conflicts := [
        column.name
        for column in new_columns
        if evolved_spec.find(column.name) is not column
    ]:
        error = ValueError(
            f"new columns differ only in case from others: {', '.join(case_conflicts)}"
        )
        return replace(result, status=Status.FAILED, error=error)
    return (
        replace(
            result, status=Status.CHANGED, spec=evolved_spec, new_columns=new_columns
        )
        if new_columns
        else result
    )


def _register_table(
    lake: Lakehouse,
    schema: str,
    table: str,
    found: _DiscoveredSchema,
    always_write: bool,
    started: float,
) -> SyncResult:
    """Write the control row, then the target. After a crash between the two, the next load evolves the target schema."""
    try:
        result = _plan_sync(table, lake.control.lookup(table), found)
        is_synced = result.status in (Status.CHANGED, Status.UNCHANGED)
        if result.first_time or result.new_columns or (is_synced and always_write):
            lake.control.save(result.spec, lake.now())
        if is_synced:
            _evolve_target_schema(lake, schema, result, monotonic() - started)
        elif result.status is not Status.FAILED:
            lake.run_log.log_skip(
                table,
                schema,
                lake.now(),
                {"operation": SYNC_OPERATION, "reason": result.status},
            )
    except Exception as error:
        result = SyncResult(table, Status.FAILED, error)
    return _log_failure(lake, schema, result) if result.error else result


def _evolve_target_schema(
    lake: Lakehouse, schema: str, result: SyncResult, duration_seconds: float
) -> None:
    target = lake.target(result.table_name, schema)
    evolved_snapshot = target.widened(result.spec)
    attributes = {
        "operation": SYNC_OPERATION,
        "new_columns": len(result.new_columns),
        "duration_seconds": round(duration_seconds, 3),
    }
    target.publish(
        lake.now(),
        attributes,
        None if evolved_snapshot == target.snapshot else evolved_snapshot,
    )


def _log_failure(lake: Lakehouse, schema: str, result: SyncResult) -> SyncResult:
    attributes = {"operation": SYNC_OPERATION, "error": str(result.error)}
    lake.run_log.log_failure(result.table_name, schema, lake.now(), attributes)
    return replace(result, spec=lake.control.lookup(result.table_name))
