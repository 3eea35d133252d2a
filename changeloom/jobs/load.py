"""Checkpointed loads: apply each table's new landing records to its typed target."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.jobs.apply import LoadOptions, TableLoad
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.concurrency import JobPool
from changeloom.jobs.results import LoadResult, RunReport, Status, SyncResult
from changeloom.jobs.sync import sync_table, sync_tables
from changeloom.operators.batches import is_pending
from changeloom.operators.discovery import RunMode
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import divided_by_table
from changeloom.tables import TableSpec

logger = logging.getLogger(__name__)


def load_table(
    lake: Lakehouse, table: str | TableSpec, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load one table, given by name or by a spec that overrides its control row."""
    return load_tables(lake, [table], options).results[0]


def load_groups(
    lake: Lakehouse,
    groups: str | Iterable[str] | None = None,
    options: LoadOptions = LoadOptions(),
) -> RunReport[LoadResult]:
    """Load the tables of the given groups, or all configured tables."""
    return load_tables(lake, lake.configured_tables(groups), options)


def load_tables(
    lake: Lakehouse,
    tables: Iterable[str | TableSpec],
    options: LoadOptions = LoadOptions(),
) -> RunReport[LoadResult]:
    """Load several tables concurrently. A failure in one table does not stop the others.

    A table with new records but no control row is synced from its latest load
    date and retried once; if it still has no control row, it is SKIPPED.
    """
    specs = dict(_resolve(lake, table) for table in tables)
    if not specs:
        raise ValueError("there are no tables to load")
    checkpoints = Checkpoints(lake, specs, options.schema, options.checkpoint_lifetime)
    unregistered = [table for table, spec in specs.items() if spec is None]

    with _open_log_reader(lake, checkpoints, options) as read_log, JobPool(
        lake.spark, options.max_workers
    ) as pool:

        def load(table: str, spec: TableSpec | None) -> LoadResult:
            table_load = TableLoad(lake, table, options)
            return table_load.from_log(
                read_log(table), spec, checkpoints.of(table_load.target)
            )

        # Submit unregistered tables first, so that their sync overlaps the other loads.
        futures = {
            table: pool.submit(load, table, specs[table])
            for table in dict.fromkeys([*unregistered, *specs])
        }
        if skipped := [
            table
            for table in unregistered
            if futures[table].result().status is Status.SKIPPED
        ]:
            sync_report = sync_tables(lake, skipped, options.schema, RunMode.TEST)
            futures.update(
                {
                    result.table_name: pool.submit(load, result.table_name, result.spec)
                    for result in sync_report
                    if result.spec
                }
            )
        return RunReport(tuple(futures[table].result() for table in specs)).announce(
            "load"
        )


def load_whole_log(
    lake: Lakehouse, table: str | TableSpec, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Merge every landing record as one batch, creating the target even if there are none.

    A table without a control row is synced first, and SKIPPED if the sync does not create one.
    """
    name, spec = _resolve(lake, table)
    spec = spec or sync_table(lake, name, options.schema, RunMode.TEST).spec
    if spec is None:
        return LoadResult(name, Status.SKIPPED)
    return TableLoad(lake, name, options).from_batch(lake.landing.read([name]), spec)


def sync_and_load(
    lake: Lakehouse,
    tables: Collection[str | TableSpec],
    mode: str = "",
    options: LoadOptions = LoadOptions(),
) -> tuple[RunReport[SyncResult], RunReport[LoadResult]]:
    """Add newly discovered columns to the tables, then load them. Nothing is loaded if any sync fails.

    A table given as a spec keeps its keys and columns, and gains any additional columns from its control row.
    """
    names = [table if isinstance(table, str) else table.name for table in tables]
    sync_report = sync_tables(lake, names, options.schema, mode)
    if sync_report.failed_tables:
        return sync_report, RunReport(())
    columns_by_table = {
        result.table_name: result.spec.columns for result in sync_report if result.spec
    }
    evolved_tables = [
        (
            table
            if isinstance(table, str)
            else table.with_columns(columns_by_table.get(table.name, ()))
        )
        for table in tables
    ]
    return sync_report, load_tables(lake, evolved_tables, options)


def catch_up(
    lake: Lakehouse,
    spec: TableSpec,
    run_times: Iterable[datetime],
    options: LoadOptions = LoadOptions(),
) -> Iterator[tuple[datetime, LoadResult]]:
    """Backfill missed runs sequentially, each reading only the records loaded before its run time.

    A merge's result depends on batch boundaries, so this reproduces the table
    that on-schedule runs would have built, which one large batch may not.
    """
    checkpoints = Checkpoints(
        lake, [spec.name], options.schema, options.checkpoint_lifetime
    )
    log_df = lake.landing.read([spec.name])
    for run_time in run_times:
        table_load = TableLoad(lake, spec.name, options, run_time)
        available_df = log_df.where(f"dw_created_date < {literal(run_time)}")
        yield run_time, table_load.from_log(
            available_df, spec, checkpoints.of(table_load.target)
        )


@contextmanager
def _open_log_reader(
    lake: Lakehouse, checkpoints: Checkpoints, options: LoadOptions
) -> Iterator[Callable[[str], DataFrame]]:
    """Yield a function that reads a table's log. Pending shared-log records are partitioned once to avoid a scan per table."""
    dedicated_log_tables = lake.landing.tables_with_own_log()
    start_positions = {
        table: options.start(key)
        for table, key in checkpoints.as_dict().items()
        if table not in dedicated_log_tables
    }
    read_shared_log = lake.landing.read
    with ExitStack() as stack:
        if len(start_positions) > 1 and not options.ignore_stale:
            try:
                read_shared_log = stack.enter_context(
                    divided_by_table(
                        read_shared_log(start_positions).where(
                            is_pending(start_positions)
                        ),
                        start_positions,
                    )
                )
            except Exception:
                logger.exception(
                    "could not divide the shared log; each table will read it by itself"
                )
        yield lambda table: (
            read_shared_log if table in start_positions else lake.landing.read
        )([table])


def _resolve(lake: Lakehouse, table: str | TableSpec) -> tuple[str, TableSpec | None]:
    return (
        (table, lake.control.lookup(table))
        if isinstance(table, str)
        else (table.name, table)
    )
