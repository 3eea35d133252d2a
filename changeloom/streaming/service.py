"""Continuous loader: a single stream that keeps multiple typed tables up to date."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changeloom.jobs.apply import LoadOptions, TableLoad
from changeloom.jobs.concurrency import JobPool
from changeloom.jobs.results import MergeCounts, LoadResult, RunReport, Status
from changeloom.jobs.sync import sync_from_records
from changeloom.operators.discovery import RunMode, window
from changeloom.sources.files import Journal
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import divided_by_table
from changeloom.sources.run_log import APPLY_OPERATION
from changeloom.sources.stored import VersionedTable
from changeloom.sources.targets import TargetTable
from changeloom.streaming.apply import BaseLoadStream


class MultiTableStream(BaseLoadStream):
    """Processes every configured table in each micro-batch of a multi-table stream.

    Tables with records are loaded, after a schema sync if they have no control row. Idle tables get a heartbeat so their
    checkpoints do not expire. A skipped or failed table does not block the others: its records are buffered and retried
    on every run until they are merged. The first run of each new day starts by syncing all tables.

    Args:
        on_batch: Callback that receives each run's report.
        measure: Takes a table's target and outcome, and returns extra metrics to store with that outcome.
        run_times: The run time of each batch. Defaults to the lakehouse clock.
        log_at: Takes a batch ID and table names, and returns the log records visible to syncs. Defaults to the full logs.
        name: Separates this stream's checkpoint from those of other streams writing to the same targets.
    """

    def __init__(
        self,
        lake: Lakehouse,
        tables: Collection[str],
        options: LoadOptions = LoadOptions(),
        on_batch: Callable[[RunReport[LoadResult]], None] | None = None,
        measure: Callable[[TargetTable, dict], dict] | None = None,
        run_times: Sequence[datetime] = (),
        log_at: Callable[[int, Collection[str]], DataFrame] | None = None,
        name: str = "mixed_load",
    ):
        super().__init__(lake, f"{name}_{options.schema}", options, run_times)
        self._tables = list(dict.fromkeys(tables))
        self._on_batch = on_batch
        self._measure = measure
        self._log_at = log_at or (lambda _, names: lake.landing.read(names))
        # Both depend on batch IDs, so they are stored in the checkpoint directory and reset with it.
        self._runs = Journal(self._progress / "runs")
        self._parked = self._progress / "parked"

    def outcomes(self) -> list[dict]:
        """Return each table's outcome for every completed run."""
        last_entry_id, _ = self._runs.latest()
        return [
            outcome
            for i in range(1, last_entry_id + 1)
            for outcome in self._runs.entry(i)["tables"].values()
        ]

    def waiting(self) -> dict[str, int]:
        """Return the number of pending (received but unmerged) records per table, omitting tables with none."""
        _, last_run = self._runs.latest()
        return (
            {table: count for table, count in last_run["waiting"].items() if count}
            if last_run
            else {}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, or resume it after a crash, and persist the outcomes."""
        last_entry_id, last_run = self._runs.latest()
        if last_run and batch_id <= last_run["batch_id"]:
            return
        lake = self._lake_at(batch_id)
        previous_outcomes = last_run["tables"] if last_run else {}
        run_time = lake.now()
        is_new_day = (
            bool(last_run)
            and datetime.fromisoformat(last_run["run_time"]).date() < run_time.date()
        )
        if is_new_day:
            self._sync(lake, batch_id, self._tables, RunMode.DEFAULT)
        new_counts, pending_counts = (
            dict(batch_df.groupBy("table_name").count().collect()),
            self.waiting(),
        )
        start_keys = self._starts.latest()[1] or {}
        stream_id = self._identity()

        def process_table(table: str) -> tuple[LoadResult, dict]:
            new_df = get_records([table]) if table in new_counts else None
            result = self._load(
                stream_id,
                batch_id,
                table,
                new_df,
                table in pending_counts,
                start_keys.get(table, 0),
            )
            unmerged_count = new_counts.get(table, 0) + pending_counts.get(table, 0)
            outcome = {
                "batch_no": batch_id + 1,
                "run_time": run_time.isoformat(),
                **result.as_dict(),
                "arrived_records": new_counts.get(table, 0),
                "waiting_records": (
                    0 if result.status is Status.SUCCESS else unmerged_count
                ),
                **_summarize_mapped_columns(
                    lake, table, previous_outcomes.get(table, {}), is_new_day
                ),
            }
            if self._measure:
                outcome |= self._measure(
                    lake.target(table, self._options.schema), outcome
                )
            return result, outcome

        tagged_df = batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
        unsynced = [
            table
            for table in self._tables
            if table in new_counts | pending_counts and not lake.control.lookup(table)
        ]
        with divided_by_table(tagged_df, new_counts) as get_records, JobPool(
            lake.spark, self._options.max_workers
        ) as pool:
            futures = {
                table: pool.submit(process_table, table)
                for table in self._tables
                if table not in unsynced
            }
            self._sync(lake, batch_id, unsynced, RunMode.TEST)
            futures |= {table: pool.submit(process_table, table) for table in unsynced}
            table_results = {table: futures[table].result() for table in self._tables}
        outcomes = {table: outcome for table, (_, outcome) in table_results.items()}
        # A table temporarily removed from the table list keeps its pending records.
        pending_counts |= {
            table: outcome["waiting_records"] for table, outcome in outcomes.items()
        }
        run = {
            "batch_id": batch_id,
            "run_time": run_time.isoformat(),
            "tables": outcomes,
            "waiting": pending_counts,
        }
        self._runs.append(last_entry_id, run)
        report = RunReport(
            tuple(result for result, _ in table_results.values())
        ).announce("stream load")
        if self._on_batch:
            self._on_batch(report)

    def _load(
        self,
        stream_id: str,
        batch_id: int,
        table: str,
        new_df: DataFrame | None,
        has_pending: bool,
        start_key: int,
    ) -> LoadResult:
        """Merge a table's new and pending records. If the load fails or is skipped, buffer the new ones for retry."""
        lake = self._lake_at(batch_id)
        schema = self._options.schema
        batch_markers = {stream_id: batch_id}
        table_load = TableLoad(lake, table, self._options)
        retry_buffer = VersionedTable(self._parked.named(table))
        commit = table_load.target.commit
        is_idle = new_df is None and not has_pending
        last_landing_key = max(commit.checkpoint or 0, start_key)
        if batch_markers.items() <= commit.marks.items():
            status = Status.IDLE if is_idle else Status.SUCCESS
            result = LoadResult(
                table,
                status,
                last_landing_key=last_landing_key,
                counts=MergeCounts(**commit.counts),
            )
        elif is_idle:
            result = table_load.heartbeat(last_landing_key, batch_markers)
        elif spec := lake.control.lookup(table):
            records_df = (
                retry_buffer.read().where(f"batch_id < {batch_id}")
                if has_pending
                else new_df
            )
            if has_pending and new_df is not None:
                records_df = records_df.unionByName(new_df)
            result = table_load.from_batch(
                records_df, spec, batch_markers, last_landing_key
            )
        else:
            lake.run_log.log_skip(
                table,
                schema,
                lake.now(),
                {"schema": schema, "operation": APPLY_OPERATION},
            )
            result = LoadResult(
                table, Status.SKIPPED, last_landing_key=last_landing_key
            )

        if result.status is Status.SUCCESS:
            retry_buffer.clear()
        elif new_df is not None:
            retry_buffer.create(new_df.schema)
            retry_buffer.append(new_df, batch_id)
        return result

    def _sync(
        self, lake: Lakehouse, batch_id: int, tables: list[str], mode: RunMode
    ) -> None:
        def read_log(names: Collection[str]) -> DataFrame:
            return self._log_at(batch_id, names)

        if tables:
            sync_from_records(
                lake,
                tables,
                lambda names: window(read_log(names), mode, lake.now()),
                read_log,
                self._options.schema,
            )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.where(
            F.col("table_name").isin(self._tables)
        ).writeStream.foreachBatch(self.apply)


def _summarize_mapped_columns(
    lake: Lakehouse, table: str, previous_outcome: dict, is_new_day: bool
) -> dict:
    """Return the mapped column count and the columns added by the latest daily sync. The mapping is append-only."""
    spec = lake.control.lookup(table)
    names = [column.name for column in spec.columns] if spec else []
    added = (
        names[previous_outcome.get("column_count", 0) :]
        if is_new_day
        else previous_outcome.get("added_columns", [])
    )
    return {"column_count": len(names), "added_columns": added}
