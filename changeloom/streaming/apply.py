"""Streaming loads into typed tables, with one merge per micro-batch.

The batch ID is committed with the target, which makes merges idempotent:
a batch that Spark replays after a restart is detected and skipped.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from changeloom.jobs.apply import LoadOptions, TableLoad
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.sync import sync_from_records
from changeloom.operators.batches import is_pending
from changeloom.sources.files import Journal
from changeloom.sources.lakehouse import Lakehouse
from changeloom.streaming.runner import StreamJob
from changeloom.tables import TableSpec


class BaseLoadStream(StreamJob):
    """Base class for single-table and multi-table streaming loads."""

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        options: LoadOptions,
        run_times: Sequence[datetime],
    ):
        if options.ignore_stale:
            raise ValueError(
                "stale changes are judged against a checkpoint, which streams do not go by"
            )
        super().__init__(lake, name)
        self._options = options
        self._run_times = run_times
        self._starts = Journal(self.folder / "start")

    def is_new(self, tables: Collection[str]) -> str:
        """Return a SQL predicate for records above their table's checkpoint as of this stream's first read.

        This starting offset (or the bypass key that overrides it) is persisted and
        never advances, so late-arriving records are still applied.
        """
        sequence_number, start_offsets = self._starts.latest()
        start_offsets = start_offsets or {}
        if new_tables := [table for table in tables if table not in start_offsets]:
            options = self._options
            checkpoints = Checkpoints(
                self.lake, new_tables, options.schema, options.checkpoint_lifetime
            )
            start_offsets |= {
                table: options.start(key)
                for table, key in checkpoints.as_dict().items()
            }
            self._starts.append(sequence_number, start_offsets)
        return is_pending(start_offsets)

    def landing_stream(self, tables: Collection[str]) -> DataFrame:
        """Stream the tables' new landing records. Every trigger produces a batch, so idle tables are processed too."""
        rate_df = (
            self.lake.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        records_df = self.lake.landing.stream(tables).where(self.is_new(tables))
        return records_df.union(
            rate_df.where("value < 0").selectExpr(*["NULL"] * len(records_df.columns))
        )

    def _lake_at(self, batch_id: int) -> Lakehouse:
        return self.lake.at(self._run_times[batch_id]) if self._run_times else self.lake


class TableStream(BaseLoadStream):
    """Applies one table's landing records. A failed merge stops the stream and is retried on restart.

    Args:
        spec: The keys and columns to load.
        evolve: Sync the schema before each merge, adding new columns as they appear.
            ``spec`` is then only used to seed a missing control row.
        run_times: Per-batch timestamps that override the lakehouse clock.
        name: Distinguishes this stream's progress from that of other streams writing to the same target.
    """

    def __init__(
        self,
        lake: Lakehouse,
        spec: TableSpec,
        options: LoadOptions = LoadOptions(),
        evolve: bool = False,
        run_times: Sequence[datetime] = (),
        name: str = "load",
    ):
        super().__init__(
            lake, f"{name}_{options.schema}_{spec.name}", options, run_times
        )
        self._spec = spec
        self._evolve = evolve
        self._added = Journal(self.folder / "added_columns")

    def added_columns(self) -> dict[str, int]:
        """Map each column not in the original ``spec`` to the ID of the batch that added it."""
        return self._added.latest()[1] or {}

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, skipping it if it has already been committed to the target."""
        lake = self._lake_at(batch_id)
        table = self._spec.name
        stream_id = self._identity()
        if batch_id <= lake.target(table, self._options.schema).commit.marks.get(
            stream_id, -1
        ):
            return
        spec = self._synced(lake, batch_df, batch_id) if self._evolve else self._spec
        TableLoad(lake, table, self._options).from_batch(
            batch_df, spec, {stream_id: batch_id}
        ).raise_if_failed()

    def _synced(self, lake: Lakehouse, batch_df: DataFrame, batch_id: int) -> TableSpec:
        """Persist and return the evolved spec. If the sync fails, no columns are added and the merge still runs."""
        table = self._spec.name
        if lake.control.lookup(table) is None:
            lake.control.save(self._spec, lake.now())
        sync_from_records(
            lake, [table], lambda _: batch_df, lake.landing.read, self._options.schema
        )
        spec = lake.control.lookup(table)
        sequence_number, existing = self._added.latest()
        added = {
            column.name: batch_id
            for column in spec.columns
            if not self._spec.find(column.name)
        } | (existing or {})
        if added != existing:
            self._added.append(sequence_number, added)
        return spec

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self.apply)
