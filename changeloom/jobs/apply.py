"""Load a single table: merge a batch, write and commit the result, or log the failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from time import monotonic

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from changeloom.functions.sql import literal, quoted
from changeloom.jobs.checkpoints import CHECKPOINT_TTL, get_checkpoint
from changeloom.jobs.positions import get_consumed_positions
from changeloom.jobs.results import MergeCounts, LoadResult, Status
from changeloom.operators import batches, merge
from changeloom.operators.batches import BatchStats
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.run_log import APPLY_OPERATION
from changeloom.sources.scratch import scratch_scope, materialize
from changeloom.sources.snapshots import Snapshot
from changeloom.tables import DEFAULT_SCHEMA, TableSpec

USE_CHECKPOINT = -1
REPAIR_OPERATION = "REPAIR"

# Progress of a stream or another job, stored in the same commit as the data.
CommitMetadata = Mapping[str, int | str]


@dataclass(frozen=True)
class StagedLoad:
    """Load output that is written but not yet committed. Both fields are None for an idle run."""

    snapshot: Snapshot | None = None
    effects: DataFrame | None = None


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for table loads.

    Attributes:
        schema: The target schema.
        bypass_key: Start after this landing key instead of the checkpoint; 0 replays the entire log.
        checkpoint_lifetime: How long a checkpoint remains valid; None disables expiry.
        strict_types: Fail on a value that cannot be cast to its column type, instead of storing null.
        ignore_stale: Drop changes that are no newer than one already consumed for the same key.
        change_feed: Also write before and after images of the affected rows for ``TargetTable.changes_since``.
        before_commit: Hook called with the :class:`StagedLoad`; raising an exception aborts the load.
        max_workers: Maximum number of tables to load concurrently.
    """

    schema: str = DEFAULT_SCHEMA
    bypass_key: int = USE_CHECKPOINT
    checkpoint_lifetime: timedelta | None = CHECKPOINT_TTL
    strict_types: bool = False
    ignore_stale: bool = False
    change_feed: bool = False
    before_commit: Callable[[StagedLoad], None] | None = None
    max_workers: int = 8

    def start(self, checkpoint: int) -> int:
        """Return the exclusive lower bound on the landing keys to load."""
        return self.bypass_key if self.bypass_key > USE_CHECKPOINT else checkpoint


class TypeMismatchError(ValueError):
    """Raised when a strict load finds values that cannot be cast to their column types."""

    def __init__(self, bad_records: int, first_bad_key: int):
        super().__init__(
            f"{bad_records} changes hold a misfit, the first at landing key {first_bad_key}"
        )
        self.bad_records = bad_records
        self.first_bad_key = first_bad_key


class TableLoad:
    """A single load attempt, based on the target's state when this object is created.

    Rows are stamped with the start time and the run log event with the end time, so that
    a long load does not commit an already expired checkpoint. ``run_time`` overrides both.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: str,
        options: LoadOptions,
        run_time: datetime | None = None,
    ):
        self.target = lake.target(table, options.schema)
        self._lake = lake
        self._options = options
        self._clock = (lambda: run_time) if run_time else lake.now
        self._run_time = self._clock()
        self._started = monotonic()
        self._counts = MergeCounts()
        self._repairing = False

    def from_log(
        self, log_df: DataFrame, spec: TableSpec | None, checkpoint: int
    ) -> LoadResult:
        """Merge the records after the checkpoint, or after the bypass key if one is set."""
        start_key = self._options.start(checkpoint)
        # Keep records with a null landing key so that they fail the load instead of making it look idle.
        pending_df = log_df.where(
            f"landing_key > {literal(start_key)} OR landing_key IS NULL"
        )
        try:
            if pending_df.isEmpty():
                return replace(self.heartbeat(checkpoint), last_landing_key=start_key)
            if spec is None:
                return LoadResult(
                    self.target.table, Status.SKIPPED, last_landing_key=start_key
                )
            spec = self._as_stored(spec)
            stats = batches.compute_batch_stats(pending_df, spec)
            if not self._options.ignore_stale:
                return self._apply(pending_df, spec, stats)
            positions = get_consumed_positions(self.target, log_df, spec, start_key)
            with scratch_scope():
                new_df = materialize(
                    batches.drop_stale_changes(pending_df, positions, spec)
                )
                return self._apply(
                    new_df,
                    spec,
                    replace(
                        stats, flagged=batches.compute_batch_stats(new_df, spec).flagged
                    ),
                )
        except Exception as error:
            return self._fail(error, start_key)

    def from_batch(
        self,
        records_df: DataFrame,
        spec: TableSpec,
        metadata: CommitMetadata | None = None,
        checkpoint: int = 0,
    ) -> LoadResult:
        """Merge records regardless of their landing keys, and commit a stream's ``metadata`` with them.

        The logged checkpoint is monotonic: it is never below the last commit's checkpoint or ``checkpoint``.
        """
        high_watermark = max(self.target.commit.checkpoint or 0, checkpoint)
        try:
            stats = batches.compute_batch_stats(records_df, spec)
            if not stats.records and not high_watermark:
                high_watermark = get_checkpoint(
                    self._lake, self.target.table, self.target.schema
                )
            stats = replace(
                stats, last_landing_key=max(stats.last_landing_key or 0, high_watermark)
            )
            return self._apply(records_df, self._as_stored(spec), stats, metadata)
        except Exception as error:
            return self._fail(error, high_watermark)

    def heartbeat(
        self, checkpoint: int, metadata: CommitMetadata | None = None
    ) -> LoadResult:
        """Recommit a positive checkpoint with zero counts so that it does not expire while the table is idle."""
        try:
            if checkpoint > 0:
                self._commit(StagedLoad(), checkpoint, metadata)
            elif self._options.before_commit:
                self._options.before_commit(StagedLoad())
            return LoadResult(
                self.target.table, Status.IDLE, last_landing_key=checkpoint
            )
        except Exception as error:
            return self._fail(error, checkpoint)

    def repair(
        self,
        records_df: DataFrame,
        spec: TableSpec,
        metadata: CommitMetadata,
        checkpoint: int,
    ) -> LoadResult:
        """Merge records at or before ``checkpoint`` without advancing or renewing it."""
        self._repairing = True
        return self.from_batch(records_df, spec, metadata, checkpoint)

    def _as_stored(self, spec: TableSpec) -> TableSpec:
        if not spec.columns or not spec.keys:
            raise ValueError(
                f"the control row has no {'key' if spec.columns else 'mapped'} columns"
            )
        return spec.stored_as(self.target.widened(spec).schema)

    def _apply(
        self,
        records_df: DataFrame,
        spec: TableSpec,
        stats: BatchStats,
        metadata: CommitMetadata | None = None,
    ) -> LoadResult:
        if not stats.records and self.target.snapshot:
            self._commit(StagedLoad(), stats.last_landing_key, metadata)
            return LoadResult(
                self.target.table,
                Status.SUCCESS,
                last_landing_key=stats.last_landing_key,
            )
        if self._options.strict_types:
            _validate_types(records_df, spec)
        snapshot = self.target.widened(spec).bucketed_by(spec.stored_keys)
        batch = merge.reduce_batch(records_df, spec, stats.flagged)
        with snapshot.touched_by(batch.rows, spec.key_aliases) as (
            rows,
            affected,
            unaffected,
        ):
            self._commit(
                self._write(affected, unaffected, replace(batch, rows=rows)),
                stats.last_landing_key,
                metadata,
            )
        return LoadResult(
            self.target.table,
            Status.SUCCESS,
            None,
            stats.last_landing_key,
            stats.records,
            self._counts,
        )

    def _write(
        self, affected: Snapshot, unaffected: Snapshot, batch: merge.ReducedBatch
    ) -> StagedLoad:
        """Rewrite the buckets containing the batch's keys, counting inserts, updates and deletes during the write."""
        effects_df = merge.compute_merge_effects(affected.read(), batch, self._run_time)
        merged_df = effects_df.where("stored OR inserted").select(
            "after", "inserted", "updated", "deleted"
        )
        merge_metrics = Observation()
        observed_df = unaffected.gather(
            merged_df, [f"after.{quoted(name)}" for name in unaffected.keys]
        ).observe(
            merge_metrics,
            F.expr("count_if(inserted) AS insert_count"),
            F.expr("count_if(updated) AS update_count"),
            F.expr("count_if(deleted) AS delete_count"),
        )
        new_snapshot = unaffected.plus(
            observed_df.select("after.*"), self.target.folder, gathered=True
        )
        self._counts = MergeCounts(**merge_metrics.get)
        return StagedLoad(new_snapshot, effects_df)

    def _commit(
        self, staged: StagedLoad, checkpoint: int, metadata: CommitMetadata | None
    ) -> None:
        feed_path = None
        if self._options.change_feed and staged.effects is not None:
            feed_path = self.target.folder.fresh("feed").path
            merge.change_feed(staged.effects).write.parquet(feed_path)
        if self._options.before_commit:
            self._options.before_commit(staged)
        position = {} if self._repairing else {"last_landing_key": checkpoint}
        attrs = self._attributes(
            **position, duration_seconds=round(monotonic() - self._started, 3)
        )
        checkpoint = position.get("last_landing_key")
        self.target.publish(
            self._clock(),
            attrs,
            staged.snapshot,
            checkpoint,
            metadata,
            vars(self._counts),
            feed_path,
        )

    def _fail(self, error: Exception, start_key: int) -> LoadResult:
        """Log the error with the aborted load's merge counts and return a failed result."""
        table = self.target.table
        schema = self.target.schema
        self._lake.run_log.log_failure(
            table, schema, self._clock(), self._attributes(error=str(error))
        )
        return LoadResult(table, Status.FAILED, error, start_key)

    def _attributes(self, **details) -> dict:
        # Any success event with a schema sets the checkpoint, so repair events omit the schema.
        load_attrs = {"schema": self.target.schema, "operation": APPLY_OPERATION}
        return {
            **({"operation": REPAIR_OPERATION} if self._repairing else load_attrs),
            **self._counts.as_dict(),
            **details,
        }


def _validate_types(records_df: DataFrame, spec: TableSpec) -> None:
    mismatches_df = batches.find_type_mismatches(records_df, spec)
    ((bad_records, first_bad_key),) = mismatches_df.selectExpr(
        "count(*)", "min(landing_key)"
    ).collect()
    if bad_records:
        raise TypeMismatchError(bad_records, first_bad_key)
