"""Typed target tables, read as of their latest commit and updated by publishing a new one."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from changeloom.sources.files import Folder
from changeloom.sources.frames import create_empty_df
from changeloom.sources.inputs import InputTables
from changeloom.sources.run_log import RunLog
from changeloom.sources.snapshots import Snapshot
from changeloom.tables import TableSpec


class TargetTable:
    """A target table pinned to the commit that was current when this object was created.

    Falls back to the input table ``<schema>_<table>``, if any, until a run writes the first version.
    """

    def __init__(
        self,
        inputs: InputTables,
        run_log: RunLog,
        targets_folder: Folder,
        table: str,
        schema: str,
    ):
        self.table = table
        self.schema = schema
        self.folder = targets_folder.named(schema).named(table)
        self.commit = run_log.last_commit(table, schema)
        self._inputs = inputs
        self._run_log = run_log

    @cached_property
    def snapshot(self) -> Snapshot | None:
        """The current snapshot, or None if the table does not exist."""
        if self.commit.version:
            return Snapshot.from_json(
                self.folder.spark, self.folder.read_json(self.commit.version)
            )
        input_location = self._inputs.locate(f"{self.schema.lower()}_{self.table}")
        return input_location and Snapshot.adopt(input_location)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        if self.snapshot is None:
            raise LookupError(f"there is no target {self.schema}.{self.table}")
        return self.snapshot.read()

    def widened(self, spec: TableSpec) -> Snapshot:
        """Return the current snapshot, or an empty one, with its schema evolved to include all columns in ``spec``."""
        if self.snapshot is None:
            return Snapshot(self.folder.spark, spec.target_schema())
        return self.snapshot.with_schema(spec.target_schema(self.snapshot.schema))

    def superseded_folders(self) -> list[str]:
        """List unreferenced bucket folders from older versions and aborted loads. Jobs never delete them.

        They are safe to delete once no load of this table is running and no reader is using an older version.
        """
        data_folders = (self.folder / name for name in self.folder.names("data-*"))
        bucket_paths = {
            (folder / bucket).path
            for folder in data_folders
            for bucket in folder.names("bucket*=*")
        }
        return sorted(
            bucket_paths - set(self.snapshot.folders if self.snapshot else ())
        )

    def changes_since(self, after_commit: int) -> DataFrame:
        """Read the change feeds after ``after_commit``, with ``commit_number``, ``change_type`` and the table columns.

        Raises LookupError if a commit changed rows without a change feed; the consumer must then reload the full table.
        """
        df = self.read()
        schema = StructType([StructField("change_type", StringType()), *df.schema])
        feed_dfs = [
            create_empty_df(df.sparkSession, schema).selectExpr(
                "0L AS commit_number", "*"
            )
        ]
        for number in range(after_commit + 1, self.commit.number + 1):
            commit = self._run_log.commit(self.table, self.schema, number)
            if commit.feed:
                feed_dfs.append(
                    df.sparkSession.read.schema(schema)
                    .parquet(commit.feed)
                    .selectExpr(f"{number}L", "*")
                )
            elif commit.changed_rows:
                raise LookupError(
                    f"commit {number} of {self.schema}.{self.table} has no change feed"
                )
        return reduce(DataFrame.union, feed_dfs)

    def publish(
        self,
        committed_at: datetime,
        attributes: dict,
        snapshot: Snapshot | None = None,
        checkpoint: int | None = None,
        marks: Mapping[str, int | str] | None = None,
        counts: dict[str, int] | None = None,
        feed: str | None = None,
    ) -> None:
        """Atomically commit a snapshot, its change feed, a checkpoint and progress markers by logging a success event.

        Omitted state is left unchanged. Fails if another run has committed concurrently.
        """
        last_commit = self.commit
        commit = replace(
            last_commit,
            number=last_commit.number + 1,
            marks={**last_commit.marks, **(marks or {})},
            counts=counts or last_commit.counts,
            changed_rows=snapshot is not None
            and snapshot.folders != (self.snapshot.folders if self.snapshot else {}),
            feed=feed,
        )
        if checkpoint is not None:
            commit = replace(
                commit, checkpoint=checkpoint, checkpoint_at=committed_at.isoformat()
            )
        if snapshot is not None:
            commit = replace(commit, version=f"version-{uuid4().hex}.json")
            self.folder.publish_json(commit.version, snapshot.to_json())
        self._run_log.log_success(
            self.table, self.schema, committed_at, attributes, commit
        )
