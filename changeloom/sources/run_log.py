"""The run log, which serves as the monitoring table, checkpoint store and commit log.

Each event is a single-line JSON file. A success event also references the target
version it produced, so one atomic rename commits both the data and the checkpoint.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from changeloom.sources.files import Folder, Journal
from changeloom.sources.inputs import InputTables
from changeloom.sources.stored import VersionedTable

EVENT_SCHEMA = "logged_at TIMESTAMP_NTZ, record_type STRING, run_status STRING, record_attributes STRING"
EVENT_COLUMNS = ("logged_at", "record_type", "run_status", "record_attributes")

# Values of the "operation" attribute for loads and for schema syncs.
APPLY_OPERATION = "STREAMS_PROCESSOR"
SYNC_OPERATION = "DDL_SYNC"

_WRITTEN_AT = "unix_seconds(_metadata.file_modification_time)"


@dataclass(frozen=True)
class Commit:
    """A target's state after a successful run. The defaults represent a target with no commits.

    ``marks`` tracks the progress of streams and maintenance jobs, and ``counts`` comes from the latest load.
    ``changed_rows`` and ``feed`` (the change feed path) apply to this commit only.
    """

    number: int = 0
    version: str | None = None
    checkpoint: int | None = None
    checkpoint_at: str | None = None
    marks: dict[str, int | str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    changed_rows: bool = False
    feed: str | None = None


@dataclass(frozen=True)
class RunLog:
    """Combines the ``run_events`` input table with the events logged to the state folder."""

    inputs: InputTables
    folder: Folder
    packed: VersionedTable

    def read(self) -> DataFrame:
        """Read all events."""
        return (
            self.read_inherited().union(self.read_own())
            if self.folder.exists()
            else self.read_inherited()
        )

    def read_own(self) -> DataFrame:
        """Read only the state folder's events: the compacted table plus any newer event files."""
        compacted_until = self.packed.last_mark()
        if compacted_until is None:
            return self._event_files()
        return self.packed.read().union(
            self._event_files().where(f"{_WRITTEN_AT} > {compacted_until}")
        )

    def pack(self, settled: timedelta = timedelta(hours=1)) -> None:
        """Compact event files older than ``settled`` into a Parquet copy, so that reports no longer open them.

        The grace period prevents events that are still being written from being skipped.
        """
        cutoff = int(time.time() - settled.total_seconds())
        events_df = self._event_files()
        self.packed.create(events_df.schema)
        pending_df = events_df.where(
            f"{_WRITTEN_AT} > {self.packed.last_mark() or 0} AND {_WRITTEN_AT} <= {cutoff}"
        )
        self.packed.append(pending_df.orderBy("logged_at"), mark=cutoff)

    def read_inherited(self) -> DataFrame:
        """Read only the events in the input table."""
        return self.inputs.read("run_events", EVENT_SCHEMA).selectExpr(*EVENT_COLUMNS)

    def stream(self) -> DataFrame:
        """Read all existing and newly arriving events as a stream."""
        reader = self.inputs.spark.readStream.schema(EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        events_df = reader.json(self.folder.create().path)
        if self.inputs.locate("run_events") is None:
            return events_df
        return (
            self.inputs.stream("run_events", EVENT_SCHEMA)
            .selectExpr(*EVENT_COLUMNS)
            .union(events_df)
        )

    def last_commit(self, table: str, schema: str) -> Commit:
        """Return a target's latest commit. Reads a single entry regardless of log size."""
        _, event = Journal(self._folder_of(table, schema)).latest()
        return _parse_commit(event) if event else Commit()

    def commit(self, table: str, schema: str, commit_number: int) -> Commit:
        """Return a target's commit by number."""
        return _parse_commit(
            Journal(self._folder_of(table, schema)).entry(commit_number)
        )

    def log_success(
        self,
        table: str,
        schema: str,
        logged_at: datetime,
        attributes: dict,
        commit: Commit,
    ) -> None:
        """Append an INFO/SUCCESS event, making ``commit`` the target's current state."""
        event = _build_event(
            logged_at,
            "INFO",
            "SUCCESS",
            {"table_name": table, **attributes, "commit": asdict(commit)},
        )
        Journal(self._folder_of(table, schema)).append(commit.number - 1, event)

    def log_failure(
        self, table: str, schema: str, logged_at: datetime, attributes: dict
    ) -> None:
        """Append an ERROR/FAILED event, leaving the target and checkpoint unchanged."""
        self._note(
            table,
            schema,
            _build_event(
                logged_at, "ERROR", "FAILED", {"table_name": table, **attributes}
            ),
        )

    def log_skip(
        self, table: str, schema: str, logged_at: datetime, attributes: dict
    ) -> None:
        """Append a WARNING/SKIPPED event for a run that had nothing to process."""
        self._note(
            table,
            schema,
            _build_event(
                logged_at, "WARNING", "SKIPPED", {"table_name": table, **attributes}
            ),
        )

    def _event_files(self) -> DataFrame:
        reader = self.inputs.spark.read.schema(EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self.folder.create().path)

    def _note(self, table: str, schema: str, event: dict) -> None:
        self._folder_of(table, schema).publish_json(
            f"note-{uuid.uuid4().hex}.json", event
        )

    def _folder_of(self, table: str, schema: str) -> Folder:
        return self.folder.named(schema).named(table)


def _parse_commit(event: dict) -> Commit:
    return Commit(**json.loads(event["record_attributes"])["commit"])


def _build_event(
    logged_at: datetime, level: str, status: str, attributes: dict
) -> dict:
    return {
        "logged_at": logged_at.isoformat(),
        "record_type": level,
        "run_status": status,
        "record_attributes": json.dumps(attributes, separators=(",", ":")),
    }
