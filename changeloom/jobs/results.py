"""Result types returned by jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum
from typing import Generic, TypeVar

from changeloom.tables import MappedColumn, TableSpec

logger = logging.getLogger(__name__)


class Status(StrEnum):
    """The final status of a table's load or sync."""

    SUCCESS = "SUCCESS"
    IDLE = "IDLE"
    SKIPPED = "SKIPPED"
    CHANGED = "CHANGED"
    UNCHANGED = "UNCHANGED"
    NO_RECORDS = "NO_RECORDS"
    NO_COLUMNS = "NO_COLUMNS"
    FAILED = "FAILED"


@dataclass(frozen=True)
class MergeCounts:
    """Target row counts per merge step. One row can count as both inserted and deleted."""

    insert_count: int = 0
    update_count: int = 0
    delete_count: int = 0

    def as_dict(self) -> dict[str, int]:
        """Return the three counts and their sum, ``record_processed``."""
        return {**vars(self), "record_processed": sum(vars(self).values())}


@dataclass(frozen=True)
class TableResult:
    """The result for one table. ``error`` is set when the status is FAILED."""

    table_name: str
    status: Status
    error: Exception | None = None

    def raise_if_failed(self) -> None:
        """Raise ``RuntimeError`` if the table failed. The failure is already recorded in the run log."""
        if self.status is Status.FAILED:
            raise RuntimeError(
                f"{self.table_name} failed: {self.error}"
            ) from self.error

    def as_dict(self) -> dict:
        """Return the result as a flat dict."""
        return {
            "table_name": self.table_name,
            "status": self.status,
            "error": self.error and str(self.error),
        }


@dataclass(frozen=True)
class LoadResult(TableResult):
    """The result of a load. If no batch was merged, ``last_landing_key`` is the key the load started from."""

    last_landing_key: int = 0
    records_read: int = 0
    counts: MergeCounts = MergeCounts()

    def as_dict(self) -> dict:
        """Return the result as a flat dict."""
        progress = {
            "records_read": self.records_read,
            "last_landing_key": self.last_landing_key,
        }
        return {**super().as_dict(), **self.counts.as_dict(), **progress}


@dataclass(frozen=True)
class SyncResult(TableResult):
    """The result of a schema sync. ``spec`` is the control row after the sync, if there is one."""

    spec: TableSpec | None = None
    new_columns: tuple[MappedColumn, ...] = ()
    first_time: bool = False
    keyed_records: int | None = None

    def as_dict(self) -> dict:
        """Return the result as a flat dict."""
        return {
            **super().as_dict(),
            "first_time": self.first_time,
            "primary_keys": self.spec and ", ".join(self.spec.keys),
            "new_columns": len(self.new_columns),
            "column_count": len(self.spec.columns) if self.spec else 0,
        }


Result = TypeVar("Result", bound=TableResult)


@dataclass(frozen=True)
class RunReport(Generic[Result]):
    """The results of a multi-table run. The run fails if any table fails."""

    results: tuple[Result, ...]

    def __iter__(self) -> Iterator[Result]:
        return iter(self.results)

    @property
    def failed_tables(self) -> list[str]:
        """The names of the tables that failed."""
        return [result.table_name for result in self if result.status is Status.FAILED]

    def announce(self, job_name: str) -> RunReport[Result]:
        """Write the run's overall status to the application log."""
        if self.failed_tables:
            logger.error(
                "%s run failed for: %s", job_name, ", ".join(self.failed_tables)
            )
        else:
            logger.info("%s run succeeded for %d tables", job_name, len(self.results))
        return self

    def raise_if_failed(self) -> None:
        """Raise for the first table that failed."""
        for result in self:
            result.raise_if_failed()
