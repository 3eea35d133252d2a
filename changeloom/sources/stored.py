"""A versioned Parquet table with a single writer and atomic commits."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from changeloom.functions.sql import quoted
from changeloom.sources.files import Folder, Journal
from changeloom.sources.snapshots import Snapshot

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A table read at its latest published version. Files from interrupted writes are never visible."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._versions = Journal(folder)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self._versions.latest()[1] is None:
            self._publish(0, Snapshot(self._folder.spark, schema), None)

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._latest()[1].read()

    def last_mark(self) -> Any:
        """Return the latest progress marker (an arbitrary JSON value), or None if there is none."""
        _, manifest = self._versions.latest()
        return manifest and manifest["mark"]

    def rewrite(
        self, df: DataFrame, keys: Sequence[str] = (), mark: Any = None
    ) -> None:
        """Overwrite the table with ``df``, bucketed by ``keys`` if provided."""
        version, snapshot, last_mark = self._latest()
        empty_snapshot = (
            snapshot.emptied().bucketed_by(keys) if keys else snapshot.emptied()
        )
        self._publish(
            version,
            empty_snapshot.plus(df, self._folder),
            last_mark if mark is None else mark,
        )

    def clear(self) -> None:
        """Truncate the table by publishing an empty version, unless it is already empty."""
        version, manifest = self._versions.latest()
        if manifest and manifest["folders"]:
            self._versions.append(version, manifest | {"folders": {}})

    def append(self, df: DataFrame, mark: int) -> None:
        """Append rows idempotently. No-op if ``mark`` (e.g. a batch ID) is at or below the last committed marker."""
        version, snapshot, last_mark = self._latest()
        if last_mark is None or mark > last_mark:
            self._publish(version, snapshot.plus(df, self._folder), mark)

    def update(
        self, df: DataFrame, keys: Sequence[str], combine: CombineFn, mark: Any = None
    ) -> None:
        """Rewrite the buckets affected by the keys in ``df`` with ``combine(existing_df, df)``."""
        version, snapshot, last_mark = self._latest()
        with snapshot.bucketed_by(keys).touched_by(df, list(map(quoted, keys))) as (
            df,
            affected,
            unaffected,
        ):
            updated = unaffected.plus(combine(affected.read(), df), self._folder)
        self._publish(version, updated, last_mark if mark is None else mark)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace rows with matching keys and insert the rest. Idempotent for non-null keys."""
        self.update(
            df,
            keys,
            lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new),
        )

    def _latest(self) -> tuple[int, Snapshot, Any]:
        version, manifest = self._versions.latest()
        if manifest is None:
            raise LookupError(f"no job has written {self._folder.path} yet")
        return (
            version,
            Snapshot.from_json(self._folder.spark, manifest),
            manifest["mark"],
        )

    def _publish(self, base_version: int, snapshot: Snapshot, mark: Any) -> None:
        self._versions.append(base_version, {**snapshot.to_json(), "mark": mark})
