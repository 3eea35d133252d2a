"""Resolve the checkpoint from which each table's next load resumes."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.operators import run_events
from changeloom.operators.batches import is_pending
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.targets import TargetTable
from changeloom.tables import DEFAULT_SCHEMA

# A checkpoint not renewed by a successful load within this period resets to 0, forcing a full reload.
CHECKPOINT_TTL = timedelta(hours=6)


class Checkpoints:
    """Checkpoints for a set of tables: the last landing key of each table's latest successful load.

    The checkpoint is read from the target's latest commit. Targets with no committed
    checkpoint fall back to a single query against the inherited run log.
    """

    def __init__(
        self,
        lake: Lakehouse,
        tables: Collection[str],
        schema: str = DEFAULT_SCHEMA,
        lifetime: timedelta | None = CHECKPOINT_TTL,
    ):
        self._lake = lake
        self._since = datetime.min if lifetime is None else lake.now() - lifetime
        self._targets = [lake.target(table, schema) for table in tables]
        uncheckpointed_tables = [
            target.table for target in self._targets if target.commit.checkpoint is None
        ]
        self._inherited = (
            self._search(uncheckpointed_tables, schema) if uncheckpointed_tables else {}
        )

    def of(self, target: TargetTable) -> int:
        """Return the checkpoint for this specific version of the target, or 0 if it is missing or expired."""
        commit = target.commit
        if commit.checkpoint is None:
            return self._inherited.get(target.table, 0)
        return (
            commit.checkpoint
            if datetime.fromisoformat(commit.checkpoint_at) >= self._since
            else 0
        )

    def as_dict(self) -> dict[str, int]:
        """Return the checkpoints keyed by table name."""
        return {target.table: self.of(target) for target in self._targets}

    def pending(self) -> DataFrame:
        """Return the landing records after each table's checkpoint."""
        checkpoints = self.as_dict()
        return self._lake.landing.read(checkpoints).where(is_pending(checkpoints))

    def applied(self) -> DataFrame:
        """Return the landing records at or before each table's checkpoint."""
        checkpoints = self.as_dict()
        return self._lake.landing.read(checkpoints).where(
            f"NOT {is_pending(checkpoints)}"
        )

    def _search(self, tables: list[str], schema: str) -> dict[str, int]:
        recent_events_df = run_events.filter_logged_since(
            self._lake.run_log.read_inherited(), self._since
        )
        checkpoints_df = run_events.get_checkpoints(
            recent_events_df.where(run_events.IS_SUCCESS), self._since
        )
        matching_df = checkpoints_df.where(
            F.col("table_name").isin(tables) & (F.col("target_schema") == schema)
        )
        return dict(matching_df.select("table_name", "last_landing_key").collect())


def get_checkpoint(lake: Lakehouse, table: str, schema: str = DEFAULT_SCHEMA) -> int:
    """Return the checkpoint for a single table."""
    return Checkpoints(lake, [table], schema).as_dict()[table]
