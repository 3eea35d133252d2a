"""Entry point for all job I/O, backed by a data folder and a state folder."""

from collections.abc import Callable, Iterable
from copy import copy
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from changeloom.sources.control import ControlTable
from changeloom.sources.files import Folder
from changeloom.sources.inputs import InputTables, EmptyInputTables
from changeloom.sources.landing import LandingZone
from changeloom.sources.run_log import RunLog
from changeloom.sources.scratch import get_checkpoint_folder
from changeloom.sources.stored import VersionedTable
from changeloom.sources.targets import TargetTable
from changeloom.tables import DEFAULT_SCHEMA, split_names


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class Lakehouse:
    """A read-only data folder and the state folder that jobs write to.

    If ``state_dir`` is omitted, state is written to a new folder under
    ``spark.checkpoint.dir``, so the run starts from the data folder alone.
    With ``inherit=False`` the data folder's targets, control table and run log
    are ignored, forcing a full rebuild from the landing logs. Landing logs are
    read from ``landing_dir``, which defaults to the data folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        state_dir: str | None = None,
        clock: Callable[[], datetime] = utc_now,
        inherit: bool = True,
        landing_dir: str | None = None,
    ):
        self.spark = spark
        self.now = clock
        self.state = (
            Folder(spark, state_dir)
            if state_dir
            else get_checkpoint_folder(spark).fresh("state")
        )
        self._inputs = InputTables(Folder(spark, data_dir))
        if not self._inputs.folder.exists():
            raise FileNotFoundError(f"no data folder at {data_dir}")
        self._inherited = (
            self._inputs if inherit else EmptyInputTables(self._inputs.folder)
        )
        self.landing = LandingZone(InputTables(Folder(spark, landing_dir or data_dir)))
        self.control = ControlTable(self._inherited, self.state / "ddl_control")
        self.run_log = RunLog(
            self._inherited,
            self.state / "run_events",
            VersionedTable(self.state / "packed_events"),
        )

    def at(self, timestamp: datetime) -> Self:
        """Return a copy that uses the same folders, with the clock frozen at ``timestamp``."""
        frozen_lake = copy(self)
        frozen_lake.now = lambda: timestamp
        return frozen_lake

    def target(self, table: str, schema: str = DEFAULT_SCHEMA) -> TargetTable:
        """Return a typed target table as of its latest commit."""
        return TargetTable(
            self._inherited, self.run_log, self.state / "targets", table, schema
        )

    def configured_tables(self, groups: str | Iterable[str] | None = None) -> list[str]:
        """Return the distinct table names in the given groups (all by default). Unknown groups are ignored."""
        groups_df = self._inputs.read(
            "table_groups", "group_name STRING, table_name STRING"
        )
        group_names = (
            split_names(groups) if isinstance(groups, str) else tuple(groups or ())
        )
        if group_names:
            groups_df = groups_df.where(F.col("group_name").isin(*group_names))
        return sorted({row.table_name for row in groups_df.collect()})

    def new_output(self, name: str) -> str:
        """Return a unique path in the state folder for a derived table."""
        return (self.state / "outputs").fresh(name).path
