"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from changeloom.sources.files import Folder, TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local master may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = _get_local_temp_dir().name
    return Folder(spark, path) / "changeloom"


def write_and_read_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.select(*frame.columns) if partition_by else written_df


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table, kept until the enclosing :func:`scratch_scope` or the application exits.

    This truncates the lineage and gives the planner accurate size statistics: a join
    broadcasts the table only if it is small, and may split it if it is skewed.
    """
    if (scope := _SCOPE.get()) is not None:
        return scope.enter_context(staged(frame))
    folder = TemporaryFolder(get_checkpoint_folder(frame.sparkSession))
    folder.remove_at_exit()
    return write_and_read_parquet(frame, (folder / "rows").path)


@contextmanager
def staged(frame: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits."""
    folder = TemporaryFolder(get_checkpoint_folder(frame.sparkSession))
    try:
        yield write_and_read_parquet(frame, (folder / "rows").path, partition_by)
    finally:
        folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized within the block or decorated function.

    Intended for jobs that write their output: an unevaluated DataFrame must not outlive the scope.
    """
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="changeloom-", ignore_cleanup_errors=True)
