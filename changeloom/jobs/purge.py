"""Purge soft-deleted rows past their retention period, along with their raw records so a replay cannot restore them."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.concurrency import JobPool
from changeloom.operators.erasure import (
    find_expired_keys,
    exclude_erased_records,
    exclude_target_keys,
)
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import LANDING_COLUMNS
from changeloom.sources.scratch import scratch_scope, write_and_read_parquet
from changeloom.tables import DEFAULT_SCHEMA, TableSpec

PURGE_OPERATION = "PURGE"

# Commit metadata key for the output folder of a target's latest purge.
_PURGE_METADATA_KEY = "purge"


@dataclass(frozen=True)
class PurgeResult:
    """A ledger of all keys purged from a table so far, without business values, and the path of the rewritten log."""

    ledger: DataFrame
    log_path: str


def purge_deleted(
    lake: Lakehouse,
    specs: Collection[TableSpec],
    retention_days: float,
    schema: str = DEFAULT_SCHEMA,
) -> dict[str, PurgeResult]:
    """Purge the keys deleted more than ``retention_days`` ago from each table. Checkpoints are unchanged.

    The ledger, log and target are committed atomically, so an interrupted purge has no visible effect and the next call
    reruns it in full. The data folder is never written and no file is deleted: to finish the erasure, replace the old
    log with the new one, and remove the inherited target and the ``superseded_folders``.
    """
    checkpoints = Checkpoints(lake, [spec.name for spec in specs], schema)
    cutoff = lake.now() - timedelta(days=retention_days)

    @scratch_scope()
    def purge(spec: TableSpec) -> PurgeResult:
        target = lake.target(spec.name, schema)
        log_name = f"landing_{spec.name}.parquet"
        spec = spec.stored_as(target.widened(spec).schema)
        snapshot = target.widened(spec).bucketed_by(spec.stored_keys)
        log_df = lake.landing.read([spec.name]).select(*LANDING_COLUMNS)
        expired_keys_df = find_expired_keys(
            snapshot.read(), log_df, spec, cutoff, checkpoints.of(target)
        )
        with snapshot.touched_by(expired_keys_df, spec.key_aliases) as (
            expired_keys_df,
            affected,
            unaffected,
        ):
            ledger_df = expired_keys_df
            if last_purge_path := target.commit.marks.get(_PURGE_METADATA_KEY):
                ledger_df = lake.spark.read.schema(expired_keys_df.schema).parquet(
                    f"{last_purge_path}/ledger"
                )
                if expired_keys_df.isEmpty():
                    return PurgeResult(ledger_df, f"{last_purge_path}/{log_name}")
                ledger_df = ledger_df.union(expired_keys_df)
            folder = target.folder.fresh("purge")
            ledger_df = write_and_read_parquet(ledger_df, (folder / "ledger").path)
            exclude_erased_records(log_df, spec, ledger_df).write.parquet(
                (folder / log_name).path
            )
            purged_snapshot = unaffected.plus(
                exclude_target_keys(affected.read(), spec, expired_keys_df),
                target.folder,
            )
        target.publish(
            lake.now(),
            {"operation": PURGE_OPERATION},
            purged_snapshot,
            marks={_PURGE_METADATA_KEY: folder.path},
        )
        return PurgeResult(ledger_df, (folder / log_name).path)

    with JobPool(lake.spark) as pool:
        futures = {spec.name: pool.submit(purge, spec) for spec in specs}
        return {table: future.result() for table, future in futures.items()}
