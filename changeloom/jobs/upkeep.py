"""Maintenance jobs that rewrite a target without loading new records. They neither advance nor renew its checkpoint."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeloom.jobs.checkpoints import Checkpoints
from changeloom.operators.cleaning import (
    cleaned_rows,
    find_invalid_keys,
    quarantined_rows,
)
from changeloom.operators.naming import select_with_target_names
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.scratch import write_and_read_parquet
from changeloom.tables import DEFAULT_SCHEMA, TableSpec

RESTORE_OPERATION = "RESTORE"
REBUCKET_OPERATION = "REBUCKET"


@dataclass(frozen=True)
class RestoreResult:
    """The quarantined rows, with their ``outcome``, and the keys of the repaired rows."""

    quarantine: DataFrame
    repaired_keys: DataFrame


def restore_integrity(
    lake: Lakehouse, spec: TableSpec, schema: str = DEFAULT_SCHEMA
) -> RestoreResult:
    """Restore a target to one valid row per key. The quarantine is written first; the success event records its path."""
    target = lake.target(spec.name, schema)
    spec = spec.stored_as(target.widened(spec).schema)
    snapshot = target.widened(spec).bucketed_by(spec.stored_keys)
    applied_df = Checkpoints(lake, [spec.name], schema).applied()
    folder = target.folder.fresh("quarantine")
    with snapshot.touched_by(
        find_invalid_keys(snapshot.read(), spec), spec.key_aliases
    ) as (invalid_keys_df, affected, unaffected):
        result = RestoreResult(
            write_and_read_parquet(
                quarantined_rows(affected.read(), spec, invalid_keys_df),
                (folder / "rows").path,
            ),
            write_and_read_parquet(
                select_with_target_names(
                    invalid_keys_df.where("repaired"), spec, *spec.key_aliases
                ),
                (folder / "repaired_keys").path,
            ),
        )
        cleaned_snapshot = unaffected.plus(
            cleaned_rows(affected.read(), spec, invalid_keys_df, applied_df),
            target.folder,
        )
    target.publish(
        lake.now(),
        {"operation": RESTORE_OPERATION, "quarantine": (folder / "rows").path},
        cleaned_snapshot,
    )
    return result


def rebucket(
    lake: Lakehouse, spec: TableSpec, num_buckets: int, schema: str = DEFAULT_SCHEMA
) -> None:
    """Rewrite an entire target into ``num_buckets`` buckets. Use this when it has outgrown its current bucket count."""
    if num_buckets < 1:
        raise ValueError("a target needs at least one bucket")
    target = lake.target(spec.name, schema)
    snapshot = target.widened(spec)
    empty_snapshot = snapshot.emptied().bucketed_by(
        spec.stored_as(snapshot.schema).stored_keys, num_buckets
    )
    target.publish(
        lake.now(),
        {"operation": REBUCKET_OPERATION},
        empty_snapshot.plus(snapshot.read(), target.folder),
    )
