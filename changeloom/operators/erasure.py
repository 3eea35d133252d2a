"""Find deleted keys past their retention period and filter out their target rows and raw records."""

from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.operators.decode import decode
from changeloom.operators.grouping import latest_value_expr, aggregate_by
from changeloom.operators.joining import salted_lookup_join
from changeloom.operators.naming import AliasedTarget
from changeloom.sources.scratch import materialize
from changeloom.tables import TableSpec


def find_expired_keys(
    target: DataFrame,
    log: DataFrame,
    spec: TableSpec,
    cutoff: datetime,
    checkpoint: int,
) -> DataFrame:
    """Return keys whose rows were all deleted before ``cutoff`` and that no load would restore.

    A key qualifies only if it has no pending records and its latest change, if any, is a delete. The result
    includes ``deleted_at``, the ``target_rows`` and ``landing_records`` counts, and ``last_landing_key``.
    """
    aliased = AliasedTarget.of(target, spec)
    keys = spec.key_aliases
    target_stats = aggregate_by(
        aliased.rows.dropna(subset=keys),
        keys,
        expired=f"bool_and(({aliased['is_deleted']} AND {aliased['dw_deleted_date']} < {literal(cutoff)}) IS TRUE)",
        deleted_at=f"max({aliased['dw_deleted_date']})",
        target_rows="count(*)",
    )
    log_stats = aggregate_by(
        decode(log, spec),
        keys,
        records="count(*)",
        last_landing_key="max(landing_key)",
        operation=latest_value_expr(
            "operation", "payload IS NOT NULL AND operation IS NOT NULL"
        ),
    )
    may_be_restored = f"last_landing_key > {literal(checkpoint)} OR operation <> 'd'"
    expired_keys = (
        target_stats.where("expired")
        .join(log_stats, keys, "left")
        .where(f"({may_be_restored}) IS NOT TRUE")
    )
    return expired_keys.selectExpr(
        *keys,
        "deleted_at",
        "target_rows",
        "coalesce(records, 0) AS landing_records",
        "last_landing_key",
    )


def exclude_target_keys(
    target: DataFrame, spec: TableSpec, keys: DataFrame
) -> DataFrame:
    """Return the target rows that do not match the given keys."""
    aliased = AliasedTarget.of(target, spec)
    return aliased.named(aliased.rows.join(keys, spec.key_aliases, "left_anti"))


def exclude_erased_records(
    log: DataFrame, spec: TableSpec, erased_keys: DataFrame
) -> DataFrame:
    """Filter out the raw records counted by :func:`find_expired_keys`. A reused key keeps its newer records."""
    cutoffs = aggregate_by(
        erased_keys, spec.key_aliases, erased_through="max(last_landing_key)"
    )
    log_keys = materialize(decode(log, spec).select(*spec.key_aliases, "landing_key"))
    to_erase = salted_lookup_join(
        log_keys, cutoffs, spec.key_aliases, ["landing_key"]
    ).where("landing_key <= erased_through")
    return log.join(
        materialize(to_erase.select("landing_key")), "landing_key", "left_anti"
    ).select(*log.columns)
