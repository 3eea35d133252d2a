"""Maintenance jobs for the typed target tables and their derived views."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.sql import literal
from changeloom.jobs.apply import LoadOptions
from changeloom.jobs.joined_view import JoinedView, ViewSource
from changeloom.jobs.load import load_table, load_tables
from changeloom.jobs.purge import purge_deleted
from changeloom.jobs.upkeep import restore_integrity
from changeloom.operators.logs import row_key, transform_and_union
from changeloom.plans.business import (
    INVOICE_LINE,
    MAIN_TABLES,
    MEMBER,
    SUBSCRIPTION,
    open_lakehouse,
)
from changeloom.tables import TableSpec

LINES_WITH_PARENTS = (
    ViewSource(
        INVOICE_LINE, ["invoice_id", "line_no", "subscription_id", "sku", "amount"]
    ),
    ViewSource(SUBSCRIPTION, ["member_id", "plan_code", "status"]),
    ViewSource(MEMBER, ["display_name", "tier"]),
)


def maintain_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the view joining invoice lines, subscriptions and members across two loads and a member replay."""
    lake = open_lakehouse(spark, data_dir)
    view = JoinedView(lake, "lines_with_parents", LINES_WITH_PARENTS)
    view.refresh()
    load_tables(
        lake, [INVOICE_LINE, SUBSCRIPTION], LoadOptions(change_feed=True)
    ).raise_if_failed()
    load_table(
        lake, MEMBER, LoadOptions(change_feed=True, bypass_key=0)
    ).raise_if_failed()
    view.refresh()
    return view.read()


def purge_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge main table keys soft-deleted over seven days ago, with their landing records, and return the ledger."""
    purge_results = purge_deleted(
        open_lakehouse(spark, data_dir), MAIN_TABLES, retention_days=7
    )

    def format_ledger(spec: TableSpec, ledger_df: DataFrame) -> DataFrame:
        key_exprs = (
            f"{literal(spec.name)} AS table_name",
            f"{row_key(spec.key_aliases)} AS row_key",
        )
        return ledger_df.selectExpr(
            *key_exprs, "deleted_at", "target_rows", "landing_records"
        )

    return transform_and_union(
        [(spec, purge_results[spec.name].ledger) for spec in MAIN_TABLES], format_ledger
    )


def restore_target_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore subscription to one valid row per key and return target and quarantined rows with their outcomes."""
    lake = open_lakehouse(spark, data_dir)
    result = restore_integrity(lake, SUBSCRIPTION)
    target_df = lake.target(SUBSCRIPTION.name).read()
    repaired_keys_df = result.repaired_keys
    outcomes_df = target_df.join(
        repaired_keys_df.selectExpr("*", "'REPAIRED' AS outcome"),
        repaired_keys_df.columns,
        "left",
    )
    return result.quarantine.unionByName(outcomes_df.fillna({"outcome": "KEPT"}))
