"""Reconstruct table history from the change logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators import history
from changeloom.operators.lineage import build_key_lineage
from changeloom.plans.business import (
    INVOICE_LINE,
    MEMBER,
    SUBSCRIPTION,
    read_landing_log,
    read_main_logs,
    open_lakehouse,
)
from changeloom.sources.scratch import scratch_scope, write_and_read_parquet


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subscription history table (SCD Type 2): one row per version, with its validity interval."""
    lake = open_lakehouse(spark, data_dir)
    with scratch_scope():
        versions_df = history.build_version_history(
            read_landing_log(lake, SUBSCRIPTION), SUBSCRIPTION
        )
        return write_and_read_parquet(
            versions_df, lake.new_output("subscription_history")
        )


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the source's invoice lines as of five days ago."""
    lake = open_lakehouse(spark, data_dir)
    return history.get_rows_as_of(
        read_landing_log(lake, INVOICE_LINE),
        INVOICE_LINE,
        lake.now() - timedelta(days=5),
    )


def net_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net changes to subscription plan, status and seats over the week that ended three days ago."""
    lake = open_lakehouse(spark, data_dir)
    end = lake.now() - timedelta(days=3)
    compare_columns = ["plan_code", "status", "seats"]
    return history.compute_net_changes(
        read_landing_log(lake, SUBSCRIPTION),
        SUBSCRIPTION,
        end - timedelta(days=7),
        end,
        compare_columns,
    )


def column_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of subscriptions, with each changed field's old and new values as text."""
    return history.find_field_changes(
        read_landing_log(open_lakehouse(spark, data_dir), SUBSCRIPTION), SUBSCRIPTION
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line change to its subscription's plan and status as of that change."""
    lake = open_lakehouse(spark, data_dir)
    return history.join_parent_as_of(
        child=(INVOICE_LINE, read_landing_log(lake, INVOICE_LINE)),
        parent=(SUBSCRIPTION, read_landing_log(lake, SUBSCRIPTION)),
        foreign_key=["subscription_id"],
        wanted=["plan_code", "status"],
    )


def daily_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reinserted, deleted and live keys per main table for each of the last 14 days."""
    lake = open_lakehouse(spark, data_dir)
    today = lake.now().date()
    return history.compute_daily_key_counts(
        read_main_logs(lake), today - timedelta(days=14), today - timedelta(days=1)
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired member ID to its final ID by following the chain of primary key changes."""
    return build_key_lineage(
        read_landing_log(open_lakehouse(spark, data_dir), MEMBER), MEMBER
    )
