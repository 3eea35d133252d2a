"""Data quality checks for message delivery and target table integrity."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.load import load_tables
from changeloom.operators import audits, delivery
from changeloom.plans.business import (
    INVOICE_LINE,
    MAIN_TABLE_NAMES,
    MAIN_TABLES,
    SUBSCRIPTION,
    read_main_logs,
    open_lakehouse,
)


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions whose target rows have drifted from the log records already consumed."""
    lake = open_lakehouse(spark, data_dir)
    applied_df = Checkpoints(lake, [SUBSCRIPTION.name]).applied()
    return audits.find_drifted_keys(
        applied_df, lake.target(SUBSCRIPTION.name).read(), SUBSCRIPTION
    )


def target_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each main target table that violate the key and audit rules."""
    lake = open_lakehouse(spark, data_dir)
    return audits.check_integrity(
        [(spec, lake.target(spec.name).read()) for spec in MAIN_TABLES]
    )


def orphans_after_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriptions and invoice lines, then find live lines whose subscription is missing or deleted."""
    lake = open_lakehouse(spark, data_dir)
    load_tables(lake, [SUBSCRIPTION, INVOICE_LINE]).raise_if_failed()
    invoice_lines_df, subscriptions_df = (
        lake.target(spec.name).read() for spec in (INVOICE_LINE, SUBSCRIPTION)
    )
    return audits.find_orphans(
        invoice_lines_df, subscriptions_df, key=["subscription_id"], amount="amount"
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose message key and payload key differ, which would write values to the wrong row."""
    return delivery.find_key_conflicts(read_main_logs(open_lakehouse(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were delivered more than once, with the gap between deliveries."""
    return delivery.find_duplicate_messages(
        open_lakehouse(spark, data_dir).landing.read()
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived out of order for their key, and flag those about to overwrite newer state."""
    lake = open_lakehouse(spark, data_dir)
    return delivery.find_out_of_order_changes(
        read_main_logs(lake), Checkpoints(lake, MAIN_TABLE_NAMES).as_dict()
    )


def lost_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with a tombstone but no delete event, which leaves their target rows live."""
    lake = open_lakehouse(spark, data_dir)
    targets = [
        (spec, lake.target(spec.name).widened(spec).read()) for spec in MAIN_TABLES
    ]
    return delivery.find_tombstones_without_delete(read_main_logs(lake), targets)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from offset gaps in each topic partition."""
    return delivery.find_offset_gaps(open_lakehouse(spark, data_dir).landing.read())
