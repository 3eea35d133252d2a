"""Decode, compact and clean the raw change logs."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs.checkpoints import Checkpoints, get_checkpoint
from changeloom.operators import compaction, delivery, profiling
from changeloom.operators.batches import compute_batch_stats
from changeloom.operators.decode import build_typed_change_feed
from changeloom.plans.business import (
    SUBSCRIPTION,
    read_landing_log,
    read_main_logs,
    open_lakehouse,
)
from changeloom.sources.landing import LANDING_COLUMNS
from changeloom.sources.scratch import materialize, write_and_read_parquet


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records after each configured table's checkpoint, which its next load will read."""
    lake = open_lakehouse(spark, data_dir)
    return Checkpoints(lake, lake.configured_tables()).pending()


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the subscription log into a typed change feed with operation, position, key and data columns."""
    return build_typed_change_feed(
        read_landing_log(open_lakehouse(spark, data_dir), SUBSCRIPTION), SUBSCRIPTION
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the main tables' records that can never be applied, partitioned by table and reason."""
    lake = open_lakehouse(spark, data_dir)
    rejected_df = delivery.find_rejected_records(read_main_logs(lake)).hint(
        "rebalance", "table_name", "reason"
    )
    return write_and_read_parquet(
        rejected_df,
        lake.new_output("quarantine"),
        partition_by=["table_name", "reason"],
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's latest row image and latest delete, and which takes precedence."""
    return compaction.get_latest_per_operation_class(
        read_landing_log(open_lakehouse(spark, data_dir), SUBSCRIPTION), SUBSCRIPTION
    )


def compact_landing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted subscription landing table that retains pending and latest-state records.

    Only the landing columns are written. The returned DataFrame also includes each record's retention reason.
    """
    lake = open_lakehouse(spark, data_dir)
    log_df = read_landing_log(lake, SUBSCRIPTION).select(*LANDING_COLUMNS)
    reasons_df = materialize(
        compaction.get_retention_reasons(
            log_df, SUBSCRIPTION, get_checkpoint(lake, SUBSCRIPTION.name)
        )
    )
    retained_df = write_and_read_parquet(
        log_df.join(reasons_df, "landing_key", "left_semi"),
        lake.new_output("landing_subscription"),
    )
    return retained_df.join(reasons_df, "landing_key")


def detect_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that hold the source's unavailable-value placeholder in pending records."""
    lake = open_lakehouse(spark, data_dir)
    return profiling.find_placeholder_fields(
        Checkpoints(lake, lake.landing.tables()).pending()
    )


def backfill_unavailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unavailable values that the next subscription load will backfill, with the source of each."""
    lake = open_lakehouse(spark, data_dir)
    pending_df = Checkpoints(lake, [SUBSCRIPTION.name]).pending()
    flagged = compute_batch_stats(pending_df, SUBSCRIPTION).flagged
    return compaction.recovered_values(
        pending_df, lake.target(SUBSCRIPTION.name).read(), SUBSCRIPTION, flagged
    )
