"""Monitor the loader using the run log and cross-checks against the landing logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeloom.jobs.checkpoints import CHECKPOINT_TTL, Checkpoints
from changeloom.operators import coverage, run_events, run_history
from changeloom.operators.ranges import summarize_consumed_ranges
from changeloom.plans.business import MAIN_TABLE_NAMES, read_main_logs, open_lakehouse
from changeloom.sources.lakehouse import Lakehouse
from changeloom.tables import DEFAULT_SCHEMA

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def monitor_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 events from the last hour."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.get_recent_events(lake.run_log.read(), lake.now() - HOUR)


def monitor_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the latest 50 events that have a table name."""
    return run_events.get_recent_counts(open_lakehouse(spark, data_dir).run_log.read())


def monitor_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table, operation, status and row count of the latest 100 events from the last week."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.get_recent_statuses(lake.run_log.read(), lake.now() - WEEK)


def monitor_latest_run_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each table, schema and operation within the last week."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.get_latest_runs(lake.run_log.read(), lake.now() - WEEK)


def monitor_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed runs from the last day with their errors, newest first."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.failures(lake.run_log.read(), lake.now() - DAY)


def monitor_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events from the last day for troubleshooting."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.filter_logged_since(lake.run_log.read(), lake.now() - DAY)


def last_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint for each table and schema, with and without the six-hour TTL."""
    lake = open_lakehouse(spark, data_dir)
    return run_events.get_checkpoints(lake.run_log.read(), lake.now() - CHECKPOINT_TTL)


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each configured table's backlog: pending record count, oldest landing time and next checkpoint."""
    lake = open_lakehouse(spark, data_dir)
    tables = lake.configured_tables()
    return coverage.summarize_backlog(
        lake.landing.read(tables), Checkpoints(lake, tables).as_dict()
    )


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, idle runs, volumes and durations per table, schema and day."""
    return run_history.summarize_daily_runs(
        open_lakehouse(spark, data_dir).run_log.read()
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents, each with its first error and time to recovery."""
    return run_history.find_failure_incidents(
        open_lakehouse(spark, data_dir).run_log.read()
    )


def checkpoint_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoints that regressed, or that expired and forced a full reload."""
    return run_history.find_checkpoint_anomalies(
        open_lakehouse(spark, data_dir).run_log.read(), CHECKPOINT_TTL
    )


def missed_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that were skipped because the checkpoint had already advanced past them."""
    lake = open_lakehouse(spark, data_dir)
    return coverage.find_missed_records(
        read_main_logs(lake), _get_main_table_runs(lake)
    )


def run_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each past run's logged count with the landing records in the key range it consumed."""
    lake = open_lakehouse(spark, data_dir)
    return summarize_consumed_ranges(read_main_logs(lake), _get_main_table_runs(lake))


def apply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from a record landing to the run that covered it, per main table and day."""
    lake = open_lakehouse(spark, data_dir)
    return coverage.latency_by_day(
        lake.landing.read(MAIN_TABLE_NAMES), _get_main_table_runs(lake)
    )


def _get_main_table_runs(lake: Lakehouse) -> DataFrame:
    return coverage.checkpointed_runs(
        lake.run_log.read(), MAIN_TABLE_NAMES, DEFAULT_SCHEMA
    )
