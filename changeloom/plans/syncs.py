"""Sync the control table and target schemas with new columns found in the change logs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.sql import literal
from changeloom.jobs import sync
from changeloom.jobs.backfill import backfill_columns
from changeloom.jobs.load import sync_and_load
from changeloom.jobs.results import SyncResult
from changeloom.operators.cells import unpivot_to_cells, empty_cells
from changeloom.operators.run_events import filter_logged_since, with_attributes
from changeloom.plans.business import (
    INVOICE_LINE,
    MAIN_TABLE_NAMES,
    SUBSCRIPTION,
    open_lakehouse,
)
from changeloom.sources.frames import create_local_df
from changeloom.tables import DELETE_GUARD_COLUMN, TableSpec


def sync_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new columns found in recent subscription records and return the updated column mapping."""
    result = sync.sync_table(open_lakehouse(spark, data_dir), SUBSCRIPTION.name)
    return _build_mapped_columns_df(spark, [result]).drop("table_name")


def sync_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily schema sync for every configured table and return each result with its keyed record count."""
    lake = open_lakehouse(spark, data_dir)
    report = sync.sync_tables(lake, lake.configured_tables(), count_keyed=True)
    schema = """table_name STRING, status STRING, keyed_records BIGINT, first_time BOOLEAN,
        primary_keys STRING, new_columns INT, column_count INT"""
    return create_local_df(
        spark,
        (
            result.as_dict() | {"keyed_records": result.keyed_records}
            for result in report
        ),
        schema,
    )


def sync_selected_groups_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the billing, offers and product groups from their full logs and return their mapped columns.

    A listed group that is not configured, like ``nonesuch``, is ignored.
    """
    report = sync.sync_groups(
        open_lakehouse(spark, data_dir),
        "billing, offers, product, nonesuch",
        mode="full",
    )
    return _build_mapped_columns_df(spark, report)


def sync_then_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the subscription and invoice_line schemas, load both tables, and return the added columns unpivoted."""
    lake = open_lakehouse(spark, data_dir)
    specs = (SUBSCRIPTION, INVOICE_LINE)
    sync_report, load_report = sync_and_load(lake, specs)
    if sync_report.failed_tables:
        return empty_cells(spark).selectExpr("'' AS table_name", "*")
    load_report.raise_if_failed()

    def unpivot_added_columns(spec: TableSpec, result: SyncResult) -> DataFrame:
        added_columns = [
            column for column in result.new_columns if not spec.find(column.name)
        ]
        cells_df = unpivot_to_cells(
            lake.target(spec.name).read(),
            spec.with_columns(added_columns),
            added_columns,
        )
        return cells_df.selectExpr(f"{literal(spec.name)} AS table_name", "*")

    return reduce(DataFrame.union, map(unpivot_added_columns, specs, sync_report))


def daily_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and load the main tables, then return the sync, load and heartbeat events that the job logged."""
    lake = open_lakehouse(spark, data_dir)
    sync_and_load(lake, MAIN_TABLE_NAMES)
    events_df = with_attributes(
        filter_logged_since(lake.run_log.read_own(), lake.now())
    )
    return events_df.drop("record_attributes", "error_text", "duration_seconds")


def backfill_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fields that earlier subscription loads ignored to the target table and backfill their values."""
    return backfill_columns(open_lakehouse(spark, data_dir), SUBSCRIPTION)


def _build_mapped_columns_df(
    spark: SparkSession, results: Iterable[SyncResult]
) -> DataFrame:
    rows = (
        {
            "table_name": result.table_name,
            "ordinal": ordinal,
            "column_name": column.name,
            "data_type": column.data_type,
            "is_key": result.spec.is_key(column.name),
            "is_guard": column is result.spec.find(DELETE_GUARD_COLUMN),
            "is_new": column in result.new_columns,
        }
        for result in results
        if result.spec
        for ordinal, column in enumerate(result.spec.columns, 1)
    )
    schema = """table_name STRING, ordinal INT, column_name STRING, data_type STRING,
        is_key BOOLEAN, is_guard BOOLEAN, is_new BOOLEAN"""
    return create_local_df(spark, rows, schema)
