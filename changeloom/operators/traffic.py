"""Change traffic metrics: volume, key distribution and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.times import period_start, to_millis
from changeloom.operators.decode import IS_DELETE, IS_TOMBSTONE, with_source_time
from changeloom.operators.discovery import LOAD_DATE
from changeloom.operators.grouping import hll_sketch_expr, aggregate_by
from changeloom.operators.logs import TableLogs, decode_all_changes

LAG_MS = f"{to_millis('dw_created_date')} - source_ts_ms"

# Bounds the rank error of an estimated percentile to 0.1%.
PERCENTILE_ACCURACY = 1000

_OPERATION_COUNTS = {"creates": "c", "snapshots": "r", "updates": "u", "deletes": "d"}


def get_timestamped_records(records_df: DataFrame) -> DataFrame:
    """Add the source timestamp, dropping tombstones and records that lack one."""
    return with_source_time(records_df.where(f"NOT {IS_TOMBSTONE}")).where(
        "source_ts_ms IS NOT NULL"
    )


def find_hot_keys(logs: TableLogs, limit: int = 20) -> DataFrame:
    """Find each table's most frequently changed keys and their share of its changes.

    Grouping sets include the table total as rank 0, so the log is read only once.
    Filtering on the rank lets each task shuffle only its own top rows.
    """
    group_columns = ["table_name", "row_id", "row_key"]
    counts_df = (
        decode_all_changes(logs)
        .groupingSets([group_columns, ["table_name"]], *group_columns)
        .agg(F.expr("count(*) AS changes"), F.expr(f"count_if({IS_DELETE}) AS deletes"))
    )
    top_keys_df = counts_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY table_name ORDER BY changes DESC, row_key NULLS FIRST, row_id) AS place",
    ).where(f"place <= {limit + 1}")
    shares_df = top_keys_df.selectExpr(
        "table_name",
        "place - 1 AS rank_no",
        "row_key",
        "changes",
        "deletes",
        "changes / max(changes) OVER (PARTITION BY table_name) AS change_share",
    )
    return shares_df.where("rank_no > 0")


def estimate_distinct_keys(logs: TableLogs) -> DataFrame:
    """Count changes and estimate distinct keys per table and load date, with an ``ALL`` rollup across dates."""
    daily_df = aggregate_by(
        decode_all_changes(logs),
        ["table_name", f"CAST({LOAD_DATE} AS STRING) AS load_date"],
        changes="count(*)",
        sketch=hll_sketch_expr("row_id"),
    )
    return aggregate_by(
        daily_df.selectExpr("*", "explode(array(load_date, 'ALL')) AS load_period"),
        ["table_name", "load_period"],
        changes="sum(changes)",
        approx_keys="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def estimate_lag_percentiles(records_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from source commit to landing, per table and load date."""
    daily_df = aggregate_by(
        get_timestamped_records(records_df).selectExpr(
            "table_name", f"{LOAD_DATE} AS load_date", f"{LAG_MS} AS lag"
        ),
        ["table_name", "load_date"],
        records="count(*)",
        min_ms="min(lag)",
        marks=f"percentile_approx(lag, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})",
        max_ms="max(lag)",
    )
    return daily_df.selectExpr(
        "* EXCEPT (marks, max_ms)",
        "marks[0] AS p50_ms",
        "marks[1] AS p95_ms",
        "marks[2] AS p99_ms",
        "max_ms",
    )


def compute_change_rates(logs: TableLogs, window_minutes: int = 10) -> DataFrame:
    """Count changes by operation per table and source-time window, for batch or streaming input.

    ``delayed`` counts the changes loaded more than one window length after their source time.
    """
    known_codes = ", ".join(f"'{code}'" for code in _OPERATION_COUNTS.values())
    return aggregate_by(
        decode_all_changes(logs).where("source_ts_ms IS NOT NULL"),
        [
            "table_name",
            f"{period_start('source_ts_ms', window_minutes)} AS window_start",
        ],
        **{
            name: f"count_if(operation = '{code}')"
            for name, code in _OPERATION_COUNTS.items()
        },
        other_count=f"count_if(operation IS NULL OR operation NOT IN ({known_codes}))",
        delayed=f"count_if(dw_created_date - source_time > INTERVAL {window_minutes} MINUTES)",
    )
