"""Reconcile landing records with the checkpoints of the runs that should have processed them.

These are inequality joins between records and runs. To avoid comparing all
pairs, both sides are unioned into one ordered sequence per table and scanned.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.blocks import blocks_above, blocks_containing
from changeloom.functions.sql import literal
from changeloom.functions.times import to_micros, seconds_between
from changeloom.operators.batches import is_pending
from changeloom.operators.decode import IS_TOMBSTONE, parse_metadata, with_record_time
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.logs import TableLogs, decode_all, transform_and_union
from changeloom.operators.run_events import IS_SUCCESS, get_apply_events
from changeloom.operators.sequence import (
    KeyedSequence,
    count_after,
    count_before,
    next_non_null,
    max_after,
    min_after,
)
from changeloom.sources.frames import create_local_df
from changeloom.sources.scratch import materialize

# In a union of records and runs, a run's landing_key is its checkpoint, and runs sort after records on ties.
_IS_RUN = "logged_at IS NOT NULL"
_RUNS_LAST = f"IF({_IS_RUN}, 1L, 0L)"


def summarize_backlog(records: DataFrame, checkpoints: Mapping[str, int]) -> DataFrame:
    """Return each table's pending record counts, oldest pending timestamps and next checkpoint."""
    backlog = aggregate_by(
        with_record_time(parse_metadata(records.where(is_pending(checkpoints)))),
        ["table_name"],
        records="count(*)",
        tombstones=f"count_if({IS_TOMBSTONE})",
        last_key="max(landing_key)",
        oldest_load_time="min(dw_created_date)",
        oldest_record_time="min(record_time)",
    )
    checkpoints_df = create_local_df(
        records.sparkSession,
        (
            {"table_name": table, "checkpoint_key": key}
            for table, key in checkpoints.items()
        ),
        "table_name STRING, checkpoint_key BIGINT",
    )
    return checkpoints_df.join(backlog, "table_name", "left").selectExpr(
        *checkpoints_df.columns,
        "coalesce(records, 0) AS pending_records",
        "coalesce(tombstones, 0) AS pending_tombstones",
        "coalesce(last_key, checkpoint_key) AS next_checkpoint",
        "oldest_load_time",
        "oldest_record_time",
    )


def checkpointed_runs(
    events: DataFrame, tables: Collection[str], schema: str
) -> DataFrame:
    """Return the successful loads that logged a checkpoint, keeping the highest checkpoint per table and timestamp."""
    loads = get_apply_events(events.where(IS_SUCCESS)).where(
        f"target_schema = {literal(schema)} AND last_landing_key IS NOT NULL"
    )
    max_checkpoints = aggregate_by(
        loads.where(F.col("table_name").isin(*tables)),
        ["table_name", "logged_at"],
        run="max(struct(last_landing_key AS landing_key, record_processed))",
    )
    return max_checkpoints.select("table_name", "logged_at", "run.*")


def find_skipped_logs(logs: TableLogs, runs: DataFrame) -> TableLogs:
    """Filter each log to the records loaded after a checkpoint had passed their landing key, adding ``passed_at``.

    The search reads only landing keys and load times, and parses no JSON.
    """
    arrivals = transform_and_union(logs, lambda _, records: _select_arrivals(records))
    with_first_run = _with_first_run_reaching(
        _union_arrivals_and_runs(arrivals, runs), ["table_name"]
    )
    missed = materialize(
        with_first_run.where("reached_at < load_time").selectExpr(
            "table_name", "landing_key", "reached_at AS passed_at"
        )
    )
    return [
        (spec, records.join(missed, ["table_name", "landing_key"]))
        for spec, records in logs
    ]


def find_missed_records(logs: TableLogs, runs: DataFrame) -> DataFrame:
    """Return the records from :func:`find_skipped_logs` with their row keys."""
    return decode_all(find_skipped_logs(logs, runs)).selectExpr(
        "table_name",
        "landing_key",
        "row_key",
        "dw_created_date AS load_time",
        "passed_at",
    )


def with_covered_at(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``covered_at``: the time of the first run at or after a record's load whose checkpoint covers it.

    This is almost always the next run, or no such run exists yet. Only records above
    the next run's checkpoint need the search in :func:`_find_later_covering_runs`.
    """
    timeline = _union_arrivals_and_runs(_select_arrivals(records), runs).selectExpr(
        "*",
        f"array({to_micros('coalesce(logged_at, load_time)')}, {_RUNS_LAST}, landing_key) AS position",
    )
    scanned = KeyedSequence.of(timeline, ["table_name"]).scan(
        next_run=next_non_null(f"IF({_IS_RUN}, struct(logged_at, landing_key), NULL)"),
        runs_before=count_before(_IS_RUN),
        runs_after=count_after(_IS_RUN),
        furthest=max_after(f"IF({_IS_RUN}, landing_key, NULL)"),
    )
    classified = materialize(
        scanned.rows.selectExpr(
            "* EXCEPT (position, next_run, furthest)",
            "IF(next_run.landing_key >= landing_key, next_run.logged_at, NULL) AS covered_at",
            f"{_IS_RUN} OR (next_run.landing_key < landing_key AND furthest >= landing_key) IS TRUE AS searched",
        )
    )
    covered_later = _find_later_covering_runs(classified.where("searched"))
    return (
        classified.where("NOT searched")
        .select(*covered_later.columns)
        .union(covered_later)
    )


def latency_by_day(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from load to covering run, per table and load date.

    Percentiles come from a histogram with one-second buckets, whose size does not grow with the record count.
    """
    group_keys = ["table_name", "load_date"]
    histogram = aggregate_by(
        with_covered_at(records, runs),
        [
            "table_name",
            "CAST(load_time AS DATE) AS load_date",
            f"{seconds_between('load_time', 'covered_at')} AS wait",
        ],
        records="count(*)",
    )
    covered_count = "sum(IF(wait IS NULL, 0, records))"
    day_partition = f"PARTITION BY {', '.join(group_keys)}"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"{covered_count} OVER ({day_partition} ORDER BY wait) AS so_far",
        f"{covered_count} OVER ({day_partition}) AS covered",
    )
    return aggregate_by(
        cumulative_counts,
        group_keys,
        covered_records="max(covered)",
        waiting_records="sum(records) - max(covered)",
        p50_seconds="min(wait) FILTER (WHERE so_far * 100 >= covered * 50)",
        p95_seconds="min(wait) FILTER (WHERE so_far * 100 >= covered * 95)",
        max_seconds="max(wait)",
    )


def _select_arrivals(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "table_name", "landing_key", "dw_created_date AS load_time"
    )


def _union_arrivals_and_runs(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    return arrivals.unionByName(
        runs.select("table_name", "landing_key", "logged_at"), allowMissingColumns=True
    )


def _with_first_run_reaching(
    arrivals_and_runs: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each record with ``reached_at``: the time of its group's first run at or above its landing key."""
    with_position = arrivals_and_runs.selectExpr(
        "*",
        f"array(landing_key, {_RUNS_LAST}, coalesce({to_micros('logged_at')}, 0)) AS position",
    )
    return (
        KeyedSequence.of(with_position, keys)
        .scan(reached_at=min_after("logged_at"))
        .rows.where(f"NOT {_IS_RUN}")
    )


def _find_later_covering_runs(arrivals_and_runs: DataFrame) -> DataFrame:
    """Find each record's earliest covering run by scanning every block of later runs in landing key order."""
    later_blocks = blocks_above("runs_before", greatest="runs_before + runs_after")
    blocks = f"IF({_IS_RUN}, {blocks_containing('runs_before + 1')}, {later_blocks})"
    record_columns = ["table_name", "landing_key", "load_time"]
    exploded = arrivals_and_runs.selectExpr(
        *record_columns, "logged_at", f"explode({blocks}) AS block"
    )
    first_run_per_block = _with_first_run_reaching(exploded, ["table_name", "block"])
    return aggregate_by(
        first_run_per_block, record_columns, covered_at="min(reached_at)"
    )
