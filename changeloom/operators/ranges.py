"""Summarize the landing records in the key range that each run consumed.

After a checkpoint regresses, ranges overlap, and a range join could match every
record with every run. Instead, the range boundaries split the landing keys into
numbered slots, records are aggregated into weighted spans of slots, and each
run sums the spans contained in its range.
"""

from pyspark.sql import DataFrame

from changeloom.functions.blocks import blocks_above, blocks_containing
from changeloom.functions.times import to_micros
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.logs import TableLogs, decode_all
from changeloom.operators.sequence import (
    KeyedSequence,
    count_before,
    previous_non_null,
    sum_before,
)
from changeloom.sources.scratch import materialize

_RUN_COLUMNS = ("table_name", "logged_at", "from_key", "to_key", "logged_records")
_WEIGHT_COLUMNS = ("landing_records", "changes", "changed_keys")


def summarize_consumed_ranges(logs: TableLogs, runs_df: DataFrame) -> DataFrame:
    """Count the records, changes and distinct keys consumed by each run that advanced its checkpoint."""
    boundaries_df = materialize(_get_range_boundaries(runs_df))
    numbered_df = (
        KeyedSequence.of(boundaries_df, ["table_name"])
        .scan(slot=count_before("true"))
        .rows
    )
    # A run covers the slots in (low, high]. Blocks enforce the lower bound and the scan order the upper bound.
    range_queries_df = aggregate_by(
        numbered_df, _RUN_COLUMNS, low="min(slot)", high="max(slot)"
    ).selectExpr(
        *_RUN_COLUMNS,
        f"explode({blocks_above('low', 'high')}) AS block",
        "array(high, 1L, low) AS position",
    )
    spans_df = _build_weighted_spans(
        _count_records_per_slot(logs, boundaries_df)
    ).selectExpr(
        "table_name",
        *_WEIGHT_COLUMNS,
        f"explode({blocks_containing('low')}) AS block",
        "array(high, 0L, low) AS position",
    )
    scanned = KeyedSequence.of(
        range_queries_df.unionByName(spans_df, allowMissingColumns=True),
        ["block", "table_name"],
    ).scan(**{f"{name}_within": sum_before(name) for name in _WEIGHT_COLUMNS})
    block_sums_df = scanned.rows.where("logged_at IS NOT NULL")
    totals_df = aggregate_by(
        block_sums_df,
        _RUN_COLUMNS,
        **{name: f"sum({name}_within)" for name in _WEIGHT_COLUMNS},
    )
    return totals_df.selectExpr("* EXCEPT (logged_records)", "logged_records")


def _get_range_boundaries(runs_df: DataFrame) -> DataFrame:
    """Return a start and an end row per run that advanced, each ordered just after the record at its key."""
    logged_micros = to_micros("logged_at")
    ordered_runs = KeyedSequence.of(
        runs_df.selectExpr("*", f"array({logged_micros}) AS position"), ["table_name"]
    )
    ranges_df = ordered_runs.scan(
        earlier=previous_non_null("landing_key")
    ).rows.selectExpr(
        "table_name",
        "logged_at",
        "coalesce(earlier, 0) AS from_key",
        "landing_key AS to_key",
        "record_processed AS logged_records",
    )
    return ranges_df.where("to_key > from_key").selectExpr(
        "*",
        f"explode(array(array(from_key, 1L, {logged_micros}), array(to_key, 1L, {logged_micros}))) AS position",
    )


def _count_records_per_slot(logs: TableLogs, boundaries_df: DataFrame) -> DataFrame:
    """Count records per slot and key. ``row_id`` is null for records that are not changes."""
    records_df = decode_all(logs).selectExpr(
        "table_name",
        "IF(payload IS NULL, NULL, row_id) AS row_id",
        "array(landing_key, 0L, 0L) AS position",
    )
    combined_df = records_df.unionByName(
        boundaries_df.select("table_name", "logged_at", "position"),
        allowMissingColumns=True,
    )
    slotted_df = (
        KeyedSequence.of(combined_df, ["table_name"])
        .scan(slot=count_before("logged_at IS NOT NULL"))
        .rows
    )
    return aggregate_by(
        slotted_df.where("logged_at IS NULL"),
        ["table_name", "slot", "row_id"],
        records="count(*)",
    )


def _build_weighted_spans(counts_df: DataFrame) -> DataFrame:
    """Build spans from slot ``low`` to slot ``high`` whose weights sum to the counts of any range.

    A key contributes +1 for each slot it appears in and -1 for each span between
    consecutive appearances, so it counts exactly once in any range that contains it.
    """
    occurrences_df = counts_df.selectExpr(
        "*",
        "row_id IS NOT NULL AS is_change",
        "coalesce(row_id, '') AS visitor",
        "array(slot) AS position",
    )
    scanned = KeyedSequence.of(
        occurrences_df, ["visitor", "is_change", "table_name"]
    ).scan(earlier=previous_non_null("slot"))
    spans_df = scanned.rows.selectExpr(
        "table_name",
        "slot AS high",
        f"""stack(2,
            slot, records, IF(is_change, records, 0L), IF(is_change, 1L, 0L),
            IF(is_change, earlier, NULL), 0L, 0L, -1L
        ) AS (low, {", ".join(_WEIGHT_COLUMNS)})""",
    )
    weight_sums = {name: f"sum({name})" for name in _WEIGHT_COLUMNS}
    return aggregate_by(
        spans_df.where("low IS NOT NULL"), ["table_name", "low", "high"], **weight_sums
    )
