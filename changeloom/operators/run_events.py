"""Run log queries: event attributes, checkpoints and routine monitoring reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.documents import text, with_parsed_json
from changeloom.functions.sql import literal
from changeloom.functions.values import try_cast_text
from changeloom.operators.grouping import aggregate_by
from changeloom.sources.run_log import APPLY_OPERATION, EVENT_COLUMNS

IS_SUCCESS = "(record_type = 'INFO' AND run_status = 'SUCCESS')"
IS_FAILURE = "(run_status = 'FAILED')"

TARGET = ("table_name", "target_schema")

_TAIL_MARGIN = 20

_TEXT_ATTRIBUTES = {
    "table_name": "table_name",
    "target_schema": "schema",
    "operation": "operation",
    "error_text": "error",
}
_COUNT_ATTRIBUTES = (
    "record_processed",
    "insert_count",
    "update_count",
    "delete_count",
    "last_landing_key",
    "new_columns",
)


def with_attributes(events_df: DataFrame) -> DataFrame:
    """Add typed attribute columns. Each is null if it is missing, cannot be cast, or the JSON is malformed."""
    return with_parsed_json(events_df, attributes="record_attributes").selectExpr(
        *EVENT_COLUMNS,
        *(
            f"{text('attributes', name)} AS {alias}"
            for alias, name in _TEXT_ATTRIBUTES.items()
        ),
        *(
            f"{try_cast_text(text('attributes', name), 'BIGINT')} AS {name}"
            for name in _COUNT_ATTRIBUTES
        ),
        f"{try_cast_text(text('attributes', 'duration_seconds'), 'DOUBLE')} AS duration_seconds",
    )


def get_apply_events(events_df: DataFrame) -> DataFrame:
    """Return the apply events that have a table name and target schema, with parsed attributes."""
    return with_attributes(events_df).where(
        f"operation = '{APPLY_OPERATION}' AND table_name IS NOT NULL AND target_schema IS NOT NULL"
    )


def filter_logged_since(events_df: DataFrame, since: datetime) -> DataFrame:
    """Return the events logged at or after ``since``."""
    return events_df.where(f"logged_at >= {literal(since)}")


def get_checkpoints(events_df: DataFrame, since: datetime) -> DataFrame:
    """Return the checkpoint to resume from for each table and schema.

    ``last_landing_key`` and ``logged_at`` come from the latest success at or after
    ``since``, and ``unlimited_key`` from the latest success overall. The latest is used
    even if an earlier run reached a higher key, which lets a replay rewind a checkpoint.
    """
    checkpoint_expr = "struct(logged_at, coalesce(last_landing_key, 0) AS key)"
    latest_df = aggregate_by(
        with_attributes(events_df).dropna(subset=TARGET),
        TARGET,
        recent=f"max({checkpoint_expr}) FILTER (WHERE {IS_SUCCESS} AND logged_at >= {literal(since)})",
        ever=f"max({checkpoint_expr}) FILTER (WHERE {IS_SUCCESS})",
    )
    return latest_df.selectExpr(
        *TARGET,
        "coalesce(recent.key, 0) AS last_landing_key",
        "recent.logged_at AS logged_at",
        "coalesce(ever.key, 0) AS unlimited_key",
    )


def get_recent_events(
    events_df: DataFrame, since: datetime, limit: int = 100
) -> DataFrame:
    """Return the latest raw events logged at or after ``since``."""
    tie_breakers = ("record_attributes", "record_type", "run_status")
    return _get_latest_rows(filter_logged_since(events_df, since), limit, tie_breakers)


def get_recent_counts(events_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the row counts of the latest events that have a table name.

    The full log is parsed only if its tail contains too few such events.
    """

    def extract_counts(df: DataFrame) -> DataFrame:
        counts_df = with_attributes(df).selectExpr(
            "table_name",
            "record_processed AS records",
            "insert_count AS inserts",
            "update_count AS updates",
            "delete_count AS deletes",
            "logged_at",
        )
        return counts_df.where("table_name IS NOT NULL")

    counts_df = extract_counts(_get_latest_with_ties(events_df, limit * _TAIL_MARGIN))
    if counts_df.count() < limit:
        counts_df = extract_counts(events_df)
    return _get_latest_rows(counts_df, limit, counts_df.columns)


def get_recent_statuses(
    events_df: DataFrame, since: datetime, limit: int = 100
) -> DataFrame:
    """Return the table, operation, status and row count of the latest events at or after ``since``."""
    statuses_df = with_attributes(
        _get_latest_with_ties(filter_logged_since(events_df, since), limit)
    ).selectExpr(
        "table_name",
        "operation",
        "run_status",
        "logged_at",
        "record_processed AS records",
    )
    return _get_latest_rows(statuses_df, limit, statuses_df.columns)


def get_latest_runs(events_df: DataFrame, since: datetime) -> DataFrame:
    """Return the latest event at or after ``since`` for each table, schema and operation.

    Filtering on the rank lets Spark keep one row per group before the shuffle.
    """
    ranked_df = with_attributes(filter_logged_since(events_df, since)).selectExpr(
        *TARGET,
        "operation",
        "run_status",
        "logged_at",
        "record_processed AS records",
        """row_number() OVER (PARTITION BY table_name, target_schema, operation
            ORDER BY logged_at DESC, run_status, record_processed DESC NULLS LAST) AS place""",
    )
    return ranked_df.where("table_name IS NOT NULL AND place = 1").drop("place")


def failures(events_df: DataFrame, since: datetime) -> DataFrame:
    """Return the failures at or after ``since`` with their error messages, newest first."""
    failed_df = filter_logged_since(events_df, since).where(IS_FAILURE)
    errors_df = with_attributes(failed_df).select(*EVENT_COLUMNS, *TARGET, "error_text")
    return errors_df.orderBy(F.desc("logged_at"), "record_attributes")


def _get_latest_with_ties(events_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` events plus ties, reading only ``logged_at`` to find the cutoff."""
    timestamps = (
        events_df.select("logged_at")
        .orderBy(F.desc("logged_at"))
        .limit(limit)
        .collect()
    )
    return (
        filter_logged_since(events_df, timestamps[-1].logged_at)
        if timestamps
        else events_df
    )


def _get_latest_rows(
    df: DataFrame, limit: int, tie_breakers: Sequence[str]
) -> DataFrame:
    return df.orderBy(F.desc("logged_at"), *map(F.asc_nulls_last, tie_breakers)).limit(
        limit
    )
