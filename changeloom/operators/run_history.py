"""Load history reports: daily totals, failure incidents and checkpoint anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame

from changeloom.functions.times import to_micros, seconds_between
from changeloom.operators.grouping import aggregate_by
from changeloom.operators.run_events import (
    IS_FAILURE,
    IS_SUCCESS,
    TARGET,
    get_apply_events,
)
from changeloom.operators.sequence import (
    KeyedSequence,
    next_non_null,
    previous_non_null,
)


def summarize_daily_runs(events_df: DataFrame) -> DataFrame:
    """Aggregate run counts, volumes and durations per table, schema and day.

    Log rows are deduplicated. Volumes cover successful runs only, since a failed run commits no rows.
    """
    success_filter = f"FILTER (WHERE {IS_SUCCESS})"
    return aggregate_by(
        get_apply_events(events_df.distinct()),
        [*TARGET, "CAST(logged_at AS DATE) AS run_date"],
        runs="count(*)",
        successes=f"count_if({IS_SUCCESS})",
        failures=f"count_if({IS_FAILURE})",
        idle_runs=f"count_if({IS_SUCCESS} AND record_processed = 0)",
        inserts=f"coalesce(sum(insert_count) {success_filter}, 0)",
        updates=f"coalesce(sum(update_count) {success_filter}, 0)",
        deletes=f"coalesce(sum(delete_count) {success_filter}, 0)",
        mean_seconds=f"avg(duration_seconds) {success_filter}",
        max_seconds=f"max(duration_seconds) {success_filter}",
    )


def find_failure_incidents(events_df: DataFrame) -> DataFrame:
    """Group consecutive failures into incidents, each with its first error and time to recovery.

    Failures sort before a success with the same timestamp. The next success's
    timestamp identifies the incident; it is null while the incident is open.
    """
    outcomes_df = get_apply_events(
        events_df.where(f"{IS_SUCCESS} OR {IS_FAILURE}")
    ).selectExpr(
        *TARGET,
        "logged_at",
        f"{IS_FAILURE} AS failed",
        f"IF({IS_FAILURE}, struct(record_type, record_attributes, error_text), NULL) AS failure",
    )
    deduplicated_df = outcomes_df.distinct().selectExpr(
        "* EXCEPT (failure)",
        "failure.error_text",
        f"array({to_micros('logged_at')}, IF(failed, 0, 1), xxhash64(failure)) AS position",
    )
    scanned = KeyedSequence.of(deduplicated_df, TARGET).scan(
        recovered_at=next_non_null("IF(failed, NULL, logged_at)")
    )
    incidents_df = aggregate_by(
        scanned.rows.where("failed"),
        [*TARGET, "recovered_at"],
        opening="min(struct(logged_at, error_text IS NULL AS blank, error_text))",
        last_failed_at="max(logged_at)",
        failures="count(*)",
    )
    return incidents_df.selectExpr(
        *TARGET,
        "opening.logged_at AS started_at",
        "last_failed_at",
        "failures",
        "opening.error_text AS first_error",
        "recovered_at",
        f"{seconds_between('opening.logged_at', 'recovered_at')} AS recovery_seconds",
    )


def find_checkpoint_anomalies(
    events_df: DataFrame, checkpoint_ttl: timedelta
) -> DataFrame:
    """Find successful runs whose checkpoint regressed or whose previous checkpoint had expired."""
    checkpoints_df = aggregate_by(
        get_apply_events(events_df.where(IS_SUCCESS)),
        [*TARGET, "logged_at"],
        last_landing_key="max(coalesce(last_landing_key, 0))",
    ).selectExpr("*", f"array({to_micros('logged_at')}) AS position")
    scanned = KeyedSequence.of(checkpoints_df, TARGET).scan(
        earlier=previous_non_null("struct(logged_at, last_landing_key)")
    )
    compared_df = scanned.rows.selectExpr(
        *TARGET,
        "logged_at",
        "earlier.logged_at AS previous_at",
        "last_landing_key",
        "earlier.last_landing_key AS previous_key",
        "last_landing_key < earlier.last_landing_key AS went_back",
        f"logged_at - earlier.logged_at > INTERVAL '{checkpoint_ttl.total_seconds():f}' SECOND AS expired",
    )
    return compared_df.where("went_back OR expired")
