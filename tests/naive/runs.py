"""Reference implementations of the run log reports, joining records to runs with nested loops."""

import math
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean, linear_regression

from tests.naive.world import (
    KEY_COLUMNS,
    NOW,
    group_changes_by_key,
    group_by,
    nulls_last,
    row_key,
)

SECOND = timedelta(seconds=1)
SIX_HOURS = timedelta(hours=6)


def _since(dataset, **lookback):
    return [
        event for event in dataset.events if event.at >= NOW - timedelta(**lookback)
    ]


def _get_latest_rows(rows, time_index, limit):
    return sorted(rows, key=lambda row: (NOW - row[time_index], nulls_last(*row)))[
        :limit
    ]


def _runs(dataset, table):
    loads = dataset.distinct_loads
    return [
        event
        for event in loads
        if event.success and event.pair == (table, "IMPORT") and event.key is not None
    ]


def monitor_recent_runs(dataset):
    events = sorted(
        _since(dataset, hours=1),
        key=lambda e: (NOW - e.at, nulls_last(e.raw[3], *e.raw[1:3])),
    )
    return [event.raw for event in events[:100]]


def monitor_table_stats(dataset):
    table_events = (event for event in dataset.events if event.table is not None)
    return _get_latest_rows(
        (
            (e.table, e.records, e.inserts, e.updates, e.deletes, e.at)
            for e in table_events
        ),
        5,
        50,
    )


def monitor_run_status(dataset):
    return _get_latest_rows(
        (
            (e.table, e.operation, e.status, e.at, e.records)
            for e in _since(dataset, days=7)
        ),
        3,
        100,
    )


def monitor_latest_run_per_table(dataset):
    table_events = (
        event for event in _since(dataset, days=7) if event.table is not None
    )
    for key, events in group_by(
        table_events, lambda event: (*event.pair, event.operation)
    ).items():
        latest = min(
            events,
            key=lambda e: (NOW - e.at, e.status, e.records is None, -(e.records or 0)),
        )
        yield *key, latest.status, latest.at, latest.records


def monitor_failures(dataset):
    return [
        (*event.raw, *event.pair, event.error)
        for event in _since(dataset, days=1)
        if event.failure
    ]


def monitor_last_day(dataset):
    return [event.raw for event in _since(dataset, days=1)]


def last_checkpoint(dataset):
    for table_id, events in group_by(
        (e for e in dataset.events if None not in e.pair), lambda e: e.pair
    ).items():
        logged_at, checkpoint = max(
            ((event.at, event.key or 0) for event in events if event.success),
            default=(None, 0),
        )
        yield *table_id, *(
            (checkpoint, logged_at)
            if logged_at and logged_at >= NOW - SIX_HOURS
            else (0, None)
        ), checkpoint


def pending_count(dataset):
    for table in dataset.configured():
        checkpoint, pending = dataset.checkpoint(table), dataset.pending(table)
        yield (
            table,
            checkpoint,
            len(pending),
            sum(record.tombstone for record in pending),
            max((record.id for record in pending), default=checkpoint),
            min((record.loaded for record in pending), default=None),
            min((record.created for record in pending if record.created), default=None),
        )


def daily_run_summary(dataset):
    for key, events in group_by(
        dataset.distinct_loads, lambda event: (*event.pair, event.at.date())
    ).items():
        successes = [event for event in events if event.success]
        run_counts = (
            len(events),
            len(successes),
            sum(e.failure for e in events),
            sum(e.records == 0 for e in successes),
        )
        row_counts = (
            sum(getattr(event, name) or 0 for event in successes)
            for name in ("inserts", "updates", "deletes")
        )
        durations = [event.seconds for event in successes if event.seconds is not None]
        yield *key, *run_counts, *row_counts, (
            fmean(durations) if durations else None
        ), max(durations, default=None)


def failure_incidents(dataset):
    for table_id, events in group_by(
        (e for e in dataset.distinct_loads if e.success or e.failure), lambda e: e.pair
    ).items():
        sorted_events = sorted(events, key=lambda event: (event.at, event.success))
        streaks = [
            list(streak)
            for _, streak in groupby(sorted_events, lambda event: event.success)
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], None]):
            if streak[0].failure:
                started_at = streak[0].at
                error = min(
                    (
                        e.error
                        for e in streak
                        if e.at == started_at and e.error is not None
                    ),
                    default=None,
                )
                recovery = (
                    (next_streak[0].at, (next_streak[0].at - started_at) // SECOND)
                    if next_streak
                    else (None, None)
                )
                yield *table_id, started_at, streak[-1].at, len(
                    streak
                ), error, *recovery


def checkpoint_anomalies(dataset):
    for table_id, events in group_by(
        (e for e in dataset.distinct_loads if e.success), lambda e: e.pair
    ).items():
        checkpoints = dict(sorted((event.at, event.key or 0) for event in events))
        for (prev_logged_at, prev_checkpoint), (logged_at, checkpoint) in pairwise(
            checkpoints.items()
        ):
            anomaly_flags = (
                checkpoint < prev_checkpoint,
                logged_at - prev_logged_at > SIX_HOURS,
            )
            if any(anomaly_flags):
                yield *table_id, logged_at, prev_logged_at, checkpoint, prev_checkpoint, *anomaly_flags


def missed_by_checkpoint(dataset):
    for table in KEY_COLUMNS:
        runs = _runs(dataset, table)
        for record in dataset.logs[table]:
            if checkpoint_times := [
                run.at
                for run in runs
                if run.at < record.loaded and run.key >= record.id
            ]:
                yield table, record.id, row_key(record.key), record.loaded, min(
                    checkpoint_times
                )


def run_landing_audit(dataset):
    for table in KEY_COLUMNS:
        prev_checkpoint = 0
        for logged_at, runs in sorted(
            group_by(_runs(dataset, table), lambda run: run.at).items()
        ):
            run = max(
                runs,
                key=lambda run: (run.key, run.records is not None, run.records or 0),
            )
            if run.key > prev_checkpoint:
                records = [
                    record
                    for record in dataset.logs[table]
                    if prev_checkpoint < record.id <= run.key
                ]
                changes_by_key = group_changes_by_key(records)
                yield table, logged_at, prev_checkpoint, run.key, len(records), sum(
                    map(len, changes_by_key.values())
                ), len(changes_by_key), run.records
            prev_checkpoint = run.key


def apply_latency(dataset):
    for table in KEY_COLUMNS:
        runs = _runs(dataset, table)
        for day, records in group_by(
            dataset.logs[table], lambda record: record.loaded.date()
        ).items():
            delays_per_record = (
                [
                    run.at - r.loaded
                    for run in runs
                    if run.at >= r.loaded and run.key >= r.id
                ]
                for r in records
            )
            latencies = sorted(
                min(delays) // SECOND for delays in delays_per_record if delays
            )
            percentiles = (
                (
                    latencies[math.ceil(len(latencies) * percent / 100) - 1]
                    if latencies
                    else None
                )
                for percent in (50, 95, 100)
            )
            yield table, day, len(latencies), len(records) - len(
                latencies
            ), *percentiles


def stream_run_health(dataset):
    for table_id, events in group_by(
        dataset.distinct_loads, lambda event: event.pair
    ).items():
        last_success_at = max(
            (event.at for event in events if event.success), default=None
        )
        failure_times = [event.at for event in events if event.failure]
        unresolved_failures = sum(
            last_success_at is None or failed_at > last_success_at
            for failed_at in failure_times
        )
        health = (
            "EXPIRED"
            if last_success_at is None or last_success_at < NOW - SIX_HOURS
            else "FAILING" if unresolved_failures else "OK"
        )
        yield *table_id, last_success_at, max(
            failure_times, default=None
        ), unresolved_failures, health


def run_duration_model(dataset):
    timed_runs = (
        e
        for e in dataset.distinct_loads
        if e.success and (e.records or 0) > 0 and e.seconds is not None
    )
    for events in group_by(timed_runs, lambda event: event.table).values():
        train_test_split = group_by(
            events, lambda event: event.at < NOW - timedelta(days=1)
        )
        record_counts = [e.records for e in train_test_split[True]]
        durations = [e.seconds for e in train_test_split[True]]
        model = (
            linear_regression(record_counts, durations)
            if len(set(record_counts)) > 1
            else None
        )
        for event in train_test_split[False]:
            predicted = model and model.intercept + model.slope * event.records
            yield *event.pair, event.at, event.records, event.seconds, predicted, model and event.seconds > 3 * predicted
