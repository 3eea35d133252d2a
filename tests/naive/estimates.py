"""Check bounds and invariants for plans with no single exact result. Each check takes a dataset and the result rows."""

import math
from collections import Counter
from datetime import datetime, timedelta

from tests.naive.world import EPOCH, group_by_field, group_by, is_available, text


def _is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_distinct_keys(dataset, rows):
    changes = [record for record in dataset.main if record.change]
    changes_by_period = group_by(
        changes, lambda c: (c.table, str(c.loaded.date()))
    ) | group_by(changes, lambda c: (c.table, "ALL"))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in changes_by_period.items()
    )
    for table, period, _, estimate in rows:
        assert _is_within_tolerance(
            estimate, len({change.key for change in changes_by_period[table, period]})
        )


def approx_lag_percentiles(dataset, rows):
    records_by_day = group_by(
        (r for r in dataset.records if r.time and not r.tombstone),
        lambda r: (r.table, r.loaded.date()),
    )
    assert sorted(row[:2] for row in rows) == sorted(records_by_day)
    for table, day, count, min_lag, *percentiles, max_lag in rows:
        lags = [
            (record.loaded - EPOCH) // timedelta(milliseconds=1) - record.ms
            for record in records_by_day[table, day]
        ]
        assert (count, min_lag, max_lag) == (len(lags), min(lags), max(lags))
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(lags)
        for percentile, probability in zip(percentiles, (0.5, 0.95, 0.99)):
            assert sum(lag < percentile for lag in lags) <= (probability + 0.01) * count
            assert (
                sum(lag <= percentile for lag in lags) >= (probability - 0.01) * count
            )


def approx_key_candidates(dataset, rows):
    inserts = [
        record
        for record in dataset.records
        if record.op == "c" and record.payload is not None
    ]
    records_by_field = group_by_field(inserts)
    insert_counts = Counter(record.table for record in inserts)
    assert sorted(row[:2] for row in rows) == sorted(records_by_field)
    for table, name, total, populated_count, estimate, uniqueness in rows:
        values = [
            text(r.fields[name])
            for r in records_by_field[table, name]
            if is_available(r.fields[name])
        ]
        assert (total, populated_count, uniqueness) == (
            insert_counts[table],
            len(values),
            estimate / total,
        )
        assert (
            _is_within_tolerance(estimate, len(set(values)))
            and estimate <= populated_count
        )


def sampled_schema_discovery(dataset, rows):
    payload_counts = Counter(
        record.table for record in dataset.records if record.payload is not None
    )
    exact = {
        key: len(records) / payload_counts[key[0]]
        for key, records in group_by_field(dataset.records).items()
    }
    sampled = {(table, name): frequency for table, name, frequency in rows}
    assert len(sampled) == len(rows)
    assert (
        {key for key, frequency in exact.items() if frequency >= 0.01}
        <= sampled.keys()
        <= exact.keys()
    )
    assert all(
        0 < frequency <= 1 and abs(frequency - exact[key]) <= 0.03
        for key, frequency in sampled.items()
    )


def stream_deduplicate(dataset, rows):
    raw_json_by_id = {
        record.id: record.texts for record in dataset.logs["invoice_line"]
    }
    assert Counter(row[1:] for row in rows) == Counter(set(raw_json_by_id.values()))
    assert all(raw_json_by_id[row[0]] == row[1:] for row in rows)


def change_volume_forecast(dataset, rows):
    timestamped_records = (
        record for record in dataset.records if record.time and not record.tombstone
    )
    hourly_counts = Counter(
        (r.table, r.time.replace(minute=0, second=0, microsecond=0))
        for r in timestamped_records
    )
    hours = [datetime(2025, 3, 1) + timedelta(hours=offset) for offset in range(336)]
    tables = {table for table, hour in hourly_counts if hour in hours[:288]}
    assert sorted(row[:2] for row in rows) == sorted(
        (table, hour) for table in tables for hour in hours[288:]
    )
    for table, hour, actual, baseline, forecast in rows:
        assert actual == hourly_counts[table, hour] and 0 <= forecast < math.inf
        assert math.isclose(
            baseline,
            sum(
                hourly_counts[table, training_hour]
                for training_hour in hours[hour.hour : 288 : 24]
            )
            / 12,
        )
    assert sum(abs(row[2] - row[4]) for row in rows) <= 1.1 * sum(
        abs(row[2] - row[3]) for row in rows
    )


def failure_message_clusters(dataset, rows):
    assert sum(row[1] for row in rows) == len(
        {event.raw for event in dataset.events if event.failure}
    )
    assert len({row[0] for row in rows}) == len(rows)


def change_pattern_anomalies(dataset, rows):
    assert len({row[:3] for row in rows}) == len(rows)
    assert all(dataset.logs[row[0]] and 5 <= row[-1] < math.inf for row in rows)
