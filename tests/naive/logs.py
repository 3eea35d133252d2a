"""Record-by-record reference implementations of the landing log reports."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

from tests.naive.world import (
    COLUMNS,
    KEY_COLUMNS,
    PLACEHOLDER,
    group_by_field,
    group_changes_by_key,
    get_nested_object,
    group_by,
    infer_data_type,
    is_cast_failure,
    is_available,
    kind,
    newest,
    row_key,
    text,
    try_cast,
    get_non_key_columns,
    window,
)

SUBSCRIPTION = "subscription"


def _target_rows_by_key(dataset):
    return group_by(dataset.target(SUBSCRIPTION), lambda row: (row["subscription_id"],))


def _available_values(records, name):
    return [
        record.fields[name] for record in records if is_available(record.fields[name])
    ]


def incremental_scan(dataset):
    return [
        (table, r.id, *r.texts, r.loaded)
        for table in dataset.configured()
        for r in dataset.pending(table)
    ]


def decode_changes(dataset):
    log = dataset.logs[SUBSCRIPTION]
    return [
        (r.id, r.op, r.op_class, r.ms, r.lsn, r.created, *r.values())
        for r in log
        if not r.tombstone
    ]


def quarantine_rejects(dataset):
    for record in dataset.main:
        if not record.tombstone and not record.change:
            yield record.table, record.id, (
                "BAD_PAYLOAD" if record.payload is None else "NULL_KEY"
            ), *record.texts


def compact_changes(dataset):
    for changes in group_changes_by_key(dataset.logs[SUBSCRIPTION]).values():
        for latest in map(
            newest, group_by(changes, lambda change: change.op_class).values()
        ):
            rank = sum(change.order >= latest.order for change in changes)
            yield latest.id, latest.op, latest.op_class, rank, latest.created, *latest.values()


def detect_unavailable(dataset):
    pending = [
        record for table in list(dataset.logs) for record in dataset.pending(table)
    ]
    for (table, name), records in group_by_field(pending).items():
        if ids := [
            record.id for record in records if record.fields[name] == PLACEHOLDER
        ]:
            yield table, name, len(ids), min(ids)


def backfill_unavailable(dataset):
    batch = dataset.pending(SUBSCRIPTION)
    target_rows = _target_rows_by_key(dataset)
    unavailable_columns = [
        name
        for name in get_non_key_columns(SUBSCRIPTION)
        if any(r.fields.get(name) == PLACEHOLDER for r in batch)
    ]
    for key, changes in group_changes_by_key(batch).items():
        latest_upsert = newest(change for change in changes if change.upsert)
        for name in unavailable_columns if latest_upsert else ():
            if source_record := newest(
                change for change in changes if change.sent(name)
            ):
                yield *key, name, (
                    "OWN" if source_record is latest_upsert else "BATCH"
                ), source_record.id, text(source_record.fields[name])
            else:
                yield *key, name, "TARGET" if target_rows[key] else "NONE", None, None


def compact_landing_log(dataset):
    retention_reasons = dict.fromkeys(dataset.pending(SUBSCRIPTION), "PENDING")
    for changes in group_changes_by_key(dataset.consumed(SUBSCRIPTION)).values():
        for _, name in group_by_field(changes):
            retention_reasons[
                newest(change for change in changes if change.sent(name))
            ] = "VALUE"
        for op_class_changes in group_by(
            changes, lambda change: change.op_class
        ).values():
            retention_reasons[newest(op_class_changes)] = "LATEST"
    return [
        (record.id, *record.texts, record.loaded, reason)
        for record, reason in retention_reasons.items()
        if record
    ]


def backfill_new_columns(dataset):
    target_rows = _target_rows_by_key(dataset)
    for key, upserts in group_changes_by_key(
        r for r in dataset.consumed(SUBSCRIPTION) if r.upsert
    ).items():
        for name in newest(upserts).fields if target_rows[key] else ():
            if name.upper() not in map(str.upper, COLUMNS[SUBSCRIPTION]):
                source_record = newest(
                    upsert for upsert in upserts if upsert.sent(name)
                )
                yield *key, name, source_record and text(
                    source_record.fields[name]
                ), source_record and source_record.id


def discover_keys(dataset):
    def format_key_columns(record):
        return ", ".join(sorted(name.strip(" ") for name in record.message_key))

    for table, log in group_by(dataset.records, lambda record: record.table).items():
        keyed = [record for record in log if record.message_key]
        latest = max(keyed, key=lambda record: (record.loaded, record.id), default=None)
        yield table, len(keyed), latest and format_key_columns(
            latest
        ), latest and latest.id, sum(
            format_key_columns(r) == format_key_columns(latest) for r in keyed
        )


def discover_columns(dataset):
    for log in dataset.logs.values():
        for mode in ("DEFAULT", "FULL", "TEST"):
            for (table, name), records in group_by_field(window(log, mode)).items():
                yield table, mode, name, infer_data_type(
                    _available_values(records, name)
                ), len(records)


def schema_diff(dataset):
    records_by_field = group_by_field(window(dataset.records, "DEFAULT"))
    case_variant_counts = Counter(
        (table, name.upper()) for table, name in records_by_field
    )
    mapped_columns = {
        (table, name.upper()): (name, data_type)
        for table, (_, columns) in dataset.control().items()
        for name, data_type in columns.items()
    }
    for (table, name), records in records_by_field.items():
        if match := mapped_columns.get((table, name.upper())):
            yield table, name, match[1], match[1], (
                "MAPPED" if match[0] == name else "OTHER_CASE"
            )
        else:
            status = (
                "COLLISION" if case_variant_counts[table, name.upper()] > 1 else "NEW"
            )
            yield table, name, infer_data_type(
                _available_values(records, name)
            ), None, status
    for (table, upper_name), (name, data_type) in mapped_columns.items():
        if not case_variant_counts[table, upper_name]:
            yield table, name, None, data_type, "UNSEEN"


def resolve_type_conflicts(dataset):
    for (table, name), records in group_by_field(dataset.records).items():
        json_types = sorted(
            (r.id, kind(r.fields[name]))
            for r in records
            if is_available(r.fields[name])
        )
        counts = Counter(json_type for _, json_type in json_types)
        if len(counts) > 1:
            resolved_type = (
                "DOUBLE" if set(counts) == {"whole", "fraction"} else "STRING"
            )
            first_conflict_id = next(
                record_id
                for record_id, json_type in json_types
                if json_type != json_types[0][1]
            )
            ordered_counts = (
                counts[json_type]
                for json_type in ("whole", "fraction", "string", "boolean", "nested")
            )
            yield table, name, *ordered_counts, resolved_type, first_conflict_id


def cast_failures(dataset):
    for table, (_, columns) in dataset.control().items():
        for record in dataset.logs[table]:
            for name, data_type in columns.items():
                if is_cast_failure(record.fields.get(name), data_type):
                    yield table, record.id, name, data_type, text(record.fields[name])


def column_profile(dataset):
    payload_counts = Counter(
        record.table for record in dataset.records if record.payload is not None
    )
    for (table, name), records in group_by_field(dataset.records).items():
        values, available_values = [
            record.fields[name] for record in records
        ], _available_values(records, name)
        distinct_strings = set(map(text, available_values))
        numbers = [
            float(value)
            for value in available_values
            if kind(value) in ("whole", "fraction")
        ]
        counts = (
            len(values),
            payload_counts[table] - len(values),
            values.count(None),
            values.count(PLACEHOLDER),
        )
        bounds = (
            max(map(len, distinct_strings), default=None),
            min(numbers, default=None),
            max(numbers, default=None),
        )
        yield table, name, *counts, len(distinct_strings), *bounds


def schema_versions(dataset):
    for table, log in dataset.logs.items():
        upserts = sorted(
            (r for r in log if r.upsert and r.payload is not None),
            key=lambda record: record.id,
        )
        for version, (field_names, records) in enumerate(
            group_by(upserts, lambda r: ",".join(sorted(r.fields))).items(), 1
        ):
            load_times = [record.loaded for record in records]
            yield table, field_names, version, len(records), min(load_times), max(
                load_times
            )


def detect_column_renames(dataset):
    rename_candidates = defaultdict(list)
    for table in KEY_COLUMNS:
        for timeline in dataset.timelines(table).values():
            for earlier, later in pairwise(
                change for change in timeline if change.upsert
            ):
                for old_name in earlier.fields.keys() - later.fields.keys():
                    for new_name in later.fields.keys() - earlier.fields.keys():
                        values_match = is_available(earlier.fields[old_name]) and text(
                            earlier.fields[old_name]
                        ) == text(later.fields[new_name])
                        rename_candidates[table, old_name, new_name].append(
                            (values_match, later.time)
                        )
    for candidate, occurrences in rename_candidates.items():
        match_count = sum(values_match for values_match, _ in occurrences)
        if match_count * 2 >= len(occurrences):
            yield *candidate, len(occurrences), match_count, min(
                event_time for _, event_time in occurrences
            )


def _versions(line):
    """Yield each upsert in a timeline, its values with placeholders forward-filled, and the next change."""
    last_known_values = {}
    for change, next_change in zip(line, [*line[1:], None]):
        if change.upsert:
            columns = get_non_key_columns(change.table)
            last_known_values |= {
                name: change.value(name) for name in columns if change.sent(name)
            }
            yield change, [
                last_known_values.get(name) if name in change.fields else None
                for name in columns
            ], next_change


def change_history(dataset):
    for key, timeline in dataset.timelines(SUBSCRIPTION).items():
        for version, (change, values, next_change) in enumerate(_versions(timeline), 1):
            version_end = (
                (next_change.time, next_change.delete) if next_change else (None, False)
            )
            yield *key, *values, version, change.id, change.time, *version_end


def state_as_of(dataset):
    for key, timeline in dataset.timelines("invoice_line").items():
        for change, values, next_change in _versions(
            [c for c in timeline if c.time <= datetime(2025, 3, 10)]
        ):
            if next_change is None:
                yield *key, *values, change.time, change.id


def net_changes_between(dataset):
    def get_state_at(line, as_of):
        latest = newest(change for change in line if change.time <= as_of)
        return (
            [latest.value(name) for name in ("plan_code", "status", "seats")]
            if latest and latest.upsert
            else None
        )

    for key, timeline in dataset.timelines(SUBSCRIPTION).items():
        old, new = get_state_at(timeline, datetime(2025, 3, 5)), get_state_at(
            timeline, datetime(2025, 3, 12)
        )
        if old != new:
            change_type = "UPDATED" if old and new else "APPEARED" if new else "REMOVED"
            yield *key, change_type, *(
                value
                for pair in zip(old or [None] * 3, new or [None] * 3)
                for value in pair
            )


def column_change_feed(dataset):
    for key, timeline in dataset.timelines(SUBSCRIPTION).items():
        for (_, name), upserts in group_by_field(
            change for change in timeline if change.upsert
        ).items():
            for earlier, later in pairwise(
                change for change in upserts if change.sent(name)
            ):
                string_values = text(earlier.fields[name]), text(later.fields[name])
                if name != "subscription_id" and string_values[0] != string_values[1]:
                    yield later.id, *key, name, *string_values, later.time


def point_in_time_join(dataset):
    parent_timelines = dataset.timelines(SUBSCRIPTION)
    for key, timeline in dataset.timelines("invoice_line").items():
        for change in (change for change in timeline if change.upsert):
            parent_id = change.value("subscription_id")
            parent = newest(
                p
                for p in parent_timelines.get((parent_id,), [])
                if p.time <= change.time
            )
            parent_state = (
                "UNKNOWN" if parent is None else "LIVE" if parent.upsert else "DELETED"
            )
            values = (
                parent.value(name) if parent_state == "LIVE" else None
                for name in ("plan_code", "status")
            )
            yield change.id, *key, parent_id, change.time, parent_state, parent and parent.id, *values


def daily_live_rows(dataset):
    for table in KEY_COLUMNS:
        timelines = list(dataset.timelines(table).values())
        for day in (date(2025, 3, day_of_month) for day_of_month in range(1, 15)):
            counts = Counter()
            for timeline in timelines:
                history = [change for change in timeline if change.time.date() <= day]
                seen_upsert = False
                counts["live"] += bool(history) and history[-1].upsert
                for previous, change in zip([None, *history], history):
                    if change.time.date() == day:
                        counts["arrival"] += change.upsert and not seen_upsert
                        counts["revival"] += (
                            change.upsert and seen_upsert and previous.delete
                        )
                        counts["removal"] += (
                            change.delete and seen_upsert and previous.upsert
                        )
                    seen_upsert |= change.upsert
            yield table, day, *(
                counts[metric] for metric in ("arrival", "revival", "removal", "live")
            )


def key_change_lineage(dataset):
    successors = {}
    for (key,), changes in group_changes_by_key(dataset.logs["member"]).items():
        latest = newest(changes)
        successor = try_cast(
            get_nested_object(latest.headers, "__debezium.newkey").get("member_id"),
            "BIGINT",
        )
        if latest.delete and successor is not None:
            successors[key] = successor
    for key, successor in successors.items():
        visited, final_key = set(), key
        while final_key in successors and final_key not in visited:
            visited.add(final_key)
            final_key = successors[final_key]
        yield key, successor, *(
            (None, None, True)
            if final_key in successors
            else (final_key, len(visited), False)
        )


def reconcile_target(dataset):
    target_rows = _target_rows_by_key(dataset)
    for key, changes in group_changes_by_key(
        r for r in dataset.consumed(SUBSCRIPTION) if r.op is not None
    ).items():
        latest, rows = newest(changes), target_rows[key]
        live_flags = [row["is_deleted"] is False for row in rows]
        stale_columns = [
            n
            for n in get_non_key_columns(SUBSCRIPTION)
            if latest.sent(n) and any(r[n] != latest.value(n) for r in rows)
        ]
        if latest.delete:
            if any(live_flags):
                yield *key, latest.id, "STILL_LIVE", None
        elif not rows or not all(live_flags):
            yield *key, latest.id, "NOT_LIVE" if rows else "MISSING", None
        elif stale_columns:
            yield *key, latest.id, "STALE_VALUES", ",".join(sorted(stale_columns))


def target_integrity_audit(dataset):
    for table, key_columns in KEY_COLUMNS.items():
        rows = dataset.target(table)
        key_counts = Counter(tuple(row[name] for name in key_columns) for row in rows)
        delete_flags = [
            {
                row["is_deleted"] is True,
                row["record_change_flag"] == "d",
                row["dw_deleted_date"] is not None,
            }
            for row in rows
        ]
        audit_values = [
            (row["dw_created_date"], row["is_deleted"], row["record_change_flag"])
            for row in rows
        ]
        checks = {
            "NULL_KEY": sum(count for key, count in key_counts.items() if None in key),
            "REPEATED_KEY": sum(
                count
                for key, count in key_counts.items()
                if None not in key and count > 1
            ),
            "MISSING_AUDIT": sum(None in values for values in audit_values),
            "DELETE_MISMATCH": sum(len(flags) > 1 for flags in delete_flags),
            "STORED_PLACEHOLDER": sum(
                any(row[name] == PLACEHOLDER for name in COLUMNS[table]) for row in rows
            ),
        }
        yield from ((table, *check, len(rows)) for check in checks.items())


def key_conflicts(dataset):
    for record in dataset.main:
        for name in KEY_COLUMNS[record.table]:
            key_values = try_cast(record.message_key.get(name), "BIGINT"), record.value(
                name
            )
            if None not in key_values and key_values[0] != key_values[1]:
                yield record.table, record.id, name, *key_values, record.op


def duplicate_deliveries(dataset):
    records_with_metadata = (
        record for record in dataset.records if record.metadata is not None
    )
    for (table, _), deliveries in group_by(
        records_with_metadata, lambda record: (record.table, record.texts)
    ).items():
        ids = [delivery.id for delivery in deliveries]
        load_times = [delivery.loaded for delivery in deliveries]
        if len(deliveries) > 1:
            yield table, min(ids), max(ids), len(ids), (
                max(load_times) - min(load_times)
            ) // timedelta(seconds=1)


def out_of_order_changes(dataset):
    for table in KEY_COLUMNS:
        checkpoint = dataset.checkpoint(table)
        for key, changes in group_changes_by_key(
            record for record in dataset.logs[table] if record.time
        ).items():
            for change in changes:
                if superseding := [
                    other
                    for other in changes
                    if other.id < change.id and other.ms > change.ms
                ]:
                    crosses_checkpoint = (
                        min(other.id for other in superseding) <= checkpoint < change.id
                    )
                    yield table, change.id, row_key(key), max(
                        other.ms for other in superseding
                    ) - change.ms, crosses_checkpoint


def lost_deletes(dataset):
    for table, key_columns in KEY_COLUMNS.items():
        live_keys = [
            tuple(map(row.get, key_columns))
            for row in dataset.target(table)
            if row["is_deleted"] is False
        ]
        for key, records in group_by(
            dataset.logs[table], lambda record: record.key
        ).items():
            latest = newest(r for r in records if r.change)
            tombstones = [r for r in records if r.tombstone]
            if None in key or not tombstones or (latest and latest.delete):
                continue
            tombstone = max(
                tombstones, key=lambda r: (r.created is not None, r.created or 0, r.id)
            )
            if not latest or (
                tombstone.created >= latest.created
                if tombstone.created and latest.created
                else tombstone.id > latest.id
            ):
                yield table, row_key(
                    key
                ), tombstone.id, tombstone.created, latest and latest.id, latest and latest.op, live_keys.count(
                    key
                )


def offset_gaps(dataset):
    offsets_by_partition = defaultdict(set)
    for record in dataset.records:
        metadata = record.metadata or {}
        position = (
            text(metadata.get("topic")),
            try_cast(metadata.get("partition"), "BIGINT"),
            try_cast(metadata.get("offset"), "BIGINT"),
        )
        if None not in position:
            offsets_by_partition[record.table, *position[:2]].add(position[2])
    for partition, offsets in offsets_by_partition.items():
        for low, high in pairwise(sorted(offsets)):
            if high - low > 1:
                yield *partition, low + 1, high - 1, high - low - 1


def hot_keys(dataset):
    for table in KEY_COLUMNS:
        changes_by_key = group_changes_by_key(dataset.logs[table])
        total = sum(map(len, changes_by_key.values()))
        for rank, key in enumerate(
            sorted(
                changes_by_key,
                key=lambda key: (-len(changes_by_key[key]), row_key(key)),
            )[:20],
            1,
        ):
            yield table, rank, row_key(key), len(changes_by_key[key]), sum(
                c.delete for c in changes_by_key[key]
            ), len(changes_by_key[key]) / total


def stream_current_state(dataset):
    for key, changes in group_changes_by_key(
        r for r in dataset.logs[SUBSCRIPTION] if r.op is not None
    ).items():
        source_records = {
            name: newest(c for c in changes if c.upsert and c.sent(name))
            for name in get_non_key_columns(SUBSCRIPTION)
        }
        latest = newest(changes)
        yield *key, *(
            record and record.value(name) for name, record in source_records.items()
        ), latest.delete, latest.op, latest.id


def stream_schema_drift(dataset):
    mapped_columns = {
        (table, name.upper())
        for table, (_, columns) in dataset.control().items()
        for name in columns
    }
    for (table, name), records in group_by_field(dataset.records).items():
        if (table, name.upper()) not in mapped_columns:
            first_seen = min(record.id for record in records), min(
                record.loaded for record in records
            )
            yield table, name, infer_data_type(_available_values(records, name)), len(
                records
            ), *first_seen


def stream_change_rates(dataset):
    def get_window_key(change):
        return change.table, change.time.replace(
            minute=change.time.minute // 10 * 10, second=0, microsecond=0
        )

    for key, changes in group_by(
        (r for r in dataset.main if r.change and r.time), get_window_key
    ).items():
        op_counts = [sum(change.op == op for change in changes) for op in "crud"]
        late_count = sum(
            change.loaded - change.time > timedelta(minutes=10) for change in changes
        )
        yield *key, *op_counts, len(changes) - sum(op_counts), late_count


def stream_route_tables(dataset):
    configured_tables = dataset.configured()
    for (table, day), records in group_by(
        dataset.shared, lambda r: (r.table, r.loaded.date())
    ).items():
        ids = [record.id for record in records]
        destination = "LANDING" if table in configured_tables else "UNCONFIGURED"
        yield table, day, destination, len(ids), sum(
            record.tombstone for record in records
        ), min(ids), max(ids)
