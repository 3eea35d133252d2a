"""Reference loads and schema syncs, using separate update, insert and delete steps on lists of dictionaries."""

from datetime import datetime, timedelta
from itertools import zip_longest

from tests.naive import runs
from tests.naive.world import (
    AUDIT_COLUMNS,
    COLUMNS,
    KEY_COLUMNS,
    NOW,
    PLACEHOLDER,
    group_by_field,
    group_changes_by_key,
    group_by,
    infer_data_type,
    is_cast_failure,
    newest,
    nulls_last,
    row_key,
    text,
    try_cast,
    window,
)

RUN_TIMES = [NOW - timedelta(minutes=10 * step) for step in range(5, -1, -1)]
NOTHING = (0, 0, 0, 0)


def merge(rows, records, keys, columns, at=NOW):
    """Merge ``records`` into ``rows`` in place and return the insert, update, delete and total counts."""
    column_lookup = {name.upper(): name for name in columns}
    key_names = [column_lookup.get(key.upper(), key) for key in keys]
    key_types = {key: columns.get(name, "STRING") for key, name in zip(keys, key_names)}
    placeholder_columns = {
        name
        for record in records
        for name, value in record.fields.items()
        if value == PLACEHOLDER
    }
    target_by_key = group_by(
        rows, lambda row: tuple(row.get(name) for name in key_names)
    )
    inserts = updates = deletes = 0
    parsed_records = (record for record in records if record.payload is not None)
    for key, changes in group_by(
        parsed_records, lambda record: record.key_by(key_types)
    ).items():
        if None in key:
            continue
        latest_change = newest(changes)
        latest_upsert = newest(change for change in changes if change.upsert)
        if latest_upsert:
            after_image = {}
            for name, data_type in columns.items():
                source = (
                    newest(c for c in changes if c.sent(name))
                    if name in placeholder_columns
                    else latest_upsert
                )
                if source:
                    after_image[name] = try_cast(source.fields.get(name), data_type)
            after_image |= dict(
                zip(key_names, key), record_change_flag=latest_upsert.op
            )
            after_image |= {
                "dw_updated_date": at,
                "dw_deleted_date": None,
                "is_deleted": False,
            }
            if latest_change.upsert:
                for row in target_by_key[key]:
                    row.update(after_image)
                    updates += 1
            if not target_by_key[key]:
                row = after_image | {
                    "dw_created_date": at,
                    "dw_updated_date": at if latest_upsert.op == "u" else None,
                }
                target_by_key[key].append(row)
                rows.append(row)
                inserts += 1
        for row in target_by_key[key]:
            if (
                latest_change.delete
                and row["is_deleted"] is False
                and _guard_allows_delete(row, column_lookup, latest_change)
            ):
                row.update(
                    is_deleted=True,
                    record_change_flag="d",
                    dw_deleted_date=latest_change.created,
                )
                deletes += 1
    return inserts, updates, deletes, inserts + updates + deletes


def _guard_allows_delete(row, column_lookup, delete_record):
    if "CHGTS" not in column_lookup:
        return True
    changed_at = row.get(column_lookup["CHGTS"])
    if not isinstance(changed_at, datetime):
        changed_at = try_cast(str(changed_at), "TIMESTAMP_NTZ")
    return bool(
        changed_at and delete_record.created and changed_at < delete_record.created
    )


def sync(control, table, log, sample):
    """Sync the table's schema into ``control`` in place and return the status and the new columns."""
    keyed_records = [record for record in log if record.message_key]
    if not keyed_records:
        return "NO_RECORDS", {}
    latest_record = max(keyed_records, key=lambda record: (record.loaded, record.id))
    keys, columns = control.setdefault(
        table, (sorted(name.strip(" ") for name in latest_record.message_key), {})
    )
    field_types = {
        name: infer_data_type(r.fields[name] for r in records)
        for (_, name), records in group_by_field(sample).items()
    }
    if not field_types:
        return "NO_COLUMNS", {}
    field_types |= {
        key: "STRING" for key in keys if key.upper() not in map(str.upper, field_types)
    }
    new_columns = {
        name: field_types[name]
        for name in sorted(field_types)
        if name.upper() not in map(str.upper, columns)
    }
    if len(set(map(str.upper, new_columns))) < len(new_columns):
        return "FAILED", {}
    columns.update(new_columns)
    return "CHANGED" if new_columns else "UNCHANGED", new_columns


def _merge_main_table(rows, table, records, at=NOW):
    return merge(rows, records, KEY_COLUMNS[table], COLUMNS[table], at)


def _target_after_merge(dataset, table, records=None):
    rows = dataset.target(table)
    _merge_main_table(
        rows, table, dataset.pending(table) if records is None else records
    )
    return rows


def _to_tuples(table, rows):
    return [
        tuple(row.get(name) for name in [*COLUMNS[table], *AUDIT_COLUMNS])
        for row in rows
    ]


def _filter_live_rows(rows):
    return [row for row in rows if row["is_deleted"] is False]


def _format_cell(row, name, data_type):
    value = row.get(name)
    return (
        (name, data_type, None, value)
        if data_type == "DOUBLE"
        else (name, data_type, text(value), None)
    )


def _split_into_batches(records, cutoffs):
    batches_by_index = group_by(
        records, lambda record: sum(record.loaded >= cutoff for cutoff in cutoffs)
    )
    return [batches_by_index[index] for index in range(len(cutoffs) + 1)]


def _load_by_control(control, table, rows, log, batch):
    if table not in control:
        sync(control, table, log, window(log, "TEST"))
    if table not in control:
        return "SKIPPED", *NOTHING
    if not all(control[table]):
        return "FAILED", *NOTHING
    return "SUCCESS", *merge(rows, batch, *control[table])


def _load_tables(dataset, checkpoints):
    control = dataset.control()
    for table, checkpoint in checkpoints.items():
        batch = [record for record in dataset.logs[table] if record.id > checkpoint]
        outcome = ("IDLE", *NOTHING)
        if batch:
            outcome = _load_by_control(
                control, table, dataset.target(table), dataset.logs[table], batch
            )
        yield table, *outcome, (
            max(r.id for r in batch) if outcome[0] == "SUCCESS" else checkpoint
        )


def process_table(dataset):
    return _to_tuples("subscription", _target_after_merge(dataset, "subscription"))


def process_table_composite_key(dataset):
    return _to_tuples("invoice_line", _target_after_merge(dataset, "invoice_line"))


def process_all_tables(dataset):
    return _load_tables(
        dataset, {table: dataset.checkpoint(table) for table in dataset.configured()}
    )


def replay_selected_groups(dataset):
    return _load_tables(
        dataset, dict.fromkeys(dataset.configured("billing", "people", "nonesuch"), 0)
    )


def initial_load(dataset):
    rows = []
    _merge_main_table(rows, "subscription", dataset.logs["subscription"])
    return _to_tuples("subscription", rows)


def sync_on_first_load(dataset):
    control = {}
    rows = []
    log = dataset.logs["device"]
    if sync(control, "device", log, window(log, "TEST"))[0] == "CHANGED":
        keys, columns = control["device"]
        merge(rows, log, keys, columns)
        for row in rows:
            for column_def in columns.items():
                key = row_key([row[name] for name in keys])
                yield key, *_format_cell(row, *column_def), row["is_deleted"], row[
                    "record_change_flag"
                ]


def replay_from_key(dataset):
    log = dataset.logs["subscription"]
    checkpoint = max(
        (record.id for record in log if record.loaded < datetime(2025, 3, 8)), default=0
    )
    return _to_tuples(
        "subscription",
        _target_after_merge(
            dataset, "subscription", [r for r in log if r.id > checkpoint]
        ),
    )


def apply_restart_after_failure(dataset):
    rows = dataset.target("subscription")
    pending = dataset.pending("subscription")
    checkpoint = dataset.checkpoint("subscription")
    yield 1, "FAILED", *NOTHING, checkpoint, len(rows), len(_filter_live_rows(rows))
    counts = _merge_main_table(rows, "subscription", pending)
    state = (
        max((record.id for record in pending), default=checkpoint),
        len(rows),
        len(_filter_live_rows(rows)),
    )
    yield 2, "SUCCESS" if pending else "IDLE", *counts, *state
    yield 3, "IDLE", *NOTHING, *state


def scheduled_apply_runs(dataset):
    rows, checkpoint = dataset.target("invoice_line"), dataset.checkpoint(
        "invoice_line"
    )
    for run_time in RUN_TIMES:
        batch = [
            r
            for r in dataset.logs["invoice_line"]
            if r.loaded < run_time and r.id > checkpoint
        ]
        counts = _merge_main_table(rows, "invoice_line", batch, run_time)
        checkpoint = max((record.id for record in batch), default=checkpoint)
        live_rows = _filter_live_rows(rows)
        yield run_time, len(batch), *counts, checkpoint, len(rows), len(live_rows), sum(
            r.get("amount") or 0 for r in live_rows
        )


def repair_missed_records(dataset):
    checkpoint = dataset.checkpoint("subscription", since=datetime.min)
    consumed = [
        record for record in dataset.logs["subscription"] if record.id <= checkpoint
    ]
    missed_ids = {
        row[1] for row in runs.missed_by_checkpoint(dataset) if row[0] == "subscription"
    }
    missed_by_key = group_changes_by_key(
        record for record in consumed if record.id in missed_ids
    )
    batch = [
        record for record in consumed if record.change and record.key in missed_by_key
    ]
    return _to_tuples(
        "subscription", _target_after_merge(dataset, "subscription", batch)
    )


def load_change_feed(dataset):
    table = "invoice_line"
    for old_row, new_row in zip_longest(
        _to_tuples(table, dataset.target(table)),
        _to_tuples(table, _target_after_merge(dataset, table)),
    ):
        if old_row != new_row:
            yield (
                "DELETE" if new_row[-2] else "UPDATE" if old_row else "INSERT"
            ), *new_row
            if old_row:
                yield "BEFORE", *old_row


def daily_job_events(dataset):
    control = dataset.control()
    for table in KEY_COLUMNS:
        status, new_columns = sync(
            control, table, dataset.logs[table], window(dataset.logs[table], "DEFAULT")
        )
        level_and_status, added_count = (
            (("WARNING", "SKIPPED"), None)
            if status.startswith("NO_")
            else (("INFO", "SUCCESS"), len(new_columns))
        )
        yield NOW, *level_and_status, table, None, "DDL_SYNC", *[None] * 5, added_count
    for table, _, *counts, total, checkpoint in _load_tables(
        dataset, {table: dataset.checkpoint(table) for table in KEY_COLUMNS}
    ):
        if checkpoint:
            yield NOW, "INFO", "SUCCESS", table, "IMPORT", "STREAMS_PROCESSOR", total, *counts, checkpoint, None


def preview_merge(dataset):
    before, after = (
        group_by(rows, lambda row: (row["subscription_id"],))
        for rows in (
            dataset.target("subscription"),
            _target_after_merge(dataset, "subscription"),
        )
    )
    for key, changes in group_changes_by_key(dataset.pending("subscription")).items():
        latest_change = newest(changes)
        old_rows = before[key]
        new_rows = after[key]
        if old_rows and latest_change.upsert:
            outcome = "UPDATE" if _filter_live_rows(old_rows) == old_rows else "REVIVE"
        elif new_rows and not old_rows:
            outcome = "INSERT" if _filter_live_rows(new_rows) else "INSERT_DELETE"
        else:
            outcome = (
                "DELETE"
                if len(_filter_live_rows(new_rows)) < len(_filter_live_rows(old_rows))
                else "NONE"
            )
        blocked_deletes = (
            len(_filter_live_rows(new_rows)) if latest_change.delete else 0
        )
        has_discarded_upsert = (
            bool(old_rows)
            and not latest_change.upsert
            and any(change.upsert for change in changes)
        )
        yield *key, len(changes), latest_change.id, latest_change.op, len(
            old_rows
        ), outcome, blocked_deletes, has_discarded_upsert


def apply_ignoring_stale_changes(dataset):
    high_watermarks = {
        key: newest(changes).order[:2]
        for key, changes in group_changes_by_key(
            dataset.consumed("subscription")
        ).items()
    }
    fresh_records = [
        record
        for record in dataset.pending("subscription")
        if not (
            record.change
            and record.key in high_watermarks
            and high_watermarks[record.key] >= record.order[:2]
        )
    ]
    return _to_tuples(
        "subscription", _target_after_merge(dataset, "subscription", fresh_records)
    )


def apply_strict_types(dataset):
    for table, columns in COLUMNS.items():
        rows, batch = dataset.target(table), [
            record for record in dataset.logs[table] if record.id > 0
        ]
        invalid_ids = [
            r.id
            for r in batch
            if r.change
            and any(is_cast_failure(r.fields.get(n), t) for n, t in columns.items())
        ]
        status = "IDLE" if not batch else "FAILED" if invalid_ids else "SUCCESS"
        counts = (
            _merge_main_table(rows, table, batch) if status == "SUCCESS" else NOTHING
        )
        yield table, status, len(invalid_ids), min(
            invalid_ids, default=None
        ), *counts, len(_filter_live_rows(rows))


def maintain_live_totals(dataset):
    snapshots = [
        {index: row for index, row in enumerate(rows) if row["is_deleted"] is False}
        for rows in (
            dataset.target("subscription"),
            _target_after_merge(dataset, "subscription"),
        )
    ]
    for plan_code in {
        row.get("plan_code") for snapshot in snapshots for row in snapshot.values()
    }:
        old_fees, new_fees = (
            {
                index: row.get("monthly_fee") or 0
                for index, row in snapshot.items()
                if row.get("plan_code") == plan_code
            }
            for snapshot in snapshots
        )
        change_counts = len(new_fees.keys() - old_fees.keys()), len(
            old_fees.keys() - new_fees.keys()
        )
        yield plan_code, len(old_fees), *change_counts, len(new_fees), sum(
            old_fees.values()
        ), sum(new_fees.values())


def orphans_after_apply(dataset):
    parents = group_by(
        _target_after_merge(dataset, "subscription"), lambda row: row["subscription_id"]
    )
    for key, lines in group_by(
        _filter_live_rows(_target_after_merge(dataset, "invoice_line")),
        lambda row: row.get("subscription_id"),
    ).items():
        if key is not None and not _filter_live_rows(parents[key]):
            parent_state = "NOT_LIVE" if parents[key] else "MISSING"
            yield key, parent_state, len(lines), sum(
                line.get("amount") or 0 for line in lines
            )


def _synced_columns(dataset, table, mode):
    control = dataset.control()
    _, new_columns = sync(
        control, table, dataset.logs[table], window(dataset.logs[table], mode)
    )
    keys, columns = control.get(table, ([], {}))
    for ordinal, (name, data_type) in enumerate(columns.items(), 1):
        yield ordinal, name, data_type, name.upper() in map(
            str.upper, keys
        ), name.upper() == "CHGTS", name in new_columns


def sync_table(dataset):
    return _synced_columns(dataset, "subscription", "DEFAULT")


def sync_selected_groups_full(dataset):
    tables = dataset.configured("billing", "offers", "product", "nonesuch")
    return [
        (table, *row)
        for table in tables
        for row in _synced_columns(dataset, table, "FULL")
    ]


def sync_all_tables(dataset):
    control = dataset.control()
    for table in dataset.configured():
        log, was_registered = dataset.logs[table], table in control
        status, new_columns = sync(control, table, log, window(log, "DEFAULT"))
        keys, columns = control.get(table, (None, {}))
        keyed_count = sum(bool(record.message_key) for record in log)
        key_names = None if keys is None else ", ".join(keys)
        yield table, status, keyed_count, table in control and not was_registered, key_names, len(
            new_columns
        ), len(
            columns
        )


def sync_then_apply(dataset):
    control = dataset.control()
    tables = ["subscription", "invoice_line"]
    sync_results = {
        t: sync(control, t, dataset.logs[t], window(dataset.logs[t], "DEFAULT"))
        for t in tables
    }
    if any(status == "FAILED" for status, _ in sync_results.values()):
        return
    for table, (_, new_columns) in sync_results.items():
        added_columns = {
            name: data_type
            for name, data_type in new_columns.items()
            if name.upper() not in map(str.upper, COLUMNS[table])
        }
        rows = dataset.target(table)
        merge(
            rows,
            dataset.pending(table),
            KEY_COLUMNS[table],
            COLUMNS[table] | added_columns,
        )
        for row in rows:
            key = row_key([row[name] for name in KEY_COLUMNS[table]])
            for column_def in added_columns.items():
                yield table, key, *_format_cell(row, *column_def), row[
                    "is_deleted"
                ], row["record_change_flag"]


def stream_apply(dataset):
    rows = dataset.target("subscription")
    for run_time, batch in zip(
        RUN_TIMES, _split_into_batches(dataset.pending("subscription"), RUN_TIMES[:-1])
    ):
        _merge_main_table(rows, "subscription", batch, run_time)
    return _to_tuples("subscription", rows)


def stream_sync_then_apply(dataset):
    table = "subscription"
    rows = []
    added_columns = []
    control = {table: (KEY_COLUMNS[table], dict(COLUMNS[table]))}
    for batch_number, batch in enumerate(
        _split_into_batches(
            dataset.logs[table], [datetime(2025, 3, 8), datetime(2025, 3, 12)]
        ),
        1,
    ):
        added_columns += [
            (*column_def, batch_number)
            for column_def in sync(control, table, dataset.logs[table], batch)[
                1
            ].items()
        ]
        merge(rows, batch, *control[table])
    for row in rows:
        for name, data_type, batch_number in added_columns:
            yield row["subscription_id"], name, data_type, batch_number, *_format_cell(
                row, name, data_type
            )[2:], row["is_deleted"]


def stream_apply_all_tables(dataset):
    control = dataset.control()
    for table in dataset.configured():
        rows, received, pending = [], [], []
        table_records = [record for record in dataset.shared if record.table == table]
        for batch_number, batch in enumerate(
            _split_into_batches(table_records, [datetime(2025, 3, 8)]), 1
        ):
            if batch:
                received = received + batch
                pending = pending + batch
                outcome = _load_by_control(control, table, rows, received, pending)
                pending = [] if outcome[0] == "SUCCESS" else pending
                yield table, batch_number, *outcome, len(pending), len(
                    _filter_live_rows(rows)
                )


def stream_loader_service(dataset):
    control = dataset.control()
    for table in dataset.configured():
        rows, checkpoint, merged, added_columns = (
            dataset.target(table),
            dataset.checkpoint(table),
            set(),
            {},
        )
        for run_time in (
            NOW + timedelta(minutes=minutes) for minutes in (-20, -10, 0, 10)
        ):
            received = [
                record
                for record in dataset.logs[table]
                if record.loaded < run_time or run_time > NOW
            ]
            if run_time == NOW:
                _, added_columns = sync(
                    control, table, received, window(received, "DEFAULT")
                )
            batch = list(set(received) & set(dataset.pending(table)) - merged)
            status, *counts, _ = "HEARTBEAT" if checkpoint > 0 else "IDLE", *NOTHING
            if batch:
                status, *counts, _ = _load_by_control(
                    control, table, rows, received, batch
                )
            if status == "SUCCESS":
                merged, checkpoint, batch = (
                    merged | set(batch),
                    max(checkpoint, *(record.id for record in batch)),
                    [],
                )
            non_null_count = sum(
                row.get(name) is not None for row in rows for name in added_columns
            )
            yield run_time, table, status, *counts, checkpoint, len(batch), len(
                control.get(table, ((), ()))[1]
            ), non_null_count


def load_native_landing(dataset):
    return _to_tuples(
        "subscription",
        _target_after_merge(
            dataset,
            "subscription",
            [r for r in dataset.logs["subscription"] if r.id > 0],
        ),
    )


def _latest_first_sort_key(row, *timestamp_columns):
    return nulls_last(
        *(row.get(name) and NOW - row[name] for name in timestamp_columns)
    )


def maintain_joined_view(dataset):
    def build_view(lines, subscriptions, members):
        parent_lookups = [
            (
                group_by(
                    _filter_live_rows(subscriptions), lambda row: row["subscription_id"]
                ),
                ["member_id", "plan_code", "status"],
            ),
            (
                group_by(_filter_live_rows(members), lambda row: row["member_id"]),
                ["display_name", "tier"],
            ),
        ]
        for line in _filter_live_rows(lines):
            values = [
                line.get(name)
                for name in (
                    "invoice_id",
                    "line_no",
                    "subscription_id",
                    "sku",
                    "amount",
                )
            ]
            join_key = line.get("subscription_id")
            for rows_by_id, columns in parent_lookups:
                rows = sorted(
                    [] if join_key is None else rows_by_id[join_key],
                    key=lambda row: nulls_last(*map(row.get, columns)),
                )
                parent = min(
                    rows,
                    key=lambda row: _latest_first_sort_key(row, "dw_updated_date"),
                    default={},
                )
                values = [*values, *map(parent.get, columns)]
                join_key = parent.get("member_id")
            yield tuple(values)

    before = set(
        build_view(*map(dataset.target, ("invoice_line", "subscription", "member")))
    )
    members = _target_after_merge(
        dataset,
        "member",
        [record for record in dataset.logs["member"] if record.id > 0],
    )
    after = build_view(
        _target_after_merge(dataset, "invoice_line"),
        _target_after_merge(dataset, "subscription"),
        members,
    )
    return [(*row, row not in before) for row in after]


def purge_deleted_rows(dataset):
    for table, key_names in KEY_COLUMNS.items():
        records_by_key, checkpoint = group_by(
            dataset.logs[table], lambda record: record.key
        ), dataset.checkpoint(table)
        for key, rows in group_by(
            dataset.target(table), lambda row: tuple(map(row.get, key_names))
        ).items():
            delete_times = [
                row["is_deleted"] and row["dw_deleted_date"] for row in rows
            ]
            latest_change = newest(
                record
                for record in records_by_key[key]
                if record.change and record.op is not None
            )
            log_allows_purge = all(
                record.id <= checkpoint for record in records_by_key[key]
            ) and (not latest_change or latest_change.delete)
            if (
                None not in key
                and all(delete_times)
                and max(delete_times) < datetime(2025, 3, 8)
                and log_allows_purge
            ):
                yield table, row_key(key), max(delete_times), len(rows), len(
                    records_by_key[key]
                )


def restore_target_integrity(dataset):
    table = "subscription"
    upserts_by_key = group_changes_by_key(
        record for record in dataset.consumed(table) if record.upsert
    )
    for key, rows in group_by(
        dataset.target(table), lambda row: row["subscription_id"]
    ).items():
        rows.sort(
            key=lambda row: _latest_first_sort_key(
                row, "dw_updated_date", "dw_created_date"
            )
            + nulls_last(*row.values())
        )
        if key is not None:
            latest_row = rows.pop(0)
            repaired_row = dict(latest_row)
            for name in (
                name for name in COLUMNS[table] if latest_row[name] == PLACEHOLDER
            ):
                source = newest(
                    record for record in upserts_by_key[key,] if record.sent(name)
                )
                repaired_row[name] = source and text(source.fields[name])
            if latest_row["is_deleted"] is None:
                repaired_row["is_deleted"] = latest_row["record_change_flag"] == "d"
            yield *repaired_row.values(), (
                "KEPT" if repaired_row == latest_row else "REPAIRED"
            )
        yield from (
            (*row.values(), "NULL_KEY" if key is None else "SURPLUS") for row in rows
        )
