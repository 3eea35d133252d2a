"""Generate a small random dataset with far more data quality issues than real logs.

All data is synthetic, including the deliberately corrupted JSON.
Timestamps are coarse-grained, so that ties and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

from tests.builders import (
    LAYOUTS,
    add_rows,
    make_control_row,
    make_event,
    millis,
    make_record,
)
from tests.naive.world import COLUMNS, KEY_COLUMNS, NOW, PLACEHOLDER, try_cast

SAMPLE_VALUES = {
    "BIGINT": [
        1,
        2,
        -3,
        7,
        "7",
        7.0,
        "007",
        1.5,
        "7.0",
        " 7",
        "+7",
        "7\n",
        2**63,
        "many",
        True,
    ],
    "DOUBLE": [1, 2.5, "2.50", -0.125, "NaN", "1e3", "1e999", "1,5", "0x10", "1d"],
    "DECIMAL(12,2)": [10, 19.99, "5.005", -5.005, 0.004, 9999999999.995, "12,5", ""],
    "BOOLEAN": [True, False, "true", "TRUE", "yes", 1],
    "DATE": [
        "2025-01-31",
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "0000-01-01",
        "1500-01-01",
        "2025-01-31T00:00:00",
    ],
    "TIMESTAMP_NTZ": [
        "2025-02-01T10:00:00",
        "2025-02-01 10:00:00.123456",
        "2025-03-14T23:00:00",
        "2026-01-01T00:00:00",
        "2025-02-01T25:00:00",
        "2025-02-01T10:00:00Z",
        1740000000000,
    ],
    "STRING": [
        "basic",
        "Basic",
        " basic",
        "plus",
        "",
        "é😀",
        "a|b",
        7,
        "7",
        PLACEHOLDER.upper(),
        "x" * 70,
    ],
    "VARIANT": [
        {"b": [1.0, "é"], "a": None},
        {"a": None, "b": [1, "é"]},
        [],
        {"inner": PLACEHOLDER},
    ],
    "WHOLE": [1, 2, 3.0],
    "WIDE": [5, 10**20],
    "NUMBER": [1, 0.25],
    "FLAG": [True, False],
    "SAME": ["kept"],
    "NOTHING": [None],
}

# Unmapped fields that simulate schema drift: value type, and the first and last day on which they occur.
DRIFT_FIELDS = {
    "old name": ("SAME", 1, 6),
    "new.name": ("SAME", 7, 14),
    "ratio": ("NUMBER", 9, 14),
    'it\'s "${odd}" `\\': ("WIDE", 1, 14),
    "flag": ("FLAG", 12, 14),
    "tags": ("VARIANT", 10, 14),
    "void": ("NOTHING", 10, 14),
    "STATUS": ("STRING", 13, 14),
}

MINOR_TABLES = {
    "device": (
        {"uid": "STRING"},
        {"os version": "STRING", "battery": "NUMBER", "ChgTs": "TIMESTAMP_NTZ"},
    ),
    "price": (
        {"list": "BIGINT", "unit": "STRING"},
        {"price": "DECIMAL(12,2)", "Since": "DATE", "shape": "WHOLE"},
    ),
    "clashing": (
        {"key_0": "BIGINT"},
        {"is_deleted": "FLAG", "operation": "WHOLE", "landing_key": "WHOLE"},
    ),
    "twins": ({"id": "BIGINT"}, {"code": "STRING", "Code": "STRING"}),
    "unmapped": ({"id": "BIGINT"}, {"body": "STRING"}),
    "keyless": ({}, {"verb": "STRING"}),
    "keyed/late": ({"id": "BIGINT"}, {"verb": "STRING"}),
    "member": ({"member_id": "BIGINT"}, {"tier": "STRING"}),
    "unlisted": ({"id": "BIGINT"}, {"verb": "STRING"}),
}


def write_messy_folder(folder: Path, seed: int) -> None:
    """Write all input tables, using the seed to generate their random rows."""
    rng = random.Random(seed)
    logs = {}
    for table, num_rows in {
        "subscription": 700,
        "invoice_line": 400,
        "member": 250,
    }.items():
        logs[table] = _generate_landing_log(
            rng,
            num_rows,
            dict.fromkeys(KEY_COLUMNS[table], "BIGINT"),
            COLUMNS[table],
            DRIFT_FIELDS,
        )
        for part in range(3):
            add_rows(folder, f"landing_{table}", logs[table][part::3])
            add_rows(
                folder,
                f"import_{table}",
                [_generate_target_row(rng, table) for _ in range(12)],
            )
    shared_log = [
        row | {"table_name": name}
        for name, schema in MINOR_TABLES.items()
        for row in _generate_landing_log(rng, 50, *schema, {})
    ]
    for row_number, row in enumerate(
        sorted(shared_log, key=lambda row: row["dw_created_date"]), 1
    ):
        row["landing_key"] = row_number * 10
        if row["table_name"] == "keyed/late" and row["dw_created_date"].day < 9:
            row["record_metadata"] = "{}"
    add_rows(folder, "landing_minor", shared_log)
    add_rows(folder, "run_events", _generate_events(rng, logs))
    add_rows(folder, "ddl_control", _make_control_rows())
    groups = {
        "billing": ["subscription", "invoice_line", "price", "price"],
        "people": ["member", "subscription", "unmapped", "keyless"],
        "product": ["device", "twins", "absent"],
        "other": ["clashing", "keyed/late"],
    }
    add_rows(
        folder,
        "table_groups",
        [{"group_name": g, "table_name": t} for g in groups for t in groups[g]],
    )


def add_boundary_cases(folder: Path) -> None:
    """Add records and events with boundary values, and tables whose names are not path-safe."""
    landing_keys = [-(2**63), -1, 0, 1, 2**53 + 1, 2**63 - 1]
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
        NOW,
        datetime.max,
    ]
    source_times = [millis(datetime.min) - 1, *map(millis, timestamps)]
    table_names = ["", "..", "minor", "a*[b]{c}", "Device", "ünï"]
    for table, key_names in (KEY_COLUMNS | {"minor": ["id"]}).items():
        key = dict.fromkeys(key_names, 2)
        rows = [
            make_record(
                landing_key,
                "u",
                key,
                key,
                at=source_ms,
                created=loaded_at,
                loaded=loaded_at,
                table=name,
            )
            for landing_key, source_ms, loaded_at, name in zip(
                landing_keys, source_times, cycle(timestamps), table_names
            )
        ]
        add_rows(folder, f"landing_{table}", rows)
    add_rows(
        folder,
        "table_groups",
        [{"group_name": "people", "table_name": name} for name in table_names],
    )
    events = [
        make_event(event_time, "", status, schema="")
        for event_time, status in zip(timestamps, cycle(["FAILED", "SUCCESS"]))
    ]
    events += [
        make_event(datetime(2025, 3, day, 1), "member", last_landing_key=key)
        for day, key in enumerate(landing_keys, 2)
    ]
    add_rows(folder, "run_events", events)


def write_empty_folder(folder: Path) -> None:
    """Write empty input tables, except for one row in ``table_groups``."""
    for table in LAYOUTS:
        add_rows(folder, table, [])
    add_rows(
        folder,
        "table_groups",
        [{"group_name": "billing", "table_name": "subscription"}],
    )


def _make_control_rows():
    # Covers a duplicate column name, a missing name, an unknown type, a null type and an unmapped key.
    price_columns = [
        ("list", "BIGINT"),
        ("price", "DECIMAL(12,2)"),
        ("PRICE", "DATE"),
        (None, "DATE"),
        ("since", "DATE"),
    ]
    return [
        *(
            make_control_row(
                table, ", ".join(KEY_COLUMNS[table]), list(COLUMNS[table].items())
            )
            for table in KEY_COLUMNS
        ),
        make_control_row(
            "price",
            " list ,, unit",
            [*price_columns, ("shape", "GEOGRAPHY"), ("note", None)],
        ),
        make_control_row("unmapped", "id", None),
    ]


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_landing_log(rng, num_rows, key_types, columns, drift_fields):
    start = datetime(2025, 3, 1)
    load_times = [
        start + timedelta(hours=6 * rng.randrange(56)) for _ in range(num_rows * 3 // 4)
    ]
    load_times += [
        NOW - timedelta(minutes=rng.choice([60, 55, 50, 45, 20, 10, 5]))
        for _ in range(num_rows // 4)
    ]
    rows = []
    for row_number, loaded_at in enumerate(sorted(load_times), 1):
        field_types = columns | {
            name: value_type
            for name, (value_type, first_day, last_day) in drift_fields.items()
            if first_day <= loaded_at.day <= last_day
        }
        json_columns = (
            rng.choice(rows)
            if rows and rng.random() < 0.08
            else _generate_json_columns(
                rng, row_number, loaded_at, key_types, field_types
            )
        )
        late_load_time = min(
            loaded_at + timedelta(hours=30), NOW - timedelta(minutes=5)
        )
        rows.append(
            json_columns
            | {
                "landing_key": row_number * 10,
                "dw_created_date": _maybe_edge_case(rng, loaded_at, late_load_time),
            }
        )
    rng.shuffle(rows)
    return rows


def _generate_json_columns(rng, row_number, loaded_at, key_types, field_types):
    is_hot_key = rng.random() < 1 / 3
    key = {
        name: 1 if is_hot_key else rng.randrange(1, 60 if len(key_types) == 1 else 8)
        for name in key_types
    }
    key = {
        name: f"k{value}" if key_types[name] == "STRING" else value
        for name, value in key.items()
    }
    source_ms = millis(
        loaded_at - timedelta(hours=rng.choice([0, 0, 0, 6, 6, 48, 240]))
    )
    system_fields = {
        "__op": _maybe_edge_case(rng, rng.choice("cruuudd"), None, "D", "", 5),
        "__source_ts_ms": _maybe_edge_case(
            rng, source_ms, None, str(source_ms), 10**17, -5, source_ms - 600_001
        ),
        "__lsn": _maybe_edge_case(rng, rng.randrange(3), None, "2", 2**63 - 1, -1),
    }
    payload = {
        name: _maybe_edge_case(
            rng, rng.choice(SAMPLE_VALUES[value_type][: rng.choice([2, 99])]), None
        )
        for name, value_type in field_types.items()
        if rng.random() < 0.9
    }
    for name in sorted(
        {"notes", "monthly_fee", "chgts", "memo", "amount", "tags"} & payload.keys()
    ):
        payload[name] = PLACEHOLDER if rng.random() < 0.3 else payload[name]
    payload |= {
        name: _maybe_edge_case(rng, value, None, 2) for name, value in key.items()
    }
    headers = {
        "__debezium.newkey": {
            "member_id": _maybe_edge_case(rng, rng.randrange(1, 62), "3", "x")
        }
    }
    for name, value in system_fields.items():
        rng.choice([headers, headers, payload])[name] = value
        if rng.random() < 0.1:
            payload.setdefault(name, "u" if name == "__op" else source_ms)
    metadata = {
        "key": _maybe_edge_case(
            rng,
            {
                name: _maybe_edge_case(rng, value, str(value), None)
                for name, value in key.items()
            },
            {},
            4,
            None,
        ),
        "headers": headers,
        "CreateTime": _maybe_edge_case(
            rng, millis(loaded_at), None, 10**17, millis(datetime(2025, 2, 1, 10))
        ),
        "topic": _maybe_edge_case(rng, "feed", None, "other"),
        "partition": _maybe_edge_case(rng, row_number % 2, None, "0"),
        "offset": _maybe_edge_case(
            rng, row_number // 2, None, -row_number, row_number * 1000
        ),
    }
    return {
        "record_metadata": _maybe_corrupt_json(rng, metadata),
        "record_content": _maybe_corrupt_json(rng, payload),
    }


def _maybe_corrupt_json(rng, document):
    encoded = json.dumps(document)
    malformed = [
        encoded[:-9],
        encoded + " x",
        encoded + "]",
        encoded + "," + encoded,
        encoded[:-1] + ',"a":1,"a":2}',
    ]
    valid = [
        f" \n{encoded} ",
        encoded.replace(PLACEHOLDER, "\\u005f" + PLACEHOLDER[1:]),
        "{}",
    ]
    return _maybe_edge_case(
        rng, encoded, *malformed, *valid, None, "", " 0 ", " null", "[]", '"text"'
    )


def _generate_target_row(rng, table):
    row = {
        name: try_cast(rng.choice(SAMPLE_VALUES[data_type][:4]), data_type)
        for name, data_type in COLUMNS[table].items()
    }
    row |= {
        name: _maybe_edge_case(
            rng, rng.randrange(1, 60 if len(KEY_COLUMNS[table]) == 1 else 8), None, 1
        )
        for name in KEY_COLUMNS[table]
    }
    row |= {
        name: _maybe_edge_case(rng, row[name], PLACEHOLDER)
        for name in ("notes", "memo", "bio")
        if name in row
    }
    is_deleted = rng.random() < 0.25
    return row | {
        "dw_created_date": _maybe_edge_case(rng, datetime(2025, 1, 1), None),
        "dw_updated_date": rng.choice([None, datetime(2025, 1, 2)]),
        "dw_deleted_date": _maybe_edge_case(
            rng, datetime(2025, 1, 3) if is_deleted else None, None
        ),
        "is_deleted": _maybe_edge_case(rng, is_deleted, None),
        "record_change_flag": _maybe_edge_case(
            rng, "d" if is_deleted else "u", None, "d"
        ),
    }


def _generate_events(rng, logs):
    rows = []
    for table, log in logs.items():
        for schema in ("IMPORT", "OTHER", None):
            for _ in range(90):
                event_time = NOW - timedelta(
                    hours=3 * rng.randrange(2, 112), microseconds=rng.choice([0, 0, 1])
                )
                checkpoint = max(
                    (
                        row["landing_key"]
                        for row in log
                        if row["dw_created_date"] <= event_time
                    ),
                    default=0,
                )
                record_count = rng.randrange(4) * 10
                row = make_event(
                    event_time,
                    _maybe_edge_case(rng, table, None),
                    rng.choice(
                        ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "FAILED", "SKIPPED"]
                    ),
                    schema,
                    _maybe_edge_case(rng, "STREAMS_PROCESSOR", "DDL_SYNC", None),
                    last_landing_key=rng.choice(
                        [
                            checkpoint,
                            float(checkpoint),
                            checkpoint - 30,
                            checkpoint // 2,
                            0,
                            None,
                        ]
                    ),
                    record_processed=_maybe_edge_case(rng, record_count, None, "many"),
                    insert_count=_maybe_edge_case(rng, record_count, None),
                    update_count=1,
                    duration_seconds=_maybe_edge_case(
                        rng, 1.37 + record_count / 7, None, 99.5
                    ),
                    error=rng.choice(
                        [None, "timeout", f"lost node {rng.randrange(9)}"]
                    ),
                )
                attributes = row["record_attributes"]
                rows.append(
                    row
                    | {
                        "record_attributes": _maybe_edge_case(
                            rng, attributes, None, attributes[:30]
                        )
                    }
                )
        rows.append(
            make_event(
                NOW - timedelta(minutes=30), table, last_landing_key=len(log) * 7
            )
        )
    return (
        rows
        + rng.sample(rows, 60)
        + [row | {"record_type": "WARNING"} for row in rng.sample(rows, 30)]
    )
