"""In-memory dataset and record parsing helpers for the reference implementations."""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property

import pyarrow.parquet as pq

NOW = datetime(2025, 3, 15)
EPOCH = datetime(1970, 1, 1)
PLACEHOLDER = "__debezium_unavailable_value"
CDC_METADATA_FIELDS = {"__op", "__deleted", "__source_ts_ms", "__lsn", "__table"}
AUDIT_COLUMNS = [
    "dw_created_date",
    "dw_updated_date",
    "dw_deleted_date",
    "is_deleted",
    "record_change_flag",
]

KEY_COLUMNS = {
    "subscription": ["subscription_id"],
    "invoice_line": ["invoice_id", "line_no"],
    "member": ["member_id"],
}
COLUMNS = {
    "subscription": {
        "subscription_id": "BIGINT",
        "member_id": "BIGINT",
        "plan_code": "STRING",
        "status": "STRING",
        "seats": "BIGINT",
        "monthly_fee": "DECIMAL(12,2)",
        "auto_renew": "BOOLEAN",
        "start_date": "DATE",
        "notes": "STRING",
        "preferences": "VARIANT",
        "chgts": "TIMESTAMP_NTZ",
    },
    "invoice_line": {
        "invoice_id": "BIGINT",
        "line_no": "BIGINT",
        "subscription_id": "BIGINT",
        "sku": "STRING",
        "quantity": "DOUBLE",
        "amount": "DECIMAL(12,2)",
        "memo": "STRING",
    },
    "member": {"member_id": "BIGINT"}
    | dict.fromkeys(["display_name", "email", "phone", "tier", "bio"], "STRING"),
}


def parse_object(source):
    """The members of one whole JSON object without repeated names, else None."""

    def build_unique_dict(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            source,
            object_pairs_hook=build_unique_dict,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        return str(int(value)) if value == int(value) else f"{value:f}".rstrip("0")
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def try_cast(value, data_type):
    source = text(value)
    if source is None or source == PLACEHOLDER:
        return None
    try:
        return _convert(source, data_type)
    except ValueError:
        return None


def _convert(source, data_type):
    def validate_format(pattern):
        if not re.fullmatch(pattern, source, re.ASCII):
            raise ValueError(source)

    if data_type == "BIGINT":
        validate_format(r"-?\d+")
        return int(source) if -(2**63) <= int(source) < 2**63 else None
    if data_type == "DOUBLE" or data_type.startswith("DECIMAL"):
        validate_format(r"-?\d+(\.\d+)?([eE][+-]?\d+)?")
        if data_type == "DOUBLE":
            return float(source) if math.isfinite(float(source)) else None
        precision, scale = map(int, re.findall(r"\d+", data_type))
        number = Decimal(source).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=2000)
        )
        return number if len(number.as_tuple().digits) <= precision else None
    if data_type == "BOOLEAN":
        return {"true": True, "false": False}.get(source)
    if data_type == "DATE":
        validate_format(r"\d{4}-\d{2}-\d{2}")
        return date.fromisoformat(source)
    if data_type == "TIMESTAMP_NTZ":
        validate_format(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
        return datetime.fromisoformat(source)
    return source


def is_available(value):
    return value is not None and value != PLACEHOLDER


def is_cast_failure(value, data_type):
    return is_available(value) and try_cast(value, data_type) is None


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int | Decimal):
        return "whole" if value == int(value) else "fraction"
    return "string" if isinstance(value, str) else "nested"


def infer_data_type(values):
    values = [value for value in values if is_available(value)]
    json_types = set(map(kind, values))
    if json_types == {"whole"}:
        return (
            "BIGINT"
            if all(-(2**63) <= value < 2**63 for value in values)
            else "DECIMAL(38,0)"
        )
    if json_types and json_types <= {"whole", "fraction"}:
        return "DOUBLE"
    return {("boolean",): "BOOLEAN", ("nested",): "VARIANT"}.get(
        tuple(json_types), "STRING"
    )


def parse_epoch_millis(value):
    """Convert epoch milliseconds to a datetime, returning None if invalid or out of range."""
    millis = try_cast(value, "BIGINT")
    try:
        return None if millis is None else EPOCH + timedelta(milliseconds=millis)
    except OverflowError:
        return None


def first(*values):
    return next((value for value in values if value is not None), None)


def nulls_last(*values):
    return tuple((value is None, 0 if value is None else value) for value in values)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_nested_object(parent, name):
    value = (parent or {}).get(name)
    return value if isinstance(value, dict) else {}


class LandingRecord:
    """A parsed CDC record from a landing log."""

    def __init__(self, table, row):
        self.table = table
        self.id = row["landing_key"]
        self.loaded = row["dw_created_date"]
        self.texts = (row["record_metadata"], row["record_content"])
        self.metadata, self.payload = map(parse_object, self.texts)
        self.headers, self.message_key = get_nested_object(
            self.metadata, "headers"
        ), get_nested_object(self.metadata, "key")
        content = row["record_content"]
        payload = self.payload or {}
        self.tombstone = (
            content is None or len(content.strip(" ")) < 2 or content.strip() == "null"
        )
        self.fields = {
            name: value
            for name, value in payload.items()
            if name not in CDC_METADATA_FIELDS
        }
        self.op = first(
            try_cast(self.headers.get("__op"), "STRING"),
            try_cast(payload.get("__op"), "STRING"),
        )
        self.lsn = first(
            try_cast(self.headers.get("__lsn"), "BIGINT"),
            try_cast(payload.get("__lsn"), "BIGINT"),
        )
        self.time = first(
            parse_epoch_millis(self.headers.get("__source_ts_ms")),
            parse_epoch_millis(payload.get("__source_ts_ms")),
        )
        self.ms = self.time and (self.time - EPOCH) // timedelta(milliseconds=1)
        self.created = parse_epoch_millis((self.metadata or {}).get("CreateTime"))
        self.order = nulls_last(self.ms, self.lsn, self.id)
        self.delete, self.upsert = self.op == "d", self.op not in ("d", None)
        self.op_class = "rcu" if self.upsert else self.op

    def key_by(self, key_types):
        return tuple(
            first(
                try_cast(self.message_key.get(name), data_type),
                try_cast(self.fields.get(name), data_type),
            )
            for name, data_type in key_types.items()
        )

    @cached_property
    def key(self):
        return self.key_by(dict.fromkeys(KEY_COLUMNS[self.table], "BIGINT"))

    @property
    def change(self):
        return self.payload is not None and None not in self.key

    def sent(self, name):
        return name in self.fields and self.fields[name] != PLACEHOLDER

    def value(self, name):
        return try_cast(self.fields.get(name), COLUMNS[self.table][name])

    def values(self):
        return (*self.key, *map(self.value, get_non_key_columns(self.table)))


class RunLogEvent:
    """A parsed row from the run log."""

    def __init__(self, row):
        self.raw = (
            row["logged_at"],
            row["record_type"],
            row["run_status"],
            row["record_attributes"],
        )
        self.at = row["logged_at"]
        self.status = row["run_status"]
        attributes = parse_object(row["record_attributes"]) or {}
        self.table, self.schema, self.operation, self.error = (
            text(attributes.get(name))
            for name in ("table_name", "schema", "operation", "error")
        )
        self.records, self.inserts, self.updates, self.deletes, self.key = (
            try_cast(attributes.get(name), "BIGINT")
            for name in (
                "record_processed",
                "insert_count",
                "update_count",
                "delete_count",
                "last_landing_key",
            )
        )
        self.seconds = try_cast(attributes.get("duration_seconds"), "DOUBLE")
        self.success = self.raw[1:3] == ("INFO", "SUCCESS")
        self.failure = self.status == "FAILED"
        self.pair = (self.table, self.schema)
        self.applies = None not in self.pair and self.operation == "STREAMS_PROCESSOR"


def get_non_key_columns(table):
    return [name for name in COLUMNS[table] if name not in KEY_COLUMNS[table]]


def row_key(values):
    return None if None in values else "|".join(map(text, values))


def newest(records):
    return max(records, key=lambda record: record.order, default=None)


class World:
    """An in-memory view of all tables in a data directory."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.logs = defaultdict(list)
        for table in KEY_COLUMNS:
            self.logs[table] = [
                LandingRecord(table, row) for row in self.read(f"landing_{table}")
            ]
        self.shared = [
            LandingRecord(row["table_name"], row) for row in self.read("landing_minor")
        ]
        self.logs.update(
            group_by(
                (r for r in self.shared if r.table not in KEY_COLUMNS),
                lambda r: r.table,
            )
        )
        self.records = [record for log in self.logs.values() for record in log]
        self.main = [record for record in self.records if record.table in KEY_COLUMNS]
        self.events = [RunLogEvent(row) for row in self.read("run_events")]
        self.distinct_loads = list(
            {event.raw: event for event in self.events if event.applies}.values()
        )

    def read(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def target(self, table):
        return self.read(f"import_{table}") if table in KEY_COLUMNS else []

    def control(self):
        """Read the DDL control table into a new ``{table: (keys, {column: type})}`` mapping."""
        supported_type_pattern = (
            r"BIGINT|DOUBLE|BOOLEAN|DATE|TIMESTAMP_NTZ|VARIANT|DECIMAL\(\d+,\d+\)"
        )
        schemas = {}
        for row in self.read("ddl_control"):
            columns = {}
            for entry in filter(None, row["mapped_columns"] or []):
                name = entry["column_name"]
                data_type = entry["data_type"] or ""
                if name is not None and name.upper() not in map(str.upper, columns):
                    columns[name] = (
                        data_type
                        if re.fullmatch(supported_type_pattern, data_type)
                        else "STRING"
                    )
            primary_keys = [
                key.strip(" ")
                for key in row["primary_keys"].split(",")
                if key.strip(" ")
            ]
            schemas[row["table_name"]] = (primary_keys, columns)
        return schemas

    def configured(self, *groups):
        rows = self.read("table_groups")
        return sorted(
            {
                row["table_name"]
                for row in rows
                if not groups or row["group_name"] in groups
            }
        )

    def checkpoint(self, table, since=NOW - timedelta(hours=6)):
        checkpoints = [
            (event.at, event.key or 0)
            for event in self.events
            if event.success and event.pair == (table, "IMPORT") and event.at >= since
        ]
        return max(checkpoints)[1] if checkpoints else 0

    def pending(self, table):
        checkpoint = self.checkpoint(table)
        return [record for record in self.logs[table] if record.id > checkpoint]

    def consumed(self, table):
        checkpoint = self.checkpoint(table)
        return [record for record in self.logs[table] if record.id <= checkpoint]

    def timelines(self, table):
        timelines_by_key = {}
        for key, changes in group_changes_by_key(self.logs[table]).items():
            valid_changes = sorted(
                (c for c in changes if c.op is not None and c.time),
                key=lambda c: c.order,
            )
            timelines_by_key[key] = list(
                {(change.ms, change.lsn): change for change in valid_changes}.values()
            )
        return timelines_by_key


def group_changes_by_key(records):
    """Group the valid change records of a single main table by primary key."""
    return group_by(
        (record for record in records if record.change), lambda record: record.key
    )


def group_by_field(records):
    """Map each ``(table, field)`` to the records containing that field."""
    records_by_field = defaultdict(list)
    for record in records:
        for name in record.fields:
            records_by_field[record.table, name].append(record)
    return records_by_field


def window(records, mode):
    if mode == "TEST" and records:
        latest_load_date = max(record.loaded for record in records).date()
        return [
            record for record in records if record.loaded.date() == latest_load_date
        ]
    return [
        record
        for record in records
        if mode == "FULL" or record.loaded >= NOW - timedelta(days=5)
    ]
