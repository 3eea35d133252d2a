"""Builders for small test datasets. All records and events are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tests.naive.world import COLUMNS, EPOCH, NOW

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "STRING": pa.string(),
    "VARIANT": pa.string(),
    "COLUMNS": pa.list_(
        pa.struct({"column_name": pa.string(), "data_type": pa.string()})
    ),
}
LANDING = {
    "landing_key": "BIGINT",
    "record_metadata": "STRING",
    "record_content": "STRING",
    "dw_created_date": "TIMESTAMP_NTZ",
}
AUDIT_COLUMNS = {
    "dw_created_date": "TIMESTAMP_NTZ",
    "dw_updated_date": "TIMESTAMP_NTZ",
    "dw_deleted_date": "TIMESTAMP_NTZ",
    "is_deleted": "BOOLEAN",
    "record_change_flag": "STRING",
}
LAYOUTS = {
    **{f"landing_{table}": LANDING for table in COLUMNS},
    **{
        f"import_{table}": columns | AUDIT_COLUMNS for table, columns in COLUMNS.items()
    },
    "landing_minor": {"landing_key": "BIGINT", "table_name": "STRING"} | LANDING,
    "run_events": {
        "logged_at": "TIMESTAMP_NTZ",
        "record_type": "STRING",
        "run_status": "STRING",
        "record_attributes": "STRING",
    },
    "table_groups": {"group_name": "STRING", "table_name": "STRING"},
    "ddl_control": {
        "table_name": "STRING",
        "primary_keys": "STRING",
        "mapped_columns": "COLUMNS",
        "created_at": "TIMESTAMP_NTZ",
        "created_by": "STRING",
        "updated_at": "TIMESTAMP_NTZ",
        "updated_by": "STRING",
    },
}

RECENT_TIMESTAMP = NOW - timedelta(hours=1)
OLD_TIMESTAMP = datetime(2024, 1, 1)


def add_rows(
    data_dir: Path,
    table: str,
    rows: list[dict],
    layout: dict | None = None,
    file: str | None = None,
) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a single Parquet file."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in (layout or LAYOUTS.get(table, LANDING)).items()
        }
    )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{file or uuid4().hex}.parquet"
    )


def millis(moment: datetime) -> int:
    return (moment - EPOCH) // timedelta(milliseconds=1)


def make_record(
    landing_key,
    op,
    key,
    payload,
    *,
    at=None,
    lsn=1,
    created=RECENT_TIMESTAMP,
    loaded=RECENT_TIMESTAMP,
    table=None,
):
    """Build a landing row. ``at`` is the source timestamp in milliseconds and defaults to the landing key."""
    headers = {
        "__op": op,
        "__source_ts_ms": landing_key if at is None else at,
        "__lsn": lsn,
    }
    return {
        "landing_key": landing_key,
        "table_name": table,
        "record_metadata": json.dumps(
            {"key": key, "headers": headers, "CreateTime": created and millis(created)}
        ),
        "record_content": json.dumps(payload) if isinstance(payload, dict) else payload,
        "dw_created_date": loaded,
    }


def make_event(
    at,
    table,
    status="SUCCESS",
    schema="IMPORT",
    operation="STREAMS_PROCESSOR",
    **attributes,
):
    """Build a run log row."""
    return {
        "logged_at": at,
        "record_type": {"SUCCESS": "INFO", "FAILED": "ERROR"}.get(status, "WARNING"),
        "run_status": status,
        "record_attributes": json.dumps(
            {
                "table_name": table,
                "schema": schema,
                "operation": operation,
                **attributes,
            }
        ),
    }


def make_control_row(table, keys, columns):
    """Build a control row. ``columns`` is a list of ``(name, type)`` pairs, or None for a null column list."""
    mapped_columns = columns and [
        {"column_name": name, "data_type": dtype} for name, dtype in columns
    ]
    return {
        "table_name": table,
        "primary_keys": keys,
        "mapped_columns": mapped_columns,
        "created_at": OLD_TIMESTAMP,
        "created_by": "tester",
    }


def make_target_row(deleted=False, **values):
    """Build a target row with audit values from an earlier load."""
    audit_values = {
        "dw_created_date": OLD_TIMESTAMP,
        "is_deleted": deleted,
        "record_change_flag": "d" if deleted else "c",
    }
    return (
        audit_values | {"dw_deleted_date": OLD_TIMESTAMP if deleted else None} | values
    )
