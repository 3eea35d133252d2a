"""Decode raw change records into operation, position, key and payload.

A *tombstone* has a null or effectively empty payload. A *change* has a JSON object
payload and no null key columns. Every other record is a *reject*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.documents import (
    evaluate_once,
    get_field,
    text,
    with_parsed_json,
)
from changeloom.functions.sql import LONG_MAX, literal
from changeloom.functions.times import from_millis, valid_millis
from changeloom.functions.values import is_placeholder_variant, try_cast_text
from changeloom.operators.naming import select_with_target_names
from changeloom.tables import MappedColumn, TableSpec

# Matches JSON null, or content shorter than two characters after trimming spaces.
_TOMBSTONE_PATTERN = r"(?s)\A(?: *+.? *+|[ \t\r\n]*+null[ \t\r\n]*+)\z"
IS_TOMBSTONE = (
    f"(record_content IS NULL OR record_content RLIKE {literal(_TOMBSTONE_PATTERN)})"
)

# Both predicates evaluate to null for a record without an operation.
IS_DELETE = "(operation = 'd')"
IS_UPSERT = "(operation <> 'd')"
OPERATION_CLASS = f"IF({IS_UPSERT}, 'rcu', operation)"

# Orders a key's changes by source time, LSN and landing key, with nulls last.
_POSITION = f"array(coalesce(source_ts_ms, {LONG_MAX}), IF(lsn IS NULL, 1L, 0L), coalesce(lsn, 0), landing_key)"

# The source-assigned part of the position, which is identical across redeliveries.
SOURCE_POSITION = "slice(position, 1, 3)"


def _get_header(name: str, sql_type: str) -> str:
    return try_cast_text(text("metadata", "headers", name), sql_type)


def _payload_field(name: str, sql_type: str) -> str:
    return try_cast_text(text("payload", name), sql_type)


OPERATION = (
    f"coalesce({_get_header('__op', 'STRING')}, {_payload_field('__op', 'STRING')})"
)
_HEADER_TS_MS = _get_header("__source_ts_ms", "BIGINT")
_PAYLOAD_TS_MS = _payload_field("__source_ts_ms", "BIGINT")
_SOURCE_TS_MS = f"coalesce({valid_millis('header_ms')}, {valid_millis('inline_ms')})"


def decode(records: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Parse each record once and add its envelope fields.

    Adds the parsed ``metadata`` and ``payload``, then ``operation``,
    ``source_ts_ms``, ``source_time``, ``lsn`` and ``position``. Given a spec, also
    adds the typed key columns as ``spec.key_aliases``. Headers and the message key
    take precedence; the payload is the fallback where they are null.
    """
    envelope = evaluate_once(
        parse(records),
        operation=OPERATION,
        header_ms=_HEADER_TS_MS,
        inline_ms=_PAYLOAD_TS_MS,
        **(key_value_exprs(spec) if spec else {}),
    )
    with_source_fields = envelope.selectExpr(
        "*",
        f"{_SOURCE_TS_MS} AS source_ts_ms",
        f"coalesce({_get_header('__lsn', 'BIGINT')}, {_payload_field('__lsn', 'BIGINT')}) AS lsn",
    )
    return with_source_fields.selectExpr(
        "*", f"{from_millis('source_ts_ms')} AS source_time", f"{_POSITION} AS position"
    )


def with_source_time(records: DataFrame) -> DataFrame:
    """Add only ``source_ts_ms`` and ``source_time``, skipping payload parsing if the headers have a valid timestamp."""
    with_header_ts = evaluate_once(parse_metadata(records), header_ms=_HEADER_TS_MS)
    parsed = with_parsed_json(
        with_header_ts,
        payload=f"IF({valid_millis('header_ms')} IS NULL, record_content, NULL)",
    )
    return evaluate_once(parsed, inline_ms=_PAYLOAD_TS_MS).selectExpr(
        *records.columns,
        f"{_SOURCE_TS_MS} AS source_ts_ms",
        f"{from_millis(_SOURCE_TS_MS)} AS source_time",
    )


def parse_records_for_operation(records: DataFrame, op_code: str) -> DataFrame:
    """Return the parsed records for one operation, filtering on the header before parsing payloads."""
    candidates = parse_metadata(records).where(
        f"({_get_header('__op', 'STRING')} = {literal(op_code)}) IS NOT FALSE"
    )
    return with_parsed_json(candidates, payload="record_content").where(
        f"{OPERATION} = {literal(op_code)}"
    )


def parse(records: DataFrame) -> DataFrame:
    """Add only the parsed ``metadata`` and ``payload`` columns."""
    return with_parsed_json(
        records, metadata="record_metadata", payload="record_content"
    )


def parse_payload(records: DataFrame) -> DataFrame:
    """Add only ``payload``, to avoid reading the metadata."""
    return with_parsed_json(records, payload="record_content")


def parse_metadata(records: DataFrame) -> DataFrame:
    """Add only ``metadata``, to avoid reading the payload."""
    return with_parsed_json(records, metadata="record_metadata")


def with_record_time(parsed: DataFrame, only_if: str = "true") -> DataFrame:
    """Add ``record_time``, the message creation timestamp, for rows that satisfy ``only_if``."""
    create_time_ms = try_cast_text(text("metadata", "CreateTime"), "BIGINT")
    with_millis = parsed.selectExpr(
        "*", f"IF({only_if}, {create_time_ms}, NULL) AS record_time"
    )
    return with_millis.withColumn(
        "record_time", F.expr(from_millis(valid_millis("record_time")))
    )


def decode_change_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode the records and keep only the changes."""
    return decode(records, spec).where(is_change(spec))


def is_change(spec: TableSpec) -> str:
    """Return a predicate for whether a decoded record is a change. It never evaluates to null."""
    return (
        "("
        + " AND ".join(f"{name} IS NOT NULL" for name in ["payload", *spec.key_aliases])
        + ")"
    )


def key_value_exprs(spec: TableSpec) -> dict[str, str]:
    """Map each key alias to an expression that reads it from the message key, falling back to the payload.

    The payload field may use either the key column's name or its mapped spelling.
    """

    def key_expr(key: MappedColumn) -> str:
        candidate_columns = dict.fromkeys([key, spec.find(key.name) or key])
        return f"coalesce({message_key_expr(key)}, {', '.join(map(payload_value, candidate_columns))})"

    return dict(zip(spec.key_aliases, map(key_expr, spec.key_columns)))


def message_key_expr(column: MappedColumn) -> str:
    """Return an expression that reads a key column from the message key and casts it to the column's type."""
    return try_cast_text(text("metadata", "key", column.name), column.sql_type)


def payload_value(column: MappedColumn, payload: str = "payload") -> str:
    """Return an expression that reads a column from the payload by exact name and casts it to the column's type."""
    return try_cast_text(text(payload, column.name), column.sql_type)


def is_field_available(column: MappedColumn, payload: str = "payload") -> str:
    """Return a predicate for whether the payload field is present (JSON null counts) and is not the placeholder."""
    value = get_field(payload, column.name)
    return f"({value} IS NOT NULL AND NOT {is_placeholder_variant(value)})"


def build_typed_change_feed(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all non-tombstone records with their envelope fields and typed columns."""
    return select_with_target_names(
        with_record_time(decode(records.where(f"NOT {IS_TOMBSTONE}"), spec)),
        spec,
        "landing_key",
        "operation",
        f"{OPERATION_CLASS} AS operation_class",
        "source_ts_ms",
        "lsn",
        "record_time AS record_created_date",
        *spec.key_aliases,
        *((column, payload_value(column)) for column in spec.value_columns),
    )
