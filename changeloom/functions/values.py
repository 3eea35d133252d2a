"""Convert JSON values to column values: placeholder handling, casting and type inference."""

from enum import IntFlag

from changeloom.functions.sql import literal

# Sentinel that the source connector sends in place of a large, unchanged value.
PLACEHOLDER = "__debezium_unavailable_value"

_NUMBER = r"-?\d+(\.\d+)?([eE][-+]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# Accepted string format for each type. A plain cast would also accept "yes", " 7" or "2025".
_TYPE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "DOUBLE": _NUMBER,
    "DECIMAL": _NUMBER,
    "BOOLEAN": r"true|false",
    "DATE": _DATE,
    "TIMESTAMP_NTZ": _DATE + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


class JsonKind(IntFlag):
    """The type of a JSON value, as a bit flag so that ``bit_or`` can aggregate the types seen in a field."""

    NULL = 1
    PLACEHOLDER = 2
    BOOLEAN = 4
    WHOLE = 8
    WIDE_WHOLE = 16
    FRACTION = 32
    STRING = 64
    NESTED = 128

    ANY_WHOLE = WHOLE | WIDE_WHOLE
    NUMBER = ANY_WHOLE | FRACTION
    VALUE = BOOLEAN | NUMBER | STRING | NESTED


def try_cast_text(text: str, sql_type: str) -> str:
    """Return SQL that casts a string to ``sql_type``. Type mismatches and the placeholder become null."""
    if sql_type == "STRING":
        return f"nullif({text}, '{PLACEHOLDER}')"
    if sql_type.startswith(("ARRAY", "MAP", "STRUCT")):
        return f"try_cast(try_parse_json({text}) AS {sql_type})"
    pattern = _TYPE_PATTERNS.get(sql_type.partition("(")[0])
    if pattern:
        anchored_pattern = literal(rf"\A(?:{pattern})\z")
        # Use null rather than an empty string for non-matches: each failed cast incurs the cost of an exception.
        text = f"get(regexp_extract_all({text}, {anchored_pattern}, 0), 0)"
    cast_expr = f"try_cast({text} AS {sql_type})"
    if sql_type == "DOUBLE":
        return f"IF(abs({cast_expr}) < DOUBLE('Infinity'), {cast_expr}, NULL)"
    return cast_expr


def is_placeholder(text: str) -> str:
    """Return a SQL predicate that checks for the unavailable-value placeholder. Never evaluates to null."""
    return f"({text} <=> '{PLACEHOLDER}')"


def is_type_mismatch(text: str, sql_type: str) -> str:
    """Return a SQL predicate for non-null, non-placeholder values that fail the cast. Never evaluates to null."""
    return f"({try_cast_text(text, sql_type)} IS NULL AND {text} IS NOT NULL AND NOT {is_placeholder(text)})"


def is_placeholder_variant(variant: str) -> str:
    """Return a SQL predicate for a placeholder VARIANT. Only strings cast to BINARY, so nothing else is serialized."""
    return f"(try_cast({variant} AS BINARY) <=> BINARY('{PLACEHOLDER}'))"


def get_json_kind(variant: str, schema: str) -> str:
    """Return SQL for the :class:`JsonKind` of a VARIANT, given its ``schema_of_variant``.

    Numbers with more than 38 digits are parsed as floating point, so they are classified as ``FRACTION``.
    """
    return f"""CASE
        WHEN {schema} = 'BIGINT' THEN {JsonKind.WHOLE:d}
        WHEN {schema} = 'STRING'
            THEN IF({is_placeholder(f"CAST({variant} AS STRING)")}, {JsonKind.PLACEHOLDER:d}, {JsonKind.STRING:d})
        WHEN {schema} = 'VOID' THEN {JsonKind.NULL:d}
        WHEN {schema} = 'BOOLEAN' THEN {JsonKind.BOOLEAN:d}
        WHEN {schema} LIKE 'OBJECT%' OR {schema} LIKE 'ARRAY%' THEN {JsonKind.NESTED:d}
        WHEN {schema} LIKE '%,0)'
            THEN IF(try_cast({variant} AS BIGINT) IS NULL, {JsonKind.WIDE_WHOLE:d}, {JsonKind.WHOLE:d})
        ELSE {JsonKind.FRACTION:d} END"""


def has_kind(kinds: str, mask: JsonKind) -> str:
    """Return a SQL predicate that checks whether any flag in ``mask`` is set in ``kinds``."""
    return f"({kinds} & {mask:d} <> 0)"


def infer_sql_type(kinds: str) -> str:
    """Return SQL that infers the narrowest column type compatible with all the given kinds."""

    def has_only(allowed: JsonKind) -> str:
        return f"NOT {has_kind(kinds, JsonKind.VALUE & ~allowed)}"

    return f"""CASE
        WHEN {has_only(JsonKind.STRING)} THEN 'STRING'
        WHEN {has_only(JsonKind.BOOLEAN)} THEN 'BOOLEAN'
        WHEN {has_only(JsonKind.WHOLE)} THEN 'BIGINT'
        WHEN {has_only(JsonKind.ANY_WHOLE)} THEN 'DECIMAL(38,0)'
        WHEN {has_only(JsonKind.NUMBER)} THEN 'DOUBLE'
        WHEN {has_only(JsonKind.NESTED)} THEN 'VARIANT'
        ELSE 'STRING' END"""
