"""Escape Python values and column names for safe use in Spark SQL."""

import re
from collections.abc import Mapping
from datetime import date, datetime

LONG_MAX = 2**63 - 1


def literal(value: str | int | date | datetime) -> str:
    """Format a value as a SQL literal. Strings are escaped, so they may come from input data."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value}L"
    # Escape dollar signs to prevent Spark's ${...} variable substitution in names.
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value)
    return f"'{escaped}'"


def lookup(key: str, mapping: Mapping, default: str = "NULL") -> str:
    """Return SQL that looks up ``key`` in ``mapping``. A literal key is constant-folded, allowing filter pushdown."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {default} END" if mapping else default


def quoted(name: str) -> str:
    """Quote a column name for ``col`` or ``select`` so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
