"""What a typed table looks like: its keys, mapped columns and audit columns."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEFAULT_SCHEMA = "IMPORT"

# A delete only applies to a row whose value in this column is older than the delete.
DELETE_GUARD_COLUMN = "chgts"

AUDIT_FIELDS = (
    StructField("dw_created_date", TimestampNTZType()),
    StructField("dw_updated_date", TimestampNTZType()),
    StructField("dw_deleted_date", TimestampNTZType()),
    StructField("is_deleted", BooleanType()),
    StructField("record_change_flag", StringType()),
)
_AUDIT_NAMES = frozenset(field.name.upper() for field in AUDIT_FIELDS)

# How each mapped type is stored. Nested values are kept as compact JSON text.
_STORAGE_TYPES = {
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "STRING": StringType(),
    "VARIANT": StringType(),
}


def _storage_type(data_type: str) -> DataType | None:
    spelling = data_type.upper().replace(" ", "")
    if decimal := re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", spelling):
        precision, scale = map(int, decimal.groups())
        return (
            DecimalType(precision, scale) if max(scale, 1) <= precision <= 38 else None
        )
    return _STORAGE_TYPES.get(spelling)


@dataclass(frozen=True)
class MappedColumn:
    """A payload field, in the source's spelling, and the target column that it fills."""

    name: str
    data_type: str
    stored: StructField

    @classmethod
    def of(cls, name: str, data_type: str | None = None) -> MappedColumn:
        """Map a field to a column of the same name. A missing or unknown type is STRING.

        A field named like an audit column is stored with the prefix ``source_``.
        """
        if data_type is None or _storage_type(data_type) is None:
            data_type = "STRING"
        stored_name = f"source_{name}" if name.upper() in _AUDIT_NAMES else name
        return cls(name, data_type, StructField(stored_name, _storage_type(data_type)))

    @property
    def sql_type(self) -> str:
        """The stored type, as SQL."""
        family, bracket, members = self.stored.dataType.simpleString().partition("<")
        return family.upper() + bracket + members


@dataclass(frozen=True)
class TableSpec:
    """A table's key names and mapped columns. Names match each other ignoring case."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[MappedColumn, ...] = ()

    @classmethod
    def of(cls, name: str, keys: Iterable[str], columns: dict[str, str]) -> TableSpec:
        """Declare a table from a ``{field name: type}`` mapping."""
        return cls(name, tuple(keys)).with_columns(
            MappedColumn.of(*entry) for entry in columns.items()
        )

    def with_columns(self, columns: Iterable[MappedColumn]) -> TableSpec:
        """Append the columns that are not mapped yet."""
        return replace(self, columns=_deduplicate_by_name([*self.columns, *columns]))

    def find(self, name: str) -> MappedColumn | None:
        """The mapped column of that name in any case."""
        return self._by_name.get(name.upper())

    def column(self, name: str) -> MappedColumn:
        """Like :meth:`find`, for a column that must exist."""
        if found := self.find(name):
            return found
        raise KeyError(f"{self.name} has no mapped column {name}")

    def is_key(self, name: str) -> bool:
        """Whether the name is a key column's, in any case."""
        return any(name.upper() == key.upper() for key in self.keys)

    @cached_property
    def key_columns(self) -> tuple[MappedColumn, ...]:
        """The key columns, spelled as in the message key. An unmapped key is STRING."""
        return _deduplicate_by_name(
            replace(self.find(key) or MappedColumn.of(key), name=key)
            for key in self.keys
        )

    @cached_property
    def value_columns(self) -> tuple[MappedColumn, ...]:
        """The mapped columns outside the key."""
        return tuple(column for column in self.columns if not self.is_key(column.name))

    @property
    def stored_keys(self) -> list[str]:
        """What the target calls the key columns."""
        return [column.stored.name for column in self.key_columns]

    @property
    def key_aliases(self) -> list[str]:
        """What operators call the key columns. Source names could clash with their own."""
        return [f"key_{index}" for index in range(len(self.key_columns))]

    def target_schema(self, stored: StructType | None = None) -> StructType:
        """The stored business columns, then those they lack, then the audit columns."""
        fields = [
            field for field in stored or () if field.name.upper() not in _AUDIT_NAMES
        ]
        fields += [column.stored for column in (*self.columns, *self.key_columns)]
        return StructType([*_deduplicate_by_name(fields), *AUDIT_FIELDS])

    def stored_as(self, schema: StructType) -> TableSpec:
        """Adopt the spelling and type of the columns that a target already has."""
        fields = {field.name.upper(): field for field in schema}
        columns = self.with_columns(self.key_columns).columns
        return replace(
            self,
            columns=tuple(
                replace(
                    column, stored=fields.get(column.stored.name.upper(), column.stored)
                )
                for column in columns
            ),
        )

    @cached_property
    def _by_name(self) -> dict[str, MappedColumn]:
        return {column.name.upper(): column for column in self.columns}


def split_names(names: str) -> tuple[str, ...]:
    """The non-empty, trimmed entries of a comma-separated list."""
    return tuple(name for entry in names.split(",") if (name := entry.strip(" ")))


def _deduplicate_by_name(named: Iterable) -> tuple:
    first = {}
    for item in named:
        first.setdefault(item.name.upper(), item)
    return tuple(first.values())
