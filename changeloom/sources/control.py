"""Read and write the control table, which stores each synced table's primary keys and mapped columns."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from changeloom.sources.files import Folder, Journal
from changeloom.sources.frames import create_local_df
from changeloom.sources.inputs import InputTables
from changeloom.tables import MappedColumn, TableSpec, split_names

CONTROL_SCHEMA = """table_name STRING, primary_keys STRING,
    mapped_columns ARRAY<STRUCT<column_name: STRING, data_type: STRING>>,
    created_at TIMESTAMP_NTZ, created_by STRING, updated_at TIMESTAMP_NTZ, updated_by STRING"""


@dataclass(frozen=True)
class ControlTable:
    """The ``ddl_control`` input table merged with later journal writes, which take precedence.

    It is a small configuration table with one row per table, so it is read in full.
    """

    inputs: InputTables
    folder: Folder

    def row(self, table: str) -> dict | None:
        """Return a table's current control row, including its audit columns."""
        _, journal_row = Journal(self.folder.named(table)).latest()
        return journal_row or self._inherited.get(table)

    def rows(self) -> list[dict]:
        """Return the current control row for every table."""
        journal_rows = (
            Journal(self.folder / name).latest()[1] for name in self.folder.names("*")
        )
        return list(
            {
                **self._inherited,
                **{row["table_name"]: row for row in journal_rows if row},
            }.values()
        )

    def lookup(self, table: str) -> TableSpec | None:
        """Return a table's spec, or ``None`` if it has no control row."""
        row = self.row(table)
        return row and _row_to_spec(row)

    def specs(self) -> list[TableSpec]:
        """Return the spec of every table that has a control row."""
        return [_row_to_spec(row) for row in self.rows()]

    def save(self, spec: TableSpec, timestamp: datetime) -> None:
        """Upsert a table's control row, recording the timestamp and user in its audit columns."""
        journal = Journal(self.folder.named(spec.name))
        entry_number, journal_row = journal.latest()
        previous_row = journal_row or self._inherited.get(spec.name)
        user = self.inputs.spark.sparkContext.sparkUser()
        row = {
            "table_name": spec.name,
            "primary_keys": ", ".join(spec.keys),
            "mapped_columns": [
                {"column_name": column.name, "data_type": column.data_type}
                for column in spec.columns
            ],
            "created_at": str(
                previous_row["created_at"] if previous_row else timestamp
            ),
            "created_by": previous_row["created_by"] if previous_row else user,
            "updated_at": str(timestamp) if previous_row else None,
            "updated_by": user if previous_row else None,
        }
        journal.append(entry_number, row)

    @cached_property
    def _inherited(self) -> dict[str, dict]:
        rows = self.inputs.read("ddl_control", CONTROL_SCHEMA).collect()
        return {row.table_name: row.asDict(recursive=True) for row in rows}


def mapped_columns(spark: SparkSession, specs: Collection[TableSpec]) -> DataFrame:
    """Return one row per table and mapped column, with its declared and stored types."""
    rows = (
        {
            "table_name": spec.name,
            "column_name": column.name,
            "data_type": column.data_type,
            "sql_type": column.sql_type,
        }
        for spec in specs
        for column in spec.columns
    )
    return create_local_df(
        spark,
        rows,
        "table_name STRING, column_name STRING, data_type STRING, sql_type STRING",
    )


def _row_to_spec(row: Mapping) -> TableSpec:
    entries = [
        entry
        for entry in row["mapped_columns"] or ()
        if entry and entry["column_name"] is not None
    ]
    columns = (
        MappedColumn.of(entry["column_name"], entry["data_type"]) for entry in entries
    )
    return TableSpec(row["table_name"], split_names(row["primary_keys"])).with_columns(
        columns
    )
