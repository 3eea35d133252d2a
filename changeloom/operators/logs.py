"""Combine the change logs of tables with different primary keys into one DataFrame."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from changeloom.operators.decode import decode
from changeloom.tables import TableSpec

# One (spec, DataFrame) pair per table.
TableLogs = Sequence[tuple[TableSpec, DataFrame]]


def decode_all(logs: TableLogs) -> DataFrame:
    """Decode and union the records of all tables, replacing their key columns with :func:`key_label_exprs`."""

    def decode_table(spec: TableSpec, records: DataFrame) -> DataFrame:
        return decode(records, spec).selectExpr(
            f"* EXCEPT ({', '.join(spec.key_aliases)})", *key_label_exprs(spec)
        )

    return transform_and_union(logs, decode_table)


def key_label_exprs(spec: TableSpec) -> list[str]:
    """Build two string expressions from the key aliases, both null if any key column is null.

    ``row_key`` is human-readable. ``row_id`` uniquely identifies a key within a table,
    even if its values contain the separator.
    """
    encoded_parts = [
        f"hex({alias})" if column.sql_type == "STRING" else alias
        for alias, column in zip(spec.key_aliases, spec.key_columns)
    ]
    return [
        f"{row_key(spec.key_aliases)} AS row_key",
        f"{row_key(encoded_parts)} AS row_id",
    ]


def decode_all_changes(logs: TableLogs) -> DataFrame:
    """Return the change records from :func:`decode_all`: those with a payload and a complete key."""
    return decode_all(logs).where("payload IS NOT NULL AND row_id IS NOT NULL")


def transform_and_union(
    logs: TableLogs, transform: Callable[[TableSpec, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each table's spec and DataFrame, then union the results by name."""
    return reduce(DataFrame.unionByName, (transform(spec, df) for spec, df in logs))


def row_key(values: Sequence[str]) -> str:
    """Build an expression that joins key values with ``|``, or is null if any value is null."""
    return (
        "concat(" + ", '|', ".join(f"CAST({value} AS STRING)" for value in values) + ")"
    )
