"""Convert between a table's column names and the positional aliases used by operators.

Source names can contain any character and can collide with an internal column
such as ``operation``, so they are aliased on input and restored on output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeloom.tables import MappedColumn, TableSpec


@dataclass(frozen=True)
class AliasedTarget:
    """A target table with positional column aliases that cannot collide with a batch's columns."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def of(cls, target_df: DataFrame, spec: TableSpec) -> AliasedTarget:
        """Alias the columns by position, then add the key aliases and the ``stored`` flag."""
        aliased = cls(
            target_df.toDF(
                *(f"old_{index}" for index in range(len(target_df.columns)))
            ),
            target_df.columns,
        )
        key_exprs = (
            f"{aliased[column]} AS {alias}"
            for alias, column in zip(spec.key_aliases, spec.key_columns)
        )
        return cls(
            aliased.rows.selectExpr("*", *key_exprs, "true AS stored"),
            target_df.columns,
        )

    def __getitem__(self, column: MappedColumn | str) -> str:
        """Return the alias of a mapped or audit column in ``rows``."""
        return f"old_{self.names.index(column if isinstance(column, str) else column.stored.name)}"

    def named(self, rows: DataFrame, /, **exprs: str) -> DataFrame:
        """Restore the target's column names on a derived DataFrame. ``exprs`` replace or add columns."""
        exprs = {name: self[name] for name in self.names} | exprs
        return rows.selectExpr(*exprs.values()).toDF(*exprs)


def select_with_target_names(
    df: DataFrame, spec: TableSpec, *columns: str | tuple[MappedColumn, str]
) -> DataFrame:
    """Select expressions, renaming key aliases and ``(column, value)`` pairs to their target column names."""
    key_names = {
        alias: column.stored.name
        for alias, column in zip(spec.key_aliases, spec.key_columns)
    }
    selected_df = df.selectExpr(
        *(
            entry if isinstance(entry, str) else f"{entry[1]} AS value"
            for entry in columns
        )
    )
    target_names = (
        key_names.get(name, name) if isinstance(entry, str) else entry[0].stored.name
        for entry, name in zip(columns, selected_df.columns)
    )
    return selected_df.toDF(*target_names)
