"""Unpivot a typed table to long format, for reporting on columns that are only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.sql import literal
from changeloom.operators.logs import row_key
from changeloom.operators.naming import AliasedTarget
from changeloom.sources.frames import create_empty_df
from changeloom.tables import MappedColumn, TableSpec

_CELL_TYPE = "STRUCT<column_name: STRING, data_type: STRING, value_text: STRING, value_number: DOUBLE>"


def unpivot_to_cells(
    target: DataFrame, spec: TableSpec, columns: Sequence[MappedColumn]
) -> DataFrame:
    """Unpivot ``columns`` into one row per target row and column.

    DOUBLE values go in ``value_number`` and all other values in ``value_text``.
    """
    spec = spec.stored_as(target.schema)
    aliased = AliasedTarget.of(target, spec)

    def cell_expr(column: MappedColumn) -> str:
        value = aliased[spec.column(column.name)]
        value_fields = (
            f"NULL, {value}"
            if column.sql_type == "DOUBLE"
            else f"CAST({value} AS STRING), NULL"
        )
        return f"CAST(struct({literal(column.name)}, {literal(column.data_type)}, {value_fields}) AS {_CELL_TYPE})"

    return aliased.rows.selectExpr(
        f"{row_key(spec.key_aliases)} AS row_key",
        f"inline(CAST(array({', '.join(map(cell_expr, columns))}) AS ARRAY<{_CELL_TYPE}>))",
        f"{aliased['is_deleted']} AS is_deleted",
        f"{aliased['record_change_flag']} AS record_change_flag",
    )


def empty_cells(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of :func:`unpivot_to_cells`."""
    spec = TableSpec("", ("key",))
    return unpivot_to_cells(create_empty_df(spark, spec.target_schema()), spec, ())
