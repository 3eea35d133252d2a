"""Extract payload fields independently of the column mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.documents import get_object_fields
from changeloom.functions.sql import literal
from changeloom.functions.values import get_json_kind

# Payload fields that hold CDC metadata rather than row data.
SYSTEM_FIELDS = ("__op", "__deleted", "__source_ts_ms", "__lsn", "__table")
_SYSTEM_FIELDS_SQL = ", ".join(map(literal, SYSTEM_FIELDS))

IS_DATA_FIELD = f"column_name NOT IN ({_SYSTEM_FIELDS_SQL})"
FIELD_NAMES = f"array_except(map_keys({get_object_fields('payload')}), array({_SYSTEM_FIELDS_SQL}))"


def explode_fields(parsed: DataFrame, *passthrough: str) -> DataFrame:
    """Return one row per data field: the ``passthrough`` expressions, ``column_name`` and its VARIANT ``value``."""
    exploded = parsed.selectExpr(
        *passthrough, f"explode({get_object_fields('payload')}) AS (column_name, value)"
    )
    return exploded.where(IS_DATA_FIELD)


def with_value_kind(fields: DataFrame) -> DataFrame:
    """Add a ``kind`` column with the JSON kind of each exploded field's value."""
    with_schema = fields.selectExpr("*", "schema_of_variant(value) AS kind")
    return with_schema.withColumn("kind", F.expr(get_json_kind("value", "kind")))
