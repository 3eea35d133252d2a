"""Read-only access to the raw change records in the landing logs."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.sql import literal, lookup, quoted
from changeloom.sources.inputs import InputTables
from changeloom.sources.scratch import staged

LANDING_SCHEMA = "landing_key BIGINT, record_metadata STRING, record_content STRING, dw_created_date TIMESTAMP_NTZ"
LANDING_COLUMNS = (
    "landing_key",
    "record_metadata",
    "record_content",
    "dw_created_date",
)
JSON_COLUMNS = ("record_metadata", "record_content")
RECORD_SCHEMA = f"table_name STRING, {LANDING_SCHEMA}"

# Fallback key column for a dedicated log without landing_key; "{table}" is replaced with the table name.
KEY_COLUMN_SETTING = "spark.changeloom.landingKeyColumn"

# Returns the records for the given table names.
RecordReader = Callable[[Collection[str]], DataFrame]

_TABLE_PREFIX = "landing_"
_SHARED_LOG_NAME = "minor"


class LandingZone:
    """Reads change records, each tagged with its ``table_name``.

    Large sources have a dedicated log, ``landing_<table>``. All others share
    ``landing_minor``, where records for tables with a dedicated log are ignored.
    Column names are case-insensitive. Metadata and content may be STRING or VARIANT.
    """

    def __init__(self, inputs: InputTables):
        self._inputs = inputs
        self._types: dict[str, dict[str, str]] = {}

    def read(self, tables: Collection[str] | None = None) -> DataFrame:
        """Read the records for the given tables (all by default). Each log is scanned once."""
        return self._combine(self._inputs.read, tables)

    def stream(self, tables: Collection[str] | None = None) -> DataFrame:
        """Streaming equivalent of :meth:`read`."""
        return self._combine(self._inputs.stream, tables)

    def read_shared(self) -> DataFrame:
        """Read all records in the shared log."""
        return self._open(self._inputs.read, _SHARED_LOG_NAME)

    def stream_shared(self) -> DataFrame:
        """Streaming equivalent of :meth:`read_shared`."""
        return self._open(self._inputs.stream, _SHARED_LOG_NAME)

    def tables(self) -> list[str]:
        """List the tables that have a dedicated log or records in the shared log."""
        shared_table_rows = self.read_shared().select("table_name").distinct().collect()
        return sorted(
            {
                *self.tables_with_own_log(),
                *(row.table_name for row in shared_table_rows),
            }
        )

    def tables_with_own_log(self) -> list[str]:
        """List the tables that have a dedicated log."""
        return [
            name
            for name in self._inputs.names(_TABLE_PREFIX)
            if name != _SHARED_LOG_NAME
        ]

    def _combine(
        self, read_log: Callable[[str, str], DataFrame], tables: Collection[str] | None
    ) -> DataFrame:
        log_names = self._inputs.names(_TABLE_PREFIX)
        dedicated = [name for name in log_names if name != _SHARED_LOG_NAME]
        log_dfs = [
            self._open(read_log, name)
            for name in dedicated
            if tables is None or name in tables
        ]
        shared = sorted(set(tables or ()) - set(dedicated))
        if shared or not log_dfs or (tables is None and _SHARED_LOG_NAME in log_names):
            table_filter = (
                ~F.col("table_name").isin(dedicated)
                if tables is None
                else F.col("table_name").isin(shared)
            )
            log_dfs.append(self._open(read_log, _SHARED_LOG_NAME).where(table_filter))
        return reduce(DataFrame.union, log_dfs)

    def _open(self, read_log: Callable[[str, str], DataFrame], name: str) -> DataFrame:
        """Read one log and normalize its column names and types to ``RECORD_SCHEMA``."""
        types = self._types[name] = self._types.get(name) or self._inputs.column_types(
            _TABLE_PREFIX + name
        )
        key_column = "landing_key"
        if name != _SHARED_LOG_NAME and key_column not in types:
            fallback_key = self._inputs.spark.conf.get(
                KEY_COLUMN_SETTING, "{table}_landing_key"
            ).format(table=name)
            key_column = (
                quoted(fallback_key) if fallback_key.lower() in types else key_column
            )
        schema = (
            RECORD_SCHEMA if name == _SHARED_LOG_NAME else LANDING_SCHEMA
        ).replace("landing_key", key_column)
        exprs = [
            "table_name" if name == _SHARED_LOG_NAME else literal(name),
            key_column,
            *LANDING_COLUMNS[1:],
        ]
        for variant_column in (
            column for column in JSON_COLUMNS if types.get(column) == "variant"
        ):
            schema = schema.replace(
                f"{variant_column} STRING", f"{variant_column} VARIANT"
            )
            exprs[exprs.index(variant_column)] = f"to_json({variant_column})"
        aliased_exprs = (
            f"{expr} AS {column}"
            for expr, column in zip(exprs, ("table_name", *LANDING_COLUMNS))
        )
        return read_log(_TABLE_PREFIX + name, schema).selectExpr(*aliased_exprs)


@contextmanager
def divided_by_table(
    records: DataFrame, tables: Collection[str]
) -> Iterator[RecordReader]:
    """Stage records partitioned by table, so that each table's job scans only its own partition."""
    table_ids = {table: table_id for table_id, table in enumerate(tables)}
    indexed_df = records.selectExpr(
        "*", f"INT({lookup('table_name', table_ids)}) AS slot"
    )
    with staged(indexed_df, partition_by=["slot"]) as partitioned_df:
        yield lambda names: partitioned_df.where(
            F.col("slot").isin([table_ids[name] for name in names])
        ).drop("slot")
