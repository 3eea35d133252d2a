"""Streaming jobs that write raw records to Parquet with exactly-once semantics."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changeloom.operators.decode import IS_TOMBSTONE
from changeloom.operators.delivery import MESSAGE_DIGEST
from changeloom.operators.discovery import LOAD_DATE
from changeloom.operators.grouping import aggregate_by
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import LANDING_COLUMNS, LANDING_SCHEMA, RECORD_SCHEMA
from changeloom.streaming.runner import StreamJob

# The salt is part of the state store key, so changing this requires a new stream.
_NUM_SALTS = 1024


class Deduplicator(StreamJob):
    """Drops redelivered messages from one table's landing stream, no matter how late they arrive.

    The state store holds a 32-byte digest per message instead of its content. Records are first
    deduplicated on a salted key, so a heavily repeated message does not cause task skew.
    """

    def __init__(self, lake: Lakehouse, table: str):
        super().__init__(lake, f"deduplicate_{table}")
        self.output = self.folder / "records"

    def read(self) -> DataFrame:
        """Return the deduplicated records written so far."""
        return self.lake.spark.read.schema(LANDING_SCHEMA).parquet(self.output.path)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        salted_df = source.selectExpr(
            *LANDING_COLUMNS,
            f"{MESSAGE_DIGEST} AS digest",
            f"pmod(xxhash64(landing_key), {_NUM_SALTS}) AS salt",
        )
        deduplicated_df = (
            salted_df.dropDuplicates(["digest", "salt"])
            .dropDuplicates(["digest"])
            .drop("digest", "salt")
        )
        return deduplicated_df.writeStream.format("parquet").option(
            "path", self.output.path
        )


class Router(StreamJob):
    """Partitions a multi-table stream into ``destination=LANDING/source=<table>/load_date=<date>`` directories.

    Records from unconfigured tables go to ``destination=UNCONFIGURED``.
    """

    def __init__(self, lake: Lakehouse, tables: Collection[str]):
        super().__init__(lake, "route_tables")
        self.output = self.folder / "records"
        self._tables = list(tables)

    def read(self) -> DataFrame:
        """Return the routed records. Reading from the sink root makes Spark list only files from committed batches."""
        schema = f"{RECORD_SCHEMA}, destination STRING, source STRING, load_date DATE"
        return self.lake.spark.read.schema(schema).parquet(self.output.path)

    def counts(self) -> DataFrame:
        """Return record counts, tombstone counts and landing key ranges per table, load date and destination."""
        return aggregate_by(
            self.read(),
            ["table_name", "load_date", "destination"],
            records="count(*)",
            tombstones=f"count_if({IS_TOMBSTONE})",
            min_landing_key="min(landing_key)",
            max_landing_key="max(landing_key)",
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        is_configured = F.col("table_name").isin(self._tables)
        partition_columns = {
            "destination": F.when(is_configured, "LANDING").otherwise("UNCONFIGURED"),
            "source": F.when(is_configured, F.col("table_name")).otherwise("holding"),
            "load_date": F.expr(LOAD_DATE),
        }
        writer = source.withColumns(partition_columns).writeStream.partitionBy(
            *partition_columns
        )
        return writer.format("parquet").option("path", self.output.path)
