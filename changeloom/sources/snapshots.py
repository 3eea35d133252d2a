"""Parquet table snapshots, each consisting of a schema and a set of data folders.

Parquet does not support in-place updates, so keyed tables are hash-bucketed by key, with one folder per bucket.
Updates are copy-on-write: a new version rewrites the buckets affected by a batch and reuses the rest unread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeloom.functions.sql import quoted
from changeloom.sources.files import Folder
from changeloom.sources.frames import create_empty_df
from changeloom.sources.scratch import staged

# Number of buckets for a newly written table. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.changeloom.buckets"


@dataclass(frozen=True)
class Snapshot:
    """A table version. Columns missing from a data file are read as null.

    ``folders`` maps each path to its bucket ID, or to None if the folder is unbucketed and may hold any key.
    """

    spark: SparkSession
    schema: StructType
    folders: dict[str, int | None] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    buckets: int = 0

    @classmethod
    def adopt(cls, location: Folder) -> Snapshot:
        """Create a snapshot of a plain Parquet table without modifying it. The first update copies it into buckets."""
        return cls(
            location.spark,
            location.spark.read.parquet(location.path).schema,
            {location.path: None},
        )

    @classmethod
    def from_json(cls, spark: SparkSession, manifest: dict) -> Snapshot:
        """Deserialize a snapshot from the output of :meth:`to_json`."""
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark,
            schema,
            manifest["folders"],
            tuple(manifest["keys"]),
            manifest["buckets"],
        )

    def to_json(self) -> dict:
        """Return the schema and layout as a JSON-serializable manifest."""
        return {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "keys": self.keys,
            "buckets": self.buckets,
        }

    def read(self) -> DataFrame:
        """Read the rows in this snapshot."""
        if not self.folders:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(*self.folders)
        return (
            df
            if df.columns == self.schema.names
            else df.select(*map(quoted, self.schema.names))
        )

    def with_schema(self, schema: StructType) -> Snapshot:
        """Return a copy with a wider schema. No data is rewritten."""
        return replace(self, schema=schema)

    def emptied(self) -> Snapshot:
        """Return an empty snapshot with the same schema and layout."""
        return replace(self, folders={})

    def bucketed_by(self, keys: Iterable[str], buckets: int | None = None) -> Snapshot:
        """Return a snapshot that buckets future writes by ``keys``, keeping the existing bucket count by default."""
        keys = tuple(keys)
        buckets = buckets or self.buckets
        if (keys, buckets) == (self.keys, self.buckets):
            return self
        buckets = buckets or int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )
        return replace(
            self, folders=dict.fromkeys(self.folders), keys=keys, buckets=buckets
        )

    @contextmanager
    def touched_by(
        self, changes_df: DataFrame, keys: Sequence[str]
    ) -> Iterator[tuple[DataFrame, Snapshot, Snapshot]]:
        """Stage ``changes_df`` and yield it with snapshots of the affected and unaffected buckets.

        Bucket IDs are computed from ``keys`` during the staging write, so the table itself is not scanned.
        """
        observation = Observation()
        with staged(
            changes_df.observe(
                observation, F.collect_set(self._bucket(keys)).alias("buckets")
            )
        ) as staged_df:
            affected_buckets = (
                {*observation.get["buckets"], None}
                if observation.get["buckets"]
                else set()
            )
            affected = {
                path: bucket
                for path, bucket in self.folders.items()
                if bucket in affected_buckets
            }
            unaffected = {
                path: bucket
                for path, bucket in self.folders.items()
                if bucket not in affected_buckets
            }
            yield staged_df, replace(self, folders=affected), replace(
                self, folders=unaffected
            )

    def gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rebalance rows by bucket to reduce the number of output files. Spark splits oversized buckets."""
        bucket_column = _unique_column_name(df)
        return (
            df.withColumn(bucket_column, self._bucket(keys))
            .hint("rebalance", bucket_column)
            .drop(bucket_column)
        )

    def plus(
        self, df: DataFrame, table_folder: Folder, gathered: bool = False
    ) -> Snapshot:
        """Write ``df`` and return a snapshot that includes it. Set ``gathered`` if :meth:`gather` was already applied."""
        folder = table_folder.fresh("data")
        keys = list(map(quoted, self.keys))
        if not keys:
            df.write.parquet(folder.path)
            return replace(self, folders={**self.folders, folder.path: None})
        bucket_column = _unique_column_name(df)
        df = df if gathered else self.gather(df, keys)
        df.withColumn(bucket_column, self._bucket(keys)).write.parquet(
            folder.path, partitionBy=bucket_column
        )
        written = {
            (folder / child).path: int(child.partition("=")[2])
            for child in folder.names(f"{bucket_column}=*")
        }
        return replace(self, folders=self.folders | written)

    def _bucket(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets))


def _unique_column_name(df: DataFrame) -> str:
    name = "bucket"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
