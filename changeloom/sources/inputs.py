"""Input tables in the read-only data folder, with one ``<name>.parquet`` file or folder per table."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from changeloom.sources.files import Folder
from changeloom.sources.frames import create_empty_df

BATCH_BYTES_SETTING = "spark.changeloom.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 2**40

_SUFFIX = ".parquet"


class InputTables:
    """Reads tables by name with an explicit schema, avoiding a Spark job for schema inference."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def names(self, prefix: str) -> list[str]:
        """Return the table names that start with ``prefix``, with the prefix removed."""
        return [
            name[len(prefix) : -len(_SUFFIX)]
            for name in self.folder.names(f"{prefix}*{_SUFFIX}")
        ]

    def locate(self, name: str) -> Folder | None:
        """Return the table's location, or None if it does not exist. ``name`` may come from input data."""
        if "/" in name or ":" in name:
            return None
        location = self.folder / f"{name}{_SUFFIX}"
        return location if location.exists() else None

    def column_types(self, name: str) -> dict[str, str]:
        """Map lowercase column names to stored types. Empty if inference fails, deferring any error to the read."""
        location = self.locate(name)
        try:
            dtypes = self.spark.read.parquet(location.path).dtypes if location else []
        except (PySparkException, Py4JJavaError):
            dtypes = []
        return {column.lower(): data_type for column, data_type in dtypes}

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the table as of this call, or return an empty DataFrame if it does not exist yet."""
        location = self.locate(name)
        if location is None:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(location.path)

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        location = self.locate(name)
        if location is None:
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        # The file source accepts a folder or a glob pattern, but not a single file path.
        source = (
            self.folder / f"{{{name}}}{_SUFFIX}" if location.is_file() else location
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(source.path)
        )


class EmptyInputTables(InputTables):
    """An input source that treats every table as missing."""

    def locate(self, name: str) -> None:
        """Always return None."""
