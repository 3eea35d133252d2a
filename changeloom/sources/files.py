"""Small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Stores a recent journal sequence number. Spark's readers ignore names that start with an underscore.
_HINT_FILE = "_latest.json"
_HINT_INTERVAL = 16


class Folder:
    """A path accessed through the Hadoop FileSystem API, which also supports HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def named(self, name: str) -> Folder:
        """Return the child path for an arbitrary name, escaping unsafe characters."""
        escaped_name = re.sub(
            r"^_|[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name
        )
        return self / (escaped_name or "-")

    def fresh(self, prefix: str) -> Folder:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def is_file(self) -> bool:
        """Return whether this path is a regular file. The path must exist."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file in this folder."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a single-line JSON file in place. The write is not atomic, so readers may see a partial file."""
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content, separators=(",", ":")).encode() + b"\n")
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a single-line JSON file. Never overwrites an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        (self / temp_name).move_to(self / name)

    def move_to(self, destination: Folder) -> None:
        """Rename this path to ``destination``, which must not already exist."""
        file_system, path = self._resolve()
        _, new_path = destination._resolve()
        if file_system.exists(new_path):
            raise FileExistsError(f"{destination.path} was written by another run")
        if not file_system.rename(path, new_path):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def _glob(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        matches = file_system.globStatus(path)
        return [] if matches is None else matches

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A uniquely named folder created by this run. Only temporary folders support deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, parent.fresh("stage").path)
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


class Journal:
    """An append-only log of numbered single-line JSON files. The latest entry holds the current state.

    Appends use optimistic concurrency: a writer claims the sequence number after the
    one it read, so a stale writer fails instead of overwriting a concurrent update.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest sequence number and content, or ``(0, None)``. Cost is independent of journal size."""
        sequence_number = self._some_recent_number()
        while (self._folder / _entry_name(sequence_number + 1)).exists():
            sequence_number += 1
        return sequence_number, self.entry(sequence_number) if sequence_number else None

    def entry(self, sequence_number: int) -> dict:
        """Read the entry with the given sequence number."""
        return self._folder.read_json(_entry_name(sequence_number))

    def append(self, previous_number: int, content: dict) -> None:
        """Append an entry with sequence number ``previous_number + 1``."""
        self._folder.publish_json(_entry_name(previous_number + 1), content)
        if (previous_number + 1) % _HINT_INTERVAL == 0:
            # The entry is already committed, so updating the hint is best effort.
            with suppress(Py4JJavaError):
                self._folder.write_json(_HINT_FILE, previous_number + 1)

    def _some_recent_number(self) -> int:
        """Return the hinted sequence number, which may lag. List entries only if the hint is missing or incomplete."""
        if (self._folder / _HINT_FILE).exists():
            with suppress(Py4JJavaError, ValueError):
                return self._folder.read_json(_HINT_FILE)
        name = self._folder.last_name("entry-*.json") or _entry_name(0)
        return int(name.removeprefix("entry-").removesuffix(".json"))


def _entry_name(sequence_number: int) -> str:
    return f"entry-{sequence_number:012d}.json"
