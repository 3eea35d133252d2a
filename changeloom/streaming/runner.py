"""Base class for checkpointed streaming jobs."""

from abc import ABC, abstractmethod
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeloom.operators.logs import TableLogs
from changeloom.sources.lakehouse import Lakehouse

TEN_MINUTES = "10 minutes"


class StreamJob(ABC):
    """A named streaming job that stores its checkpoint and outputs in one lakehouse directory."""

    def __init__(self, lake: Lakehouse, name: str):
        self.lake = lake
        self.folder = (lake.state / "streams").named(name)
        self._progress = self.folder / "progress"

    def start(
        self, source: DataFrame | TableLogs, interval: str | None = TEN_MINUTES
    ) -> StreamingQuery:
        """Process ``source`` every ``interval``. If ``interval`` is None, process the available data and stop."""
        writer = self._writer(source).option("checkpointLocation", self._progress.path)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def drain(self, source: DataFrame | TableLogs) -> None:
        """Process all data that has arrived since the last run, blocking until the query terminates."""
        self.start(source, interval=None).awaitTermination()

    def finished_batches(self) -> int:
        """Return the number of batches committed to the checkpoint."""
        return (
            max(map(int, (self._progress / "commits").names("[0-9]*")), default=-1) + 1
        )

    def await_batch(self, query: StreamingQuery, batch_id: int) -> None:
        """Block until the running query commits ``batch_id``. The batch's input must already be available."""
        while self.finished_batches() <= batch_id:
            query.processAllAvailable()
            if not query.isActive:
                raise InterruptedError(
                    f"the stream was stopped before batch {batch_id}"
                )

    @abstractmethod
    def _writer(self, source: DataFrame | TableLogs) -> DataStreamWriter:
        """Transform ``source`` and return a writer configured with the job's sink."""

    def _identity(self) -> str:
        """Return the stream ID that scopes batch IDs. It is stored in the checkpoint, so both reset together."""
        if not (self._progress / "identity.json").exists():
            self._progress.publish_json("identity.json", uuid4().hex)
        return self._progress.read_json("identity.json")
