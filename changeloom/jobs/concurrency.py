"""Submit Spark jobs for multiple tables concurrently so that small tables can use idle cores."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's Spark job group and are cancelled with it."""

    def __init__(self, spark: SparkSession, max_workers: int = 8):
        super().__init__(max_workers, thread_name_prefix="changeloom")
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        """Schedule ``job(*args, **kwargs)``."""
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )
