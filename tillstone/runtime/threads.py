"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


class ActionPool(ThreadPoolExecutor):
    """A thread pool whose actions inherit the submitting thread's job group, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS, "tillstone")
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(action),
            *args,
            **kwargs,
        )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions concurrently and return their results in submission order."""
    with ActionPool(spark) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
