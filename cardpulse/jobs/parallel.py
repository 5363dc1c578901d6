"""Concurrent execution of independent Spark actions, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action(name)`` concurrently for each name. All calls finish before the first failure is raised."""
    # Each thread gets its own copy of the job's local properties, because Spark mutates them while a query runs.
    targets = {name: inheritable_thread_target(spark)(action) for name in names}
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(copy_context().run, target, name)
            for name, target in targets.items()
        }
    return {name: future.result() for name, future in futures.items()}
