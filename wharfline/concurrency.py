"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure. Each
    thread inherits the caller's job group and scheduler pool.
    """
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(with_local_properties(action)) for action in actions]
    return [future.result() for future in futures]
