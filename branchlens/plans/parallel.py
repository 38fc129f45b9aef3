"""Run independent Spark jobs concurrently, so that one job's straggler tasks do not delay the next."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Call ``job`` on each item in a separate thread. All calls finish before the first exception is re-raised."""
    with ThreadPoolExecutor(max(len(items), 1)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
