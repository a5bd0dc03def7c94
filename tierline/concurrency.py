"""Submit independent Spark jobs concurrently so that small jobs do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group, scheduler pool and tags.
    """
    with ThreadPoolExecutor(workers) as pool:
        # Wrap once per item: threads sharing one set of local properties would misattribute their jobs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
