"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    A small job occupies a single core, so running several at once improves utilization. Jobs
    inherit the caller's job group and tags. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item via :func:`run_concurrently`; return results keyed by item."""
    actions = {item: partial(action, item) for item in items}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))
