"""Independent Spark actions side by side, so that one job's tail does not idle the cluster."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all the actions to their end, then return their results or raise the first error.

    They inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Remember the result of a method without arguments. Threads that ask meanwhile wait for it."""

    @wraps(method)
    def remembered(self) -> Result:
        lock, results = vars(self).setdefault(
            f"{method.__name__}_result", (threading.Lock(), [])
        )
        with lock:
            if not results:
                results.append(method(self))
        return results[0]

    return remembered
