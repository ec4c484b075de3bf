"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group and tags. All actions finish before this function
    returns or raises.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def beside(spark: SparkSession, action: Callable[[], T]) -> Iterator[Callable[[], T]]:
    """Run an action in a background thread and yield a callable that waits for its result.

    The action inherits the caller's job group and tags, and finishes before the context exits.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future.result
    future.result()
