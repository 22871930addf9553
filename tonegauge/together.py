"""Concurrent execution of independent job steps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` in a thread pool and return their results in input order.

    Cores left idle by one step's small stages can be used by the other steps.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
