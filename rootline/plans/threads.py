"""Concurrent execution of independent Spark jobs, so that small jobs do not block each other."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run the functions in threads with the caller's job group and context, and return their results.

    All functions finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
    return [future.result() for future in futures]
