"""Run independent Spark jobs in parallel so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on each item and return the results in input order. All jobs finish before any error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def reason(error: Exception) -> str:
    """Format an exception as a single log line, truncating the message since Spark appends a stack trace."""
    return f"{type(error).__name__}: {' '.join(str(error).strip().splitlines()[:2])}"
