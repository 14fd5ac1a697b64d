"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12

Result = TypeVar("Result")


class ConcurrentJobsError(RuntimeError):
    """Raised when one or more concurrent jobs fail. ``failures`` maps each failed job's name to its exception."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run jobs in a thread pool so small tables do not queue behind large ones, and return the results by name.

    A failing job does not interrupt the others; all failures are raised together once every job has finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise ConcurrentJobsError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run a job's unnamed steps with :func:`run_concurrently` and return the results in argument order."""
    return list(
        run_concurrently(
            spark,
            {f"step {number}": step for number, step in enumerate(steps, start=1)},
        ).values()
    )
