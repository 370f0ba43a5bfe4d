"""Helpers for running job steps and reporting their success or failure to the caller."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger("quillmeter")


class JobFailed(RuntimeError):
    """Raised when a job step fails. Subsequent steps are not run."""

    def __init__(self, job: str, step: str, cause: Exception):
        super().__init__(f"{job} failed in step '{step}': {cause}")
        self.job = job
        self.step = step


@dataclass
class JobRun:
    """A record of completed steps and their durations in seconds, returned by a successful job."""

    job: str
    seconds: dict[str, float] = field(default_factory=dict)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Run the enclosed block as a timed step, wrapping any exception in `JobFailed`."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            raise JobFailed(self.job, name, error) from error
        self.seconds[name] = time.monotonic() - start_time
        log.info("%s: step '%s' took %.1f s", self.job, name, self.seconds[name])


def run_concurrently(
    spark: SparkSession, action: Callable[[str], object], names: Iterable[str]
) -> None:
    """Run an independent Spark action for each name concurrently and wait for all to finish."""
    with ThreadPoolExecutor() as pool:
        # Wrap each action separately so that it gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    for future in futures:
        future.result()
