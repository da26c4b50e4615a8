"""Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4


def run_in_parallel[Item, Result](
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `action` to each item in parallel. The first failure cancels the rest and is raised."""
    sc, job_tag = spark.sparkContext, uuid4().hex

    def run_with_tag(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(run_with_tag), item)
            for item in items
        }
        try:
            for completed_future in as_completed(futures.values()):
                completed_future.result()
        finally:
            started_futures = [
                future for future in futures.values() if not future.cancel()
            ]
            while wait(started_futures, timeout=0.2).not_done:
                sc.cancelJobsWithTag(job_tag)
    return {item: future.result() for item, future in futures.items()}
