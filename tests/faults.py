"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

_POLL_SECONDS = 0.02


@contextmanager
def losing_executors(spark: SparkSession, pause_seconds: float = 0.5) -> Iterator[None]:
    """Repeatedly drop all shuffle output and cached blocks while jobs are running.

    Each fault is delayed until the jobs affected by the previous one end, so every job can finish.
    """
    done = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        fault_count_future = pool.submit(
            _inject_faults, spark.sparkContext, done, pause_seconds
        )
        try:
            yield
        finally:
            done.set()
    assert fault_count_future.result() > 0


def _inject_faults(
    context: SparkContext, done: threading.Event, pause_seconds: float
) -> int:
    spark_env = context._jsc.sc().env()
    affected_jobs = set()
    n_faults = 0
    while not done.wait(_POLL_SECONDS):
        active_jobs = set(context.statusTracker().getActiveJobsIds())
        if active_jobs and active_jobs.isdisjoint(affected_jobs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in context._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            affected_jobs = active_jobs
            n_faults = n_faults + 1
            done.wait(pause_seconds)
    return n_faults
