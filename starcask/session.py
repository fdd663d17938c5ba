"""Spark session configuration for the warehouse jobs, and concurrent job execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few partition values, so a task can keep a file open for each and skip the sort.
    MAX_CONCURRENT_WRITERS_KEY: "16",
}

_default_ref_counts = Counter()
_default_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName("starcask").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=settings or {}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_default(spark: SparkSession, key: str) -> Iterator[None]:
    """Apply one of the `SQL_DEFAULTS` if it is unset, until the last thread exits the context."""
    ref_key = spark, key
    with _default_lock:
        if (
            uses_default := ref_key in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, SQL_DEFAULTS[key])
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    keys = "adaptive.coalescePartitions.initialPartitionNum", "shuffle.partitions"
    configured = (spark.conf.get(f"spark.sql.{key}", None) for key in keys)
    return int(next(filter(None, configured), spark.sparkContext.defaultParallelism))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent jobs concurrently, so that small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
