"""SparkSession defaults and helpers for these jobs. The library also works with any other session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Fail the job on invalid casts and overflows instead of silently producing nulls.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions (best-selling items, flagship stores) even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job overflows the default codegen cache, and evicted classes must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files as soon as each job ends. Use for blocks where every step materializes its result."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Call ``func`` on a small number of items, one thread each, so their Spark jobs run concurrently.

    Each thread inherits its own copy of the caller's job group and tags, so cancellation propagates to its jobs.
    """
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
