"""Helpers for building a Spark session or working with an externally created one."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options do not affect results. A join broadcasts a side only once it is known to be
# small; otherwise it shuffles and splits skewed partitions.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Every micro-batch of a stream plans the same few queries and leaves checkpoint files behind.
STARTUP_OPTIONS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Threads share a session, so one must not unset the options that another is about to use.
_OPTIONS_LOCK = RLock()


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, leaving master, memory, jars and storage credentials to `spark-submit`."""
    config = {**STARTUP_OPTIONS, **(options or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    set_if_unset(spark, SQL_DEFAULTS)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def set_if_unset(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    return unset_keys


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `options` that are not already set on the session."""
    with _OPTIONS_LOCK:
        applied_keys = set_if_unset(spark, options)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run `job` concurrently for each argument, so small jobs use capacity large ones leave idle.

    All jobs run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
    return [future.result() for future in futures]
