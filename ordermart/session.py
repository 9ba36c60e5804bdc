"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed date partitions on write and skewed shuffle partitions in joins.
    "spark.sql.adaptive.enabled": "true",
    # Streaming state never expires, so keep it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single run overflows the default codegen cache, and streams reuse the generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 16


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster."""
    builder = SparkSession.builder.appName("ordermart")
    return builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Waits for all jobs to finish before raising the first failure, so no write is left running.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
