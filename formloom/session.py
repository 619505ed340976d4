"""SparkSession setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

# The settings below don't affect results; they only improve performance or robustness.
STARTUP_CONF = {
    # An export generates several hundred classes, many of them shared between its forms.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Query plans contain sampled patient IDs and visit dates, which the Spark UI would expose to anyone who can reach it.
    "spark.ui.enabled": "false",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile longer methods, so wider stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "formloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``conf``, plus any recommended settings not set by ``conf`` or the cluster."""
    startup_conf = {**STARTUP_CONF, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=startup_conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key not in startup_conf and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently, so that one job's straggler tasks don't leave the cluster idle."""

    def inherit_local_properties(job: Callable[[], T]) -> Callable[[], T]:
        # Each call copies the caller's local properties. Jobs sharing a copy would pick up each other's IDs and tags.
        return inheritable_thread_target(spark)(job)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_local_properties(job))
            for name, job in jobs.items()
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
