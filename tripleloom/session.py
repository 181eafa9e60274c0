"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; every job also runs in an externally created session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join, avoiding the sort, when every build-side partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical codegen stages reuse one compiled class, regardless of position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Dump lines compress tenfold, so a small file is more work than its size suggests.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    name: str = "tripleloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override defaults; the caller sets master and memory."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in _DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _DEFAULT_SETTINGS[key])
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with `settings` applied, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Waits for all jobs to finish before returning or raising.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
