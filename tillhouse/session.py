"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

import contextvars
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A run exceeds Spark's default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, a streaming query recompiles all its code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}

# ParallelGC suits batch jobs, which favor throughput over short pauses. Without its native library,
# Hadoop spawns a process for each local file it creates; vfork makes that cheaper on Linux.
_LOCAL_MODE_DEFAULTS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC"
    + (" -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "")
}

_conf_override_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. `master` defaults to spark-submit's value.

    Shuffle partitions and memory depend on the cluster and are left to its configuration. The
    jobs produce the same results in any other session.
    """
    defaults = _DEFAULTS | (
        _LOCAL_MODE_DEFAULTS if master and _is_local_master(master) else {}
    )
    builder = SparkSession.builder.appName("tillhouse").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the user has already set.

    Overrides are reference-counted across threads and unset when the last context exits.
    """
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to a few items concurrently, so that their Spark jobs share the cluster.

    Waits for all actions to finish before raising the first failure, so no writes are still in
    flight when the caller retries.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent actions concurrently; see `map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
