"""SparkSession setup for the CLI and general session utilities."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings speed up runs and limit checkpoint storage without affecting results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A task can sort or repeatedly aggregate this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 500_000

_MAX_TASKS = 32_768
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_ADAPTIVE_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Settings are session-wide, so threads hold this lock while overriding them to open files.
_OPENING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_TASKS, None) is None:
        spark.conf.set(_SHUFFLE_TASKS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session uses a local master."""
    return spark.sparkContext.master.startswith("local")


def heap_per_task(spark: SparkSession) -> int:
    """Return heap bytes per running task, assuming four cores per executor if not configured."""
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.partition("[")[0] == "local":
        heap = conf.get("spark.driver.memory", "1g")
        cores = sc.defaultParallelism
    else:
        heap = conf.get("spark.executor.memory", "1g")
        cores = int(conf.get("spark.executor.cores", "4"))
    size, unit = re.match(r"\s*(\d+)([bkmgtp]?)", heap.lower()).groups()
    return int(size) * 1024 ** "bkmgtp".index(unit or "m") // cores


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, preferring the AQE initial count if set."""
    return int(
        spark.conf.get(_ADAPTIVE_SHUFFLE_TASKS, None) or spark.conf.get(_SHUFFLE_TASKS)
    )


def estimate_partitions(spark: SparkSession, rows: float) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK``, never below ``shuffle_partitions``."""
    return max(
        shuffle_partitions(spark), min(math.ceil(rows / ROWS_PER_TASK), _MAX_TASKS)
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing parallelism to one task per core within a ``with`` block.

    By default Spark starts a task per path, which takes far longer than the listing itself. A file
    stream keeps listing files while it runs, so await its termination inside the block.
    """
    return temporary_settings(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    )


@contextmanager
def opening_files(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Apply ``batched_listing`` and ``settings`` under a lock to open a table or start a stream."""
    with _OPENING_LOCK, batched_listing(spark), temporary_settings(
        spark, settings or {}
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs share the cluster.

    Results are returned in argument order. Exceptions propagate after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
