"""SparkSession utilities: session creation, configured size limits and concurrent job execution."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.deedlake.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.deedlake.maxBroadcastRows"

_SETTINGS_LOCK = threading.RLock()


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for one group in a task. Larger groups are split to mitigate skew."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a lookup table. Long strings count as extra rows."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to use every core and keep tasks within ``max_group_rows``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / max_group_rows(spark))
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a SparkSession for the CLI. The library also works with any existing session."""
    defaults = {
        "spark.app.name": "deedlake",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A refresh compiles a few hundred small stages, exceeding the default codegen cache size.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column expression dominates planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session config, restoring previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
    return [future.result() for future in futures]
