"""Required Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of rows per group in a single task; larger groups are split.
MAX_GROUP_ROWS_CONF = "spark.wardbook.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000

_CONCURRENT_JOBS = 12


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("wardbook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A single write workflow generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Recording a call site for every column expression slows plan building severalfold.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **settings,
        }
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the jobs require. Called by every reader."""
    # If a JSON document has duplicate keys, keep the last value.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Optimise skewed joins even if that adds a shuffle for the next operator.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return spark


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per group in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in a thread pool so that their Spark jobs run concurrently.

    Jobs inherit the caller's job group and tags. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
