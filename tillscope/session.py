"""SparkSession setup for the CLI, and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that cannot change after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A build generates far more classes than the default codegen cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if neither the caller nor spark-submit has set the key.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorted marts are written from a cache, and would otherwise get one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The fact tables compress to a few bytes per row, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. The library itself works with any session and leaves it unchanged."""
    builder = SparkSession.builder.appName("tillscope").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(config or {})).getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        SQL_DEFAULTS | (local_defaults if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
