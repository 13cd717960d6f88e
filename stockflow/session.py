"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cache the few hundred stages that daily runs and streams repeatedly compile. With isolation
    # enabled, each session, such as that of a stream or a cached plan, would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session tuned for these jobs.

    Set the master, memory and ``spark.checkpoint.dir`` through ``spark-submit`` or ``options``.
    Results do not depend on this tuning, so any other session also works.
    """
    conf = {**_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("stockflow").config(map=conf).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage. The core count alone can be low at job startup."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a stage that holds ``row_count`` rows in memory.

    Adaptive query execution sizes tasks by compressed bytes, which can put millions of narrow rows
    in one task, and it never creates more tasks than there are shuffle partitions.
    """
    return max(-(-row_count // ROWS_PER_TASK), spark.sparkContext.defaultParallelism, 2)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently to make use of idle cores.

    They share the caller's job group and scratch scope. All finish before any error is raised.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
