"""SparkSession setup, temporary config overrides and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and stability tuning only; none of these settings affect results.
RECOMMENDED_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when lookup partitions are small, to avoid sorting claims for a sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Small shuffle outputs are often exploded into many more rows, so they should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Parquet has its own checksums; Hadoop's would double the number of files that a local run creates.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.ui.enabled": "false",
}
# For jobs in which every step writes a table, so shuffle files can be deleted as soon as the step finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps (session UUID, config key) to the original value followed by the active overrides.
_conf_stacks: dict[tuple[str, str], list[str | None]] = {}
_conf_stacks_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName("claimgauge").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config within a ``with`` block.

    Overrides from multiple threads may overlap: the original value is restored only after the last one exits.
    """
    with ExitStack() as overrides:
        for key, value in conf.items():
            overrides.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    stack_key = (spark._jsparkSession.sessionUUID(), key)
    with _conf_stacks_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        stack = _conf_stacks.setdefault(stack_key, [previous_value])
        stack.append(value)
    try:
        yield
    finally:
        with _conf_stacks_lock:
            del stack[-1 - stack[::-1].index(value)]
            if len(stack) == 1:
                del _conf_stacks[stack_key]
            if stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, stack[-1])


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run ``action`` on a small collection, one thread per item, so concurrent Spark jobs can use idle executors."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
