"""SparkSession setup for the CLI, and helpers for partitioning, caching and concurrent jobs."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These jobs run many short stages, so cache generated code and disable per-call debugging overhead.
_DEFAULT_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    name: str = "minespark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the given settings, leaving master, memory and other options to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=_DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    if (
        is_single_machine(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_full_parallelism(frame: DataFrame) -> int:
    """Return the partition count for a high fan-out step, which adaptive query execution would over-coalesce."""
    spark = frame.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def choose_num_partitions(
    data_size: int, base_partition_size: int, max_partition_size: int
) -> int:
    """Choose an iterative job's partition count from the data size alone, so it is the same on every cluster.

    Partition count and size grow together, with size starting at ``base_partition_size`` and capped at
    ``max_partition_size``.
    """
    return max(
        2,
        math.ceil(math.sqrt(data_size / base_partition_size)),
        math.ceil(data_size / max_partition_size),
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session already configures it.

    By default, shuffle files are removed only on driver garbage collection, so they accumulate in iterative jobs.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def run_concurrently(
    spark: SparkSession,
    job: Callable,
    arguments: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run ``job`` once per argument in a thread pool, overlapping stages to improve executor utilisation."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
