"""Spark session setup for the CLI, and configuration, caching and parallelism helpers for any session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every expression adds noticeable overhead to small micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
"""Recommended settings for any session that runs the jobs. They do not affect results."""

_MIN_ROWS_PER_TASK = 5_000

# Batches are cached for only seconds and hold mostly unique ids. Compressing one takes longer than decoding it.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def build_session(app_name: str = "claimgate") -> SparkSession:
    """Get or create the CLI session. Master, memory and shuffle partitions are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply `defaults` to any unset session settings within a `with` block."""
    return changed_settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a bounded batch within a `with` block. Executor loss only causes recomputation."""
    with default_settings(batch.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
        batch.persist()
        try:
            yield
        finally:
            batch.unpersist()


def repartition_small_scan(
    df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    rows_per_task: int = _MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition a file scan that would leave most cores idle, before expensive per-row processing.

    Each Parquet row group is read by a single task, so this affects tables with only one or two. Tables with many
    files are returned unchanged. A stream can't be measured, so pass a batch read of the same files as `like`.
    """
    scan = df if like is None else like
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(scan.inputFiles()) >= cores:
        return df
    partition_sizes = [
        row["count"] for row in scan.groupBy(F.spark_partition_id()).count().collect()
    ]
    num_partitions = min(cores, sum(partition_sizes) // rows_per_task)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 2 * len(partition_sizes)
        else df
    )


def run_in_parallel[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group. Wait for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
