"""Helpers for running Spark actions concurrently and tuning parallelism."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A table under this size is read by only one or two tasks and is cheap to shuffle.
_SMALL_TABLE_BYTES = 16 << 20


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first error, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def target_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count for compute-heavy work that Spark must not coalesce by data size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive work. Larger tables already have enough splits."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if size_bytes < _SMALL_TABLE_BYTES
        else df
    )
