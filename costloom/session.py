"""Spark session setup for command-line runs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable the Spark UI, and per-expression call-site capture because it slows down planning. Jobs repeat
# the same steps, so generated code is cached and shared with the sessions that streaming queries run in.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Merge session windows within each partition before the shuffle, so a high-volume tenant shuffles few rows.
MERGE_SESSIONS_EARLY = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Executors hold several off-heap copies of each Arrow batch sent to Python, so keep batches small.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# These do not affect results. They let Spark split skewed join partitions even at the cost of an
# extra shuffle, keep highly compressed text spread across cores, and avoid generated
# methods too long for the JVM to JIT-compile.
_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    **MERGE_SESSIONS_EARLY,
    **SMALL_ARROW_BATCHES,
}

# Streaming state grows with the number of products, so clusters store it off-heap in RocksDB.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, and apply defaults for any unset SQL settings.

    Without `master`, spark-submit or Spark's defaults decide where it runs.
    """
    builder = SparkSession.builder.appName("costloom").config(
        map={**_STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    apply_default_settings(
        spark, _DEFAULTS | (local_defaults if is_local(spark) else _CLUSTER_DEFAULTS)
    )
    return spark


def apply_default_settings(spark: SparkSession, values: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in values.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
