"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from costloom.runtime import files
from costloom.session import is_local

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return a scratch folder shared by all executors. Only a local session may fall back to local disk."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="costloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/costloom"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running jobs do not leak storage."""
    folder = files.ManagedFolder(spark, scratch_root(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Run a job in its own scratch scope. It must write out all results, and its first argument must have `.spark`."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        with scratch_scope(args[0].spark):
            return job(*args, **kwargs)

    return wrapper


def temporary_folder(spark: SparkSession) -> str:
    """Return a new shared folder that is deleted when the enclosing scope (or, if none, the application) exits."""
    if scope := _scope.get():
        return f"{scope}/{uuid.uuid4().hex}"
    folder = files.ManagedFolder(spark, scratch_root(spark))
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    table is compressed, supports column pruning, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{temporary_folder(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
