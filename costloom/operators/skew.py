"""Helpers for joining and grouping on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.scratch import materialize

# Spark config key for the maximum number of rows per group to process in a single task.
GROUP_LIMIT_SETTING = "spark.costloom.groupLimit"
DEFAULT_GROUP_LIMIT = 20_000

BLOCK_COL = "_block"
BLOCK_ROWS = 500_000

NUM_SALTS = 64


def get_group_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to an aggregated `lookup_df` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from a
    shuffle. An aggregate is already partitioned by its keys, so a plain join would reuse that partitioning
    and process the hot key in one task. Adding a hash to the join keys forces a new shuffle of the
    aggregate, whose runtime statistics also let Spark broadcast it when it is small.
    """
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup_df.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


@dataclass(frozen=True)
class LargeGroups:
    """Key hashes and total row count (`rows`) of the groups that are too large for a single task.

    Hash collisions are harmless: a small group that collides with a large one is just split as well.
    """

    hashes: DataFrame
    keys: Sequence[str]
    rows: int

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` to the large groups by key hash. A left join adds `_large`, which is null for other groups."""
        return df.join(self.hashes, F.xxhash64(*self.keys) == F.col("_large"), how)


def find_large_groups(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> LargeGroups | None:
    """Eagerly find groups above the group limit, so operators can skip skew handling when there are none.

    `sizes` optionally provides a precomputed `count` per group.
    """
    group_counts = df.groupBy(*keys).count() if sizes is None else sizes
    skewed = group_counts.filter(F.col("count") > get_group_limit(df.sparkSession))
    total = skewed.agg(F.sum("count")).first()[0]
    return (
        LargeGroups(
            materialize(skewed.select(F.xxhash64(*keys).alias("_large"))), keys, total
        )
        if total
        else None
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, skewed: LargeGroups, id_col: str
) -> DataFrame:
    """Run a left `lookup_join`, salting the `skewed` keys and replicating their lookup rows for each salt.

    AQE detects skew by size and only splits partitions of hundreds of megabytes or more. Use this when
    downstream work per row is so expensive that even a smaller partition causes a straggler task.
    """
    num_salts = F.when(F.col("_large").isNull(), 1).otherwise(NUM_SALTS)
    salted = skewed.join(df, "left").withColumn(
        "_salt", F.pmod(F.hash(id_col), num_salts)
    )
    replicated = skewed.join(lookup_df, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(
        salted.drop("_large"), replicated.drop("_large"), [*skewed.keys, "_salt"]
    ).drop("_salt")


def split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups, and the rows of large groups (or None) range-partitioned into blocks.

    `BLOCK_COL` is non-decreasing along `order`. Range boundaries are sampled, so blocks are balanced for
    any value distribution, and the result is materialized so every consumer sees the same boundaries.
    `df` is scanned several times, so it should be a stored table or cheap to recompute from one.
    """
    skewed = find_large_groups(df, keys, sizes)
    if skewed is None:
        return df, None
    num_blocks = max(target_partition_count(df.sparkSession), skewed.rows // BLOCK_ROWS)
    repartitioned = skewed.join(df, "left_semi").repartitionByRange(
        num_blocks, *keys, *order
    )
    return skewed.join(df, "left_anti"), materialize(
        repartitioned.withColumn(BLOCK_COL, F.spark_partition_id())
    )
