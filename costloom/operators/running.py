"""Skew-safe running aggregates and row numbers that never sort a large group in a single task.

Small groups use a regular window. Large groups are range-partitioned into blocks. The window runs
within each block, and the result is merged with the aggregate of all preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.operators.skew import BLOCK_COL, split_large_groups


@dataclass(frozen=True)
class Fold:
    """An associative aggregate and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(
        self, value: Column, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )


SUM = Fold(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = Fold(F.min, F.least)
MAX = Fold(F.max, F.greatest)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    fold: Fold,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running aggregate of `value` per group as `output_col`, including the current row if `inclusive`.

    `order` must be unique within each group, and `keys` must be non-null.
    """
    small_df, large_df = split_large_groups(df, keys, order)
    small_result = small_df.withColumn(
        output_col, fold.over(value, keys, order, inclusive)
    )
    if large_df is None:
        return small_result
    block_keys = [*keys, BLOCK_COL]
    block_totals = large_df.groupBy(*block_keys).agg(
        fold.aggregate(value).alias("_total")
    )
    offsets = block_totals.select(
        *block_keys,
        fold.over(F.col("_total"), keys, [BLOCK_COL], False).alias("_earlier"),
    )
    partials = large_df.withColumn(
        output_col, fold.over(value, block_keys, order, inclusive)
    )
    merged = partials.join(offsets, block_keys).withColumn(
        output_col, fold.merge(F.col(output_col), F.col("_earlier"))
    )
    return small_result.unionByName(merged.drop(BLOCK_COL, "_earlier"))


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column `output_col`."""
    return with_running_aggregate(df, output_col, SUM, F.lit(1), keys, order)
