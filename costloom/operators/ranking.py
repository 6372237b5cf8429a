"""Top-N rows and exact medians per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.operators.running import SUM, with_running_aggregate
from costloom.operators.skew import lookup_join


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `place`.

    Spark also applies this limit on the map side, so each task shuffles at most `limit` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact lower `median` and number of `observations` for a column without nulls.

    Rows are first counted per distinct value, and the cumulative counts are computed block by block,
    so a group's values are never collected in one place.
    """
    counts_df = df.groupBy(*keys, value_col).count()
    cumulative_df = with_running_aggregate(
        counts_df, "reached", SUM, F.col("count"), keys, [value_col]
    )
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("observations"))
    upper_half_df = lookup_join(cumulative_df, group_sizes_df, keys, "inner").filter(
        "2 * reached >= observations"
    )
    return upper_half_df.groupBy(*keys, "observations").agg(
        F.min(value_col).alias("median")
    )
