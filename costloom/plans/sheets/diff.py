"""Row-level diffs between consecutive fetches of each sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.cells import fingerprint
from costloom.operators.running import MAX, with_running_aggregate
from costloom.runtime.scratch import materialize
from costloom.sources import csv_files
from costloom.sources.tables import PURCHASE_CELLS, Tables


def fingerprint_records(sheets: DataFrame) -> DataFrame:
    """Return purchase records with a `fingerprint` and an `occurrence` number among duplicates in the file.

    Together these identify a row across fetches regardless of its position. The window never spans two files.
    """
    records = csv_files.extract_purchase_records(sheets).withColumn(
        "fingerprint", fingerprint(PURCHASE_CELLS)
    )
    occurrence_window = Window.partitionBy("file_id", "fingerprint").orderBy(
        "record_no"
    )
    return records.withColumn(
        "occurrence", F.row_number().over(occurrence_window).cast("bigint")
    )


def sheet_fetch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the records added to and removed from each sheet since its previous valid fetch.

    An edit appears as one removal and one addition, regardless of its date. Reordered rows are not reported.
    """
    parsed_df = csv_files.parse(
        csv_files.deduplicate_files(
            Tables(spark, folder).read("sheet_files"), "file_id"
        )
    )
    sheets = materialize(parsed_df.filter(csv_files.is_valid_file()))
    fetches = with_running_aggregate(
        sheets.select("tenant_id", "file_id"),
        "previous_file_id",
        MAX,
        F.col("file_id"),
        keys=["tenant_id"],
        order=["file_id"],
        inclusive=False,
    )
    diff_sides = fetches.filter("previous_file_id IS NOT NULL").selectExpr(
        "file_id AS newer_file_id",
        "previous_file_id",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_newer)",
    )
    joined_df = fingerprint_records(sheets).join(diff_sides, "file_id")
    side_counts = joined_df.groupBy(
        "newer_file_id",
        "fingerprint",
        "occurrence",
        "tenant_id",
        "previous_file_id",
        "asin",
        "cogs",
    ).agg(
        F.count("*").alias("sides"),
        F.max("is_newer").alias("is_newer"),
        F.max("record_no").alias("record_no"),
    )
    return side_counts.filter("sides = 1").select(
        F.col("newer_file_id").alias("file_id"),
        F.when(F.col("is_newer"), "added").otherwise("removed").alias("change"),
        "record_no",
        "tenant_id",
        "previous_file_id",
        "asin",
        "cogs",
    )
