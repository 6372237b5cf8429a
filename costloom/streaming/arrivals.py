"""Parquet file stream sources, either live or replayed from a stored table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.runtime import files
from costloom.runtime.scratch import temporary_folder
from costloom.sources.tables import SCHEMAS, Tables

NUM_DELIVERIES = 3


def read_file_stream(
    spark: SparkSession,
    table: str,
    input_dir: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land under `input_dir`, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)


def replay(
    tables: Tables, table: str, order_col: str, num_deliveries: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Replay a stored table into an input directory by ascending `order_col`, yielding the stream after each delivery.

    Running a job to completion at each step makes it stop and resume between batches, like a scheduled job.
    """
    spark, df = tables.spark, tables.read(table)
    sort_key = F.col(order_col).cast("bigint")
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    delivery = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries[:-1]), F.lit(0)
    )
    temp_dir = temporary_folder(spark)
    df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        f"{temp_dir}/waiting"
    )
    for delivery_no in range(num_deliveries):
        staging_path = f"{temp_dir}/waiting/delivery={delivery_no}"
        if not files.exists(spark, staging_path):
            df.filter("false").write.parquet(staging_path)
        files.move(spark, staging_path, f"{temp_dir}/inbox/{delivery_no}")
        yield read_file_stream(spark, table, f"{temp_dir}/inbox")
