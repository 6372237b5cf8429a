"""Preview what the next job runs will process for each tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.dates import date_literal
from costloom.sources import typed
from costloom.sources.registry import read_users_file, skip_reason
from costloom.sources.tables import Tables
from costloom.sources.watermarks import (
    batch_bounds_aggregates,
    prune_month_partitions,
    read_stored_watermarks,
)


def tenant_run_plan(
    spark: SparkSession, folder: str, users_file: str | None = None
) -> DataFrame:
    """Return the status (skip reason, empty or ready) and pending batch size for each tenant and job.

    `users_file` is a JSON registry to use instead of the tenants table. Purchases are scanned once for both jobs.
    """
    tables = Tables(spark, folder)
    tenants = (
        read_users_file(spark, users_file, numbered=True)
        if users_file
        else tables.read("tenants")
    )
    watermarks = read_stored_watermarks(tables)
    purchases = typed.type_purchases(
        prune_month_partitions(tables.read("purchases"), min(watermarks.values()))
    )
    batch_stats = purchases.groupBy("tenant_id").agg(
        *(
            F.struct(*batch_bounds_aggregates(watermark)).alias(job)
            for job, watermark in watermarks.items()
        )
    )
    plans = []
    for job, watermark in watermarks.items():
        batch = F.when(skip_reason(job).isNull(), F.col(job))
        status = F.coalesce(
            skip_reason(job), F.when(batch["waiting"] > 0, "ready").otherwise("empty")
        )
        plans.append(
            F.struct(
                F.lit(job).alias("job_name"),
                status.alias("status"),
                date_literal(watermark).alias("since"),
                F.coalesce(batch["waiting"], F.lit(0)).alias("waiting"),
                batch["first_day"].alias("first_day"),
                batch["last_day"].alias("last_day"),
            )
        )
    return tenants.join(batch_stats, "tenant_id", "left").select(
        "tenant_id", F.inline(F.array(*plans))
    )
