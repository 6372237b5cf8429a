"""Read the tenant registry and determine which tenants are eligible for each job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.sources.tables import SCHEMAS

PREP = "prep"
RECONCILE = "reconcile"


def read_users_file(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read the registry from a JSON file like {"users": [{"tenant_id": ..., "sheet": ..., "email": ...}]}.

    With `numbered`, a missing `tenant_id` defaults to the user's 1-based position, which is only safe for reports.
    Jobs reject users without an id, since removing a user would shift later ids and misassign their files.
    """
    raw = spark.read.json(
        path,
        schema=f"users array<struct<{SCHEMAS['tenants']}>>",
        multiLine=True,
        mode="FAILFAST",
    )
    users = raw.select(F.posexplode("users").alias("place", "user")).select(
        "place", "user.*"
    )
    if numbered:
        users = users.withColumn(
            "tenant_id", F.coalesce("tenant_id", F.col("place") + 1)
        )
    return users.drop("place")


def _is_null_or_empty(column_name: str) -> Column:
    return F.col(column_name).isNull() | (F.col(column_name) == "")


def skip_reason(job: str) -> Column:
    """Return the reason `job` skips a tenant, or null if it is eligible. Only prep requires an email address."""
    reason = F.when(_is_null_or_empty("sheet"), "no_sheet")
    return (
        reason.when(_is_null_or_empty("email"), "no_email") if job == PREP else reason
    )


def get_eligible_tenants(tenants: DataFrame, job: str) -> DataFrame:
    return tenants.filter(skip_reason(job).isNull())


def filter_by_eligible_tenants(
    df: DataFrame, tenants: DataFrame, job: str
) -> DataFrame:
    """Keep the rows of tenants eligible for `job`. Spark broadcasts the registry only if it is small enough."""
    return df.join(
        get_eligible_tenants(tenants, job).select("tenant_id"), "tenant_id", "left_semi"
    )
