"""Compare watermark advancement policies."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions.aggregates import total
from costloom.functions.dates import date_literal, week_start, utc_date
from costloom.operators.totals import with_tenant_counts
from costloom.plans.options import DEFAULT_CLOCK
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Workspace
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.registry import (
    PREP,
    RECONCILE,
    filter_by_eligible_tenants,
    get_eligible_tenants,
    skip_reason,
)
from costloom.sources.tables import Tables
from costloom.sources.watermarks import (
    DEFAULT_WATERMARK,
    WATERMARK_FIELD,
    to_local_date,
    marks,
    read_stored_watermarks,
)

logger = logging.getLogger(__name__)


def _log_invalid_watermarks(tables: Tables) -> None:
    invalid_count, latest_invalid_id = (
        marks(tables).filter("NOT readable").agg(F.count("*"), F.max("mark_id")).first()
    )
    if invalid_count:
        logger.warning(
            "%d stored marks are unreadable, the newest being %d",
            invalid_count,
            latest_invalid_id,
        )


def next_marks(tables: Tables, clock: dt.datetime) -> DataFrame:
    """Return each eligible tenant's `old_mark` and `new_mark` under the four watermark policies."""
    current_watermarks = {
        job: date_literal(watermark)
        for job, watermark in read_stored_watermarks(tables).items()
    }
    latest_dates = (
        typed.purchases(tables).groupBy("tenant_id").agg(F.max("day").alias("day"))
    )
    tenants = get_eligible_tenants(tables.read("tenants"), RECONCILE).join(
        latest_dates, "tenant_id", "left"
    )
    tenants = materialize(
        tenants.withColumn("own", F.greatest("day", current_watermarks[RECONCILE]))
    )

    def build_policy_row(name: str, job: str, new_watermark: Column) -> Column:
        row = F.struct(
            F.lit(name).alias("policy"),
            current_watermarks[job].alias("old_mark"),
            new_watermark.alias("new_mark"),
        )
        return F.when(skip_reason(job).isNull(), row)

    policies = F.array(
        build_policy_row("prep_new_york", PREP, date_literal(to_local_date(clock))),
        build_policy_row("prep_utc", PREP, date_literal(to_local_date(clock, "UTC"))),
        build_policy_row("reconcile_shared", RECONCILE, F.col("shared")),
        build_policy_row("reconcile_tenant", RECONCILE, F.col("own")),
    )
    with_shared_watermark = tenants.withColumn(
        "shared", tenants.agg(F.max("own")).scalar()
    )
    return with_shared_watermark.select(
        "tenant_id", F.inline(F.array_compact(policies))
    )


def watermark_advance(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each tenant's next watermark under every policy, write the result as JSON and return it.

    Prep uses the date of `clock` in New York or UTC. Reconcile uses the latest purchase date, either
    per tenant or across all tenants, and its watermark never decreases.
    """
    tables = Tables(spark, folder)
    next_watermarks, _ = run_concurrently(
        spark,
        lambda: next_marks(tables, clock),
        lambda: _log_invalid_watermarks(tables),
    )
    run = Workspace.fresh(spark, "watermark-advance").log("next_marks").begin()
    next_watermarks.withColumnRenamed("new_mark", WATERMARK_FIELD).write.json(
        run.path("marks")
    )
    run.commit()
    return next_watermarks


def watermark_scope_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tenant's late-arriving purchases that shared and per-tenant watermarks would drop.

    Assumes reconciliation runs every Monday at midnight UTC. A purchase is dropped if it is dated
    before the latest purchase date entered in any earlier week.
    """
    tables = Tables(spark, folder)
    tenants = tables.read("tenants")
    dated_purchases = filter_by_eligible_tenants(
        typed.purchases(tables, having=["day"]), tenants, RECONCILE
    )
    daily_counts = materialize(
        dated_purchases.groupBy(
            "tenant_id", week_start(utc_date("entered_at")).alias("week"), "day"
        ).count()
    )
    # A null tenant_id marks the aggregate over all tenants. Each window partition has only one row per week.
    grouped_by_scope = daily_counts.groupingSets(
        [["week", "tenant_id"], ["week"]], "week", "tenant_id"
    )
    prior_weeks = (
        Window.partitionBy("tenant_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark = F.greatest(
        F.max("highest").over(prior_weeks), date_literal(DEFAULT_WATERMARK)
    )
    weekly_watermarks = grouped_by_scope.agg(F.max("day").alias("highest")).select(
        "tenant_id", "week", watermark.alias("own")
    )
    shared_watermarks = weekly_watermarks.filter("tenant_id IS NULL").select(
        "week", F.col("own").alias("shared")
    )
    counts_with_watermarks = daily_counts.join(
        weekly_watermarks, ["tenant_id", "week"]
    ).join(shared_watermarks, "week")
    dropped_counts = {
        f"lost_{scope}": total(F.when(F.col("day") < F.col(scope), F.col("count")))
        for scope in ("shared", "own")
    }
    eligible_tenants = get_eligible_tenants(tenants, RECONCILE).select("tenant_id")
    return with_tenant_counts(
        eligible_tenants,
        (counts_with_watermarks, {"dated": total("count"), **dropped_counts}),
    )
