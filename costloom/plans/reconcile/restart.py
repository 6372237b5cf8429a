"""Incremental reconcile scenarios over two runs: crash recovery and per-tenant watermarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costloom.plans.drills import (
    tables_as_of,
    read_committed_rows,
    simulate_crash_and_restart,
)
from costloom.plans.options import JobOptions
from costloom.plans.reconcile.job import stage_reconcile
from costloom.runtime.runs import RunLog, Workspace
from costloom.sources.tables import Tables

FIRST_CLOCK = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)


def _read_committed_events(run_log: RunLog) -> DataFrame:
    return read_committed_rows(run_log, lambda run: run.read("reports")).select(
        "run_no",
        "purchase_id",
        "tenant_id",
        "started_from",
        "asin",
        "kind",
        "old_cost",
        "new_cost",
    )


def reconcile_restart(
    spark: SparkSession, folder: str, first_run_at: dt.datetime = FIRST_CLOCK
) -> DataFrame:
    """Run two incremental reconciliations, crashing and restarting the second after it writes its catalogue.

    Returns the committed events, which match those of two uninterrupted runs: the failed attempt's
    catalogue is never read, and the restart assigns the same SKUs.
    """
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "reconcile-restart")
    options = JobOptions(listings=False)
    stage_reconcile(tables_as_of(tables, first_run_at), workspace, options).commit()
    restarted_run = simulate_crash_and_restart(
        lambda: stage_reconcile(tables, workspace, options)
    )
    return _read_committed_events(restarted_run.log)


def reconcile_tenant_watermarks(
    spark: SparkSession, folder: str, first_run_at: dt.datetime = FIRST_CLOCK
) -> DataFrame:
    """Run two incremental reconciliations with per-tenant watermarks and return the events of both.

    The second run resumes each tenant from its latest purchase date in the first run, so one tenant's
    mistyped date cannot cause another tenant's purchases to be skipped.
    """
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "tenant-watermarks")
    options = JobOptions(listings=False, tenant_watermarks=True)
    stage_reconcile(tables_as_of(tables, first_run_at), workspace, options).commit()
    return _read_committed_events(
        stage_reconcile(tables, workspace, options).commit().log
    ).drop("started_from")
