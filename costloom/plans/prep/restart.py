"""Crash recovery simulation for the prep job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.running import with_row_number
from costloom.plans.drills import (
    tables_as_of,
    read_committed_rows,
    simulate_crash_and_restart,
)
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.job import read_delivered_rows, stage_prep
from costloom.plans.prep.sheet import read_sheets
from costloom.runtime.runs import Run, Workspace
from costloom.sources.tables import Tables

FIRST_CLOCK = dt.datetime(2025, 3, 1, 3, tzinfo=dt.UTC)


def _read_sheets_with_purchase_ids(run: Run) -> DataFrame:
    """Read a run's CSV records and join each to its purchase ID by tenant and line number."""
    ids = read_delivered_rows(run).select("tenant_id", "purchase_id")
    numbered_ids = with_row_number(ids, "line_no", ["tenant_id"], ["purchase_id"])
    return read_sheets(run).join(
        numbered_ids.hint("merge"), ["line_no", "tenant_id"], "left"
    )


def prep_restart(
    spark: SparkSession,
    folder: str,
    first_clock: dt.datetime = FIRST_CLOCK,
    second_clock: dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Run prep twice on a growing sheet, crashing the second run once just before its commit.

    Returns the rows read back from the sheets. They match those of two uninterrupted runs, because the
    restart replaces the failed attempt's output.
    """
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, "prep-restart")

    def stage(clock: dt.datetime) -> Run:
        return stage_prep(tables_as_of(tables, clock), workspace, JobOptions(clock))

    stage(first_clock).commit()
    restarted_run = simulate_crash_and_restart(lambda: stage(second_clock))
    return read_committed_rows(
        restarted_run.log, _read_sheets_with_purchase_ids
    ).select(
        "run_no",
        "purchase_id",
        "tenant_id",
        "started_from",
        "order_date",
        "asin",
        "list_price",
    )
