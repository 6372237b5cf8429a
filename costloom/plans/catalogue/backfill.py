"""Backfill lost catalogues from the full purchase history.

Purchases are batched by the calendar quarter of `entered_at`. Each batch reads only its own purchases, merges
them into the previous catalogue and commits a new version. An interruption loses at most the quarter in progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.cells import null_if_missing
from costloom.functions.dates import date_literal, utc_date, utc_midnight
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import DEFAULT_WATERMARK, read_pending_purchases

BACKFILL = "backfill"


def _entry_quarter() -> Column:
    return F.trunc(utc_date("entered_at"), "quarter")


def _purchases_as_entries(tables: Tables) -> DataFrame:
    """Convert non-restock purchases to candidate entries. Merging keeps the minimum `created` and `costed`."""
    sort_key = (_entry_quarter().alias("quarter"), "purchase_id")
    return (
        read_pending_purchases(tables, RECONCILE, DEFAULT_WATERMARK)
        .filter("NOT is_restock")
        .select(
            *PRODUCT_KEY,
            "entered_at",
            F.struct(*sort_key, null_if_missing("item_name").alias("title")).alias(
                "created"
            ),
            F.when(F.col("cost").isNotNull(), F.struct(*sort_key, "cost")).alias(
                "costed"
            ),
        )
    )


def _pending_quarters(tables: Tables, run_log: RunLog) -> list[dt.date]:
    """Return the quarters with purchases after the last committed one. Only one row per quarter is collected."""
    purchases = tables.read("purchases")
    if last_run := run_log.latest():
        next_quarter = F.add_months(F.lit(last_run.facts["quarter"]), 3)
        purchases = purchases.filter(F.col("entered_at") >= utc_midnight(next_quarter))
    return sorted(
        quarter
        for (quarter,) in purchases.select(_entry_quarter()).distinct().collect()
    )


def backfill(
    tables: Tables, workspace: Workspace, max_quarters: int | None = None
) -> list[Run]:
    """Process pending quarters in order, up to `max_quarters` if set, and return the committed runs."""
    tables.validate("purchases", "tenants")
    run_log = workspace.log(BACKFILL)
    history = _purchases_as_entries(tables)
    runs = []
    agg_exprs = [F.min(name).alias(name) for name in ("created", "costed")]
    for quarter in _pending_quarters(tables, run_log)[:max_quarters]:
        run = run_log.begin(quarter=quarter.isoformat())
        start, end = (
            utc_midnight(F.add_months(date_literal(quarter), months))
            for months in (0, 3)
        )
        entries = history.filter(
            (F.col("entered_at") >= start) & (F.col("entered_at") < end)
        ).drop("entered_at")
        if run.previous:
            entries = entries.unionByName(run.previous.read("catalogue"))
        run.write("catalogue", entries.groupBy(*PRODUCT_KEY).agg(*agg_exprs))
        runs.append(run.commit())
    return runs


def read_backfilled_catalogue(tables: Tables, run: Run | None) -> DataFrame:
    """Return the catalogue as of the end of the run's quarter, or an empty catalogue if `run` is None."""
    catalogue = (
        run.read("catalogue") if run else _purchases_as_entries(tables).filter("false")
    )
    return catalogue.selectExpr(
        *PRODUCT_KEY,
        "created.purchase_id AS created_by",
        "created.title AS title",
        "created.quarter AS created_in",
        "costed.cost AS cost",
        "costed.quarter AS costed_in",
    )


def catalogue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all catalogues from scratch and return each product with the quarters of its creation and first cost."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.fresh(spark, BACKFILL)
    backfill(tables, workspace)
    return read_backfilled_catalogue(tables, workspace.log(BACKFILL).latest())
