"""Compute each tenant's messages for the upcoming runs, without running the jobs or writing their files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.reconciliation import (
    ACTUAL,
    NEW,
    POTENTIAL,
    reconcile,
    materialize_batch,
)
from costloom.operators.totals import with_tenant_counts
from costloom.plans.delivery.html_report import REPORT_TITLE
from costloom.plans.delivery.mail import OUTBOX
from costloom.plans.options import DEFAULT_CLOCK
from costloom.plans.prep.job import DELIVERED, NOTHING_NEW
from costloom.runtime.runs import Workspace
from costloom.sources import typed
from costloom.sources.registry import PREP, RECONCILE, get_eligible_tenants
from costloom.sources.tables import Tables
from costloom.sources.watermarks import (
    to_local_date,
    read_purchases_since,
    read_stored_watermarks,
    read_pending_purchases,
)

COST_REPORT = "cost_report"

SUBJECTS = {
    DELIVERED: "Your prep sheet",
    NOTHING_NEW: "Nothing new for the prep centre",
    COST_REPORT: REPORT_TITLE,
}

_SECTIONS = (ACTUAL, POTENTIAL, NEW)


def _message_struct(
    job_name: str,
    message: str,
    attachment_count: int,
    row_count: Column,
    sections: Column,
) -> Column:
    literals = {
        "job_name": job_name,
        "message": message,
        "subject": SUBJECTS[message],
        "attachments": attachment_count,
    }
    fields = (F.lit(value).alias(name) for name, value in literals.items())
    return F.struct(*fields, row_count.alias("row_count"), sections.alias("sections"))


def build_tenant_messages(
    tenants: DataFrame, prep_rows: DataFrame, events: DataFrame
) -> DataFrame:
    """Build two messages per tenant with a sheet and an email: a prep sheet or no-purchases notice, and a report."""
    counts = with_tenant_counts(
        get_eligible_tenants(tenants, PREP),
        (prep_rows, {"waiting": F.count("*")}),
        (events, {kind: F.count_if(F.col("kind") == kind) for kind in _SECTIONS}),
    )
    prep_sheet = _message_struct(PREP, DELIVERED, 1, F.col("waiting"), F.lit(""))
    notice = _message_struct(PREP, NOTHING_NEW, 0, F.col("waiting"), F.lit(""))
    sections = F.concat_ws(",", *(F.when(F.col(kind) > 0, kind) for kind in _SECTIONS))
    report = _message_struct(
        RECONCILE, COST_REPORT, 2, sum(map(F.col, _SECTIONS)), sections
    )
    messages = F.array(
        F.when(F.col("waiting") > 0, prep_sheet).otherwise(notice), report
    )
    return counts.select(
        "tenant_id", F.col("email").alias("recipient"), F.inline(messages)
    ).select(
        "tenant_id",
        "job_name",
        "recipient",
        "message",
        "subject",
        "attachments",
        "row_count",
        "sections",
    )


def queue_messages(
    tables: Tables, workspace: Workspace, clock: dt.datetime
) -> DataFrame:
    """Append the messages for the local date of `clock` to the outbox, unless they are already queued."""
    log = workspace.log(OUTBOX)
    label = str(to_local_date(clock))
    run = log.find(label)
    if run is None:
        tables.validate("purchases", "cost_catalogue", "tenants", "job_watermarks")
        watermarks = read_stored_watermarks(tables)
        batch = materialize_batch(
            read_pending_purchases(tables, RECONCILE, watermarks[RECONCILE])
        )
        events = reconcile(batch, typed.catalogue(tables)).events()
        run = log.begin(label=label)
        run.write(
            OUTBOX,
            build_tenant_messages(
                tables.read("tenants"),
                read_purchases_since(tables, watermarks[PREP]),
                events,
            ),
        )
        run.commit()
    return run.read(OUTBOX)


def mail_outbox(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Queue and return each tenant's messages for a prep run and a reconcile run."""
    return queue_messages(Tables(spark, folder), Workspace.fresh(spark, OUTBOX), clock)
