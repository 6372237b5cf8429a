"""Build and queue messages, with attachment references, from committed prep and reconcile runs."""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import InvalidTemplateError
from costloom.plans.delivery.html_report import write_html_reports
from costloom.plans.delivery.mail import queue_once, read_queued_messages
from costloom.plans.delivery.outbox import COST_REPORT, SUBJECTS
from costloom.plans.delivery.workbooks import (
    write_catalogue_workbooks,
    write_listing_workbooks,
)
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.job import DELIVERED, NOTHING_NEW, stage_prep
from costloom.plans.prep.sheet import SHEETS
from costloom.plans.reconcile.job import stage_reconcile
from costloom.plans.reconcile.versions import CATALOGUE, LAYOUTS, read_state_table
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.sinks.direct import index_table_name
from costloom.sources.registry import PREP, RECONCILE, get_eligible_tenants
from costloom.sources.tables import Tables

logger = logging.getLogger(__name__)

DELIVER = "deliver"

# Tenant-facing file name stem and media type of each attachment.
_ATTACHMENTS = {
    "prep_csv": ("IF_Prep_Sheet", "text/csv"),
    "listings": ("listingLoaderUpdated", "application/octet-stream"),
    "catalogue": ("catalogue", "application/octet-stream"),
}

_BODIES = {
    DELIVERED: "Attached is the prep sheet with your new purchases.",
    NOTHING_NEW: "Your sheet has no new purchases, so there is no prep sheet today.",
}


def _attachment(attachment_type: str, row_count_column: str) -> Column:
    """Build an attachment struct from a file index row. The name keeps the file's volume suffix and extension."""
    stem, media_type = _ATTACHMENTS[attachment_type]
    return F.struct(
        F.lit(attachment_type).alias("content"),
        F.concat(F.lit(stem), F.regexp_extract("location", r"(-\d+)?\.\w+$", 0)).alias(
            "file_name"
        ),
        F.lit(media_type).alias("media_type"),
        "location",
        "size_bytes",
        F.col(row_count_column).alias("data_rows"),
    )


def _text_by_message_type(texts: dict[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("message") == message_type, text)
            for message_type, text in texts.items()
        )
    )


def _build_prep_messages(prep: Run, _: Run) -> DataFrame:
    recipients = (
        prep.read("tenants")
        .withColumnRenamed("outcome", "message")
        .filter(F.col("message").isin(*_BODIES))
    )
    sheet_attachment = F.when(
        F.col("message") == DELIVERED, _attachment("prep_csv", "delivered")
    )
    return recipients.join(
        prep.read(index_table_name(SHEETS)), "tenant_id", "left"
    ).withColumns(
        {
            "job_name": F.lit(PREP),
            "subject": _text_by_message_type(SUBJECTS),
            "body_type": F.lit("text/plain"),
            "body": _text_by_message_type(_BODIES),
            "attachments": F.array_compact(F.array(sheet_attachment)),
        }
    )


def _build_cost_report_messages(
    tables: Tables, options: JobOptions, reconciled: Run, run: Run
) -> DataFrame:
    tenants = get_eligible_tenants(tables.read("tenants"), PREP).select(
        "tenant_id", F.col("email").alias("recipient")
    )
    catalogue = reconciled.read(CATALOGUE)
    layouts = read_state_table(reconciled, LAYOUTS)
    report_index, *workbook_indexes = run_concurrently(
        tables.spark,
        lambda: write_html_reports(run, reconciled.read("reports"), tenants),
        lambda: write_listing_workbooks(
            run, tenants, reconciled.read("listings"), tables, options
        ),
        lambda: write_catalogue_workbooks(run, tenants, catalogue, layouts),
    )
    messages = tenants.join(
        report_index.select("tenant_id", F.col("location").alias("body_location")),
        "tenant_id",
    )
    for attachment_type, index in zip(("listings", "catalogue"), workbook_indexes):
        volumes = F.sort_array(
            F.collect_list(
                F.struct(
                    "volume", _attachment(attachment_type, "row_count").alias("file")
                )
            )
        )
        messages = messages.join(
            index.groupBy("tenant_id").agg(volumes["file"].alias(attachment_type)),
            "tenant_id",
        )
    constant_fields = {
        "job_name": RECONCILE,
        "message": COST_REPORT,
        "subject": SUBJECTS[COST_REPORT],
        "body_type": "text/html",
    }
    columns = {name: F.lit(value) for name, value in constant_fields.items()}
    return messages.withColumns(
        columns | {"attachments": F.concat("listings", "catalogue")}
    )


def deliver(
    tables: Tables, workspace: Workspace, options: JobOptions, job: str, committed: Run
) -> Run:
    """Queue the tenant messages for a committed prep or reconcile run, at most once per run.

    Prep sheets and no-new-purchases notices have a plain-text body. Cost reports have an HTML body and two workbooks.
    """
    build_messages = (
        partial(_build_prep_messages, committed)
        if job == PREP
        else partial(_build_cost_report_messages, tables, options, committed)
    )
    return queue_once(
        workspace, f"{committed.log.name} {committed.number}", build_messages
    )


def mail_dispatch_job(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run prep and reconcile, write the attachments, queue the messages, and return each message's attachments.

    If the template is invalid, reconciliation is skipped and no cost reports are queued.
    """
    tables = Tables(spark, folder)
    workspace = Workspace.fresh(spark, DELIVER)
    options = JobOptions(clock)

    def try_reconcile() -> Run | None:
        try:
            return stage_reconcile(tables, workspace, options).commit()
        except InvalidTemplateError as error:
            logger.warning("%s; no cost reports are queued", error)
            return None

    runs = run_concurrently(
        spark, lambda: stage_prep(tables, workspace, options).commit(), try_reconcile
    )
    for job, run in zip((PREP, RECONCILE), runs):
        if run:
            deliver(tables, workspace, options, job, run)
    return (
        read_queued_messages(workspace)
        .select("*", F.posexplode_outer("attachments").alias("place", "file"))
        .selectExpr(
            "tenant_id",
            "job_name",
            "coalesce(place + 1, 0) AS attachment_no",
            *(
                "message",
                "recipient",
                "file.content",
                "file.file_name",
                "file.media_type",
                "file.data_rows",
            ),
            "if(file.media_type = 'text/csv', file.size_bytes, NULL) AS csv_bytes",
        )
    )
