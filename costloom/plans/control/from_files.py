"""Run the nightly pipeline on tenant-supplied files and report unusable files to the operator."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.plans.control.nightly import Job, NightlyPipeline
from costloom.plans.control.operator_mail import FAILURES, report_failures
from costloom.plans.delivery.mail import read_queued_messages
from costloom.plans.fill.from_files import FILL_FROM_FILES, stage_fill_from_files
from costloom.plans.fill.job import FILL
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.from_files import PREP_FROM_FILES, stage_prep_from_files
from costloom.plans.reconcile.from_files import (
    RECONCILE_FROM_FILES,
    stage_reconcile_from_files,
)
from costloom.runtime.runs import Run, Workspace
from costloom.sources.registry import PREP, RECONCILE, filter_by_eligible_tenants
from costloom.sources.tables import Tables

OPERATOR = "operator@mail.example"

_JOBS = {
    PREP: Job(PREP_FROM_FILES, stage_prep_from_files),
    RECONCILE: Job(RECONCILE_FROM_FILES, stage_reconcile_from_files),
    FILL: Job(FILL_FROM_FILES, stage_fill_from_files),
}


def _get_job_failures(job: str, run: Run, tenants: DataFrame) -> DataFrame:
    """Return the rejected uploads for the fill job, or the eligible tenants without usable files for other jobs."""
    if job == FILL:
        items = run.read("refused").withColumnRenamed("upload_id", "item_id")
    else:
        items = filter_by_eligible_tenants(
            run.read("tenants"), tenants, job
        ).withColumn("item_id", F.col("tenant_id"))
    return items.dropna(subset="reason").select(
        "item_id", "tenant_id", "reason", "file_id"
    )


def run_from_files(
    tables: Tables, workspace: Workspace, options: JobOptions
) -> dict[str, Run]:
    """Run the three jobs concurrently, like `run_nightly`, and queue each job's failure report for the operator.

    Returns the runs keyed by job name, plus the outbox run listing each job's failures under '<job> failures'.
    """
    with NightlyPipeline.begin(
        tables,
        workspace,
        options,
        ("sheet_files", "uploads", "tenants", "job_watermarks"),
    ) as pipeline:
        for job, run in pipeline.run(_JOBS).items():
            failures = _get_job_failures(job, run, tables.read("tenants"))
            pipeline.attempt(
                f"{job} {FAILURES}",
                report_failures,
                workspace,
                pipeline.options,
                job,
                failures,
                pipeline.log,
            )
    return pipeline.runs


def operator_failure_mail(
    spark: SparkSession,
    folder: str,
    operator: str = OPERATOR,
    clock: dt.datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Run prep, reconcile and a strict fill on the tenants' files; return the failures queued for the operator."""
    workspace = Workspace.fresh(spark, "from-files")
    runs = run_from_files(
        Tables(spark, folder),
        workspace,
        JobOptions(clock, strict=True, operator=operator),
    )
    failures = reduce(
        DataFrame.union, (runs[f"{job} {FAILURES}"].read(FAILURES) for job in _JOBS)
    )
    messages = read_queued_messages(workspace).select(
        "job_name", "recipient", "subject"
    )
    job_summaries = (
        failures.groupBy("job_name")
        .agg(F.count("*").alias("failures"))
        .join(messages, "job_name")
    )
    return lookup_join(failures, job_summaries, ["job_name"], "inner")
