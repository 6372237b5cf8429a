"""Operator alerts for failed jobs and rejected files."""

from __future__ import annotations

import io
import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.plans.delivery.mail import queue_once
from costloom.plans.options import JobOptions
from costloom.runtime.runs import Run, Workspace
from costloom.sinks.text_files import write_lines

SUBJECT = "Script Error Notification"
FAILURES = "failures"


@contextmanager
def captured_log() -> Iterator[io.StringIO]:
    """Capture the package's log output in a buffer for the duration of the context."""
    package_logger = logging.getLogger(__name__.partition(".")[0])
    handler = logging.StreamHandler(io.StringIO())
    handler.setFormatter(
        logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
    )
    original_level = package_logger.level
    package_logger.setLevel(min(package_logger.getEffectiveLevel(), logging.INFO))
    package_logger.addHandler(handler)
    try:
        yield handler.stream
    finally:
        package_logger.removeHandler(handler)
        package_logger.setLevel(original_level)


def _operator_message_columns(
    options: JobOptions, job: str, message_type: str, log: str
) -> dict[str, Column]:
    values = {
        "job_name": job,
        "message": message_type,
        "recipient": options.operator,
        "subject": SUBJECT,
        "run_log": log,
    }
    return {
        name: F.lit(value).cast("string")
        for name, value in (values | {"body_type": "text/plain"}).items()
    }


def queue_job_failure_alert(
    workspace: Workspace, options: JobOptions, job: str, error: Exception, log: str
) -> Run:
    """Queue an alert for a failed job, at most once per run date and error type."""
    error_fields = {
        "errors": f"{type(error).__name__}: {error}",
        "body": "".join(traceback.format_exception(error)),
    }
    columns = _operator_message_columns(options, job, "job_stopped", log) | {
        name: F.lit(text) for name, text in error_fields.items()
    }
    idempotency_key = f"{options.label} {job} {type(error).__name__}"
    return queue_once(
        workspace,
        idempotency_key,
        lambda _: workspace.spark.range(1, numPartitions=1).withColumns(columns),
    )


def report_failures(
    workspace: Workspace, options: JobOptions, job: str, failures: DataFrame, log: str
) -> Run:
    """Queue a single message listing a job's `failures`, if there are any, at most once per run date.

    `failures` must have `item_id`, `tenant_id`, `reason` and `file_id`. It is stored with the message as FAILURES.
    """

    def build_message(run: Run) -> DataFrame:
        job_failures = run.write(FAILURES, failures.withColumn("job_name", F.lit(job)))
        line = F.format_string(
            "%d: %s (tenant %d, sheet file %s)",
            "item_id",
            "reason",
            "tenant_id",
            "file_id",
        )
        header = f"The {job} job had to pass over the following.\n\n"
        body_index = write_lines(
            run,
            "body",
            "txt",
            job_failures,
            ["item_id"],
            line,
            key="job_name",
            header=header,
        )
        reason_counts = F.sort_array(
            F.collect_list(F.concat_ws(": ", "reason", "count"))
        )
        error_summary = (
            job_failures.groupBy("job_name", "reason")
            .count()
            .groupBy("job_name")
            .agg(F.array_join(reason_counts, ", "))
        )
        message = body_index.join(error_summary.toDF("job_name", "errors"), "job_name")
        return message.withColumns(
            _operator_message_columns(options, job, "job_failures", log)
            | {"body_location": F.col("location")}
        )

    return queue_once(workspace, f"{options.label} {job} {FAILURES}", build_message)
