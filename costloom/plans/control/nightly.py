"""The nightly pipeline: a single entry point that runs prep, reconcile and fill for all tenants."""

from __future__ import annotations

import datetime as dt
import io
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import InputError, JobsFailedError
from costloom.operators.reconciliation import ACTUAL, NEW, POTENTIAL
from costloom.operators.totals import with_tenant_counts
from costloom.plans.control.operator_mail import captured_log, queue_job_failure_alert
from costloom.plans.delivery.job import DELIVER, deliver
from costloom.plans.fill.job import FILL, FILL_INPUTS, stage_fill
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.job import PREP_INPUTS, read_delivered_rows, stage_prep
from costloom.plans.reconcile.job import (
    RECONCILE_INPUTS,
    REPORT_BY_KIND,
    stage_reconcile,
)
from costloom.plans.reconcile.versions import CATALOGUE
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.sources.registry import PREP, RECONCILE
from costloom.sources.tables import Tables

logger = logging.getLogger(__name__)

NIGHTLY = "nightly"


class Job(NamedTuple):
    """A job definition: the name of the run log it commits to and the function that stages a run."""

    log: str
    stage: Callable[[Tables, Workspace, JobOptions], Run]


_JOBS = {
    PREP: Job(PREP, stage_prep),
    RECONCILE: Job(RECONCILE, stage_reconcile),
    FILL: Job(FILL, stage_fill),
}
_INPUTS = {
    PREP: PREP_INPUTS,
    RECONCILE: RECONCILE_INPUTS,
    FILL: FILL_INPUTS,
    DELIVER: ("tenants", "template_cells"),
}
JOBS = tuple(_JOBS)


@dataclass
class NightlyPipeline:
    """One execution of the nightly steps, labelled with the run date. A failed step doesn't stop the others."""

    tables: Tables
    workspace: Workspace
    options: JobOptions
    _log: io.StringIO
    runs: dict[str, Run] = field(default_factory=dict)
    _errors: dict[str, Exception] = field(default_factory=dict)
    _outcomes: dict[str, dict[str, object]] = field(default_factory=dict)

    @classmethod
    @contextmanager
    def begin(
        cls,
        tables: Tables,
        workspace: Workspace,
        options: JobOptions,
        inputs: Iterable[str],
    ) -> Iterator[NightlyPipeline]:
        """Validate `inputs` on entry. On exit, persist all outcomes and raise JobsFailedError if any step failed.

        Each error, including an input validation error, is queued for the operator with the pipeline log.
        """
        with captured_log() as log:
            pipeline = cls(
                tables,
                workspace,
                replace(options, label=f"{NIGHTLY} {options.today}"),
                log,
            )
            try:
                tables.validate(*dict.fromkeys(inputs))
            except InputError as input_error:
                queue_job_failure_alert(
                    workspace, pipeline.options, NIGHTLY, input_error, pipeline.log
                )
                raise
            yield pipeline
        workspace.log(NIGHTLY).begin(
            label=pipeline.options.label, outcomes=pipeline._outcomes
        ).commit()
        for step, error in pipeline._errors.items():
            queue_job_failure_alert(
                workspace, pipeline.options, step, error, pipeline.log
            )
        if pipeline._errors:
            error_message = (
                f"{pipeline.options.label}: {', '.join(pipeline._errors)} failed"
            )
            raise JobsFailedError(error_message) from next(
                iter(pipeline._errors.values())
            )

    @property
    def log(self) -> str:
        return self._log.getvalue()

    def committed(self, job: Job) -> Run | None:
        return self.workspace.log(job.log).find(self.options.label)

    def run(self, jobs: Mapping[str, Job]) -> dict[str, Run]:
        """Run `jobs` concurrently, skipping those already committed for this date. Return all their committed runs."""

        def run_once(name: str, job: Job) -> None:
            if committed_run := self.committed(job):
                self._record(name, "already_done", committed_run)
            else:
                self.attempt(
                    name,
                    lambda: job.stage(
                        self.tables, self.workspace, self.options
                    ).commit(),
                )

        run_concurrently(
            self.tables.spark, *(partial(run_once, *job) for job in jobs.items())
        )
        return {name: self.runs[name] for name in jobs if name in self.runs}

    def attempt(self, name: str, step: Callable[..., Run], *args: Any) -> None:
        try:
            self._record(name, "done", step(*args))
        except Exception as error:
            logger.exception("%s failed", name)
            self._errors[name] = error
            self._outcomes[name] = {
                "status": "failed",
                "error": f"{type(error).__name__}: {error}",
            }

    def _record(self, name: str, status: str, run: Run) -> None:
        logger.info("%s is %s: %s", name, status, run.folder)
        self.runs[name], self._outcomes[name] = run, {
            "status": status,
            "run": run.number,
        }


def run_nightly(
    tables: Tables,
    workspace: Workspace,
    options: JobOptions,
    jobs: Sequence[str] = JOBS,
) -> dict[str, Run]:
    """Run `jobs` in one NightlyPipeline and return their committed runs. A rerun retries only the failed steps.

    If `jobs` includes 'deliver', also queue the messages for whichever of the prep and reconcile jobs
    have committed for the run date.
    """
    with NightlyPipeline.begin(
        tables, workspace, options, (name for job in jobs for name in _INPUTS[job])
    ) as pipeline:
        pipeline.run({name: job for name, job in _JOBS.items() if name in jobs})
        for name in (PREP, RECONCILE) if DELIVER in jobs else ():
            if committed_run := pipeline.committed(_JOBS[name]):
                pipeline.attempt(
                    f"{DELIVER} {name}",
                    deliver,
                    tables,
                    workspace,
                    options,
                    name,
                    committed_run,
                )
    return pipeline.runs


def count_output_rows_by_tenant(
    tenants: DataFrame, runs: Mapping[str, Run]
) -> DataFrame:
    """Count the rows written by the given runs for each registered tenant."""
    row_count = F.count("*")
    aggregations = []
    if PREP in runs:
        aggregations.append((read_delivered_rows(runs[PREP]), {"prep_rows": row_count}))
    if RECONCILE in runs:
        read_output = runs[RECONCILE].read
        report_names = [REPORT_BY_KIND[kind] for kind in (NEW, ACTUAL, POTENTIAL)]
        aggregations += [
            (read_output(CATALOGUE), {"catalogue_entries": row_count}),
            (
                read_output("reports"),
                {name: F.count_if(F.col("report") == name) for name in report_names},
            ),
            (read_output("listings"), {"listings": row_count}),
            (read_output("quarantine"), {"quarantined": row_count}),
        ]
    if FILL in runs:
        aggregations.append(
            (runs[FILL].read("filled_rows"), {"offers_filled": row_count})
        )
    return with_tenant_counts(tenants.select("tenant_id"), *aggregations)


def nightly_run(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run all three jobs and return the output row counts for each registered tenant."""
    tables = Tables(spark, folder)
    runs = run_nightly(tables, Workspace.fresh(spark, NIGHTLY), JobOptions(clock))
    return count_output_rows_by_tenant(tables.read("tenants"), runs)
