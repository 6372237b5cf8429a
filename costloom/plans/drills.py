"""Shared helpers for recovery drills, which replay a job's past runs and simulate a mid-run crash."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.runtime.runs import Run, RunLog
from costloom.sources.tables import Tables


def tables_as_of(tables: Tables, cutoff: dt.datetime) -> Tables:
    """Return the input tables, excluding purchases entered at or after `cutoff`."""
    entered_before = F.col("entered_at") < F.lit(cutoff.isoformat()).cast("timestamp")
    return tables.using(purchases=tables.read("purchases").filter(entered_before))


def simulate_crash_and_restart(stage_run: Callable[[], Run]) -> Run:
    """Stage a run without committing it, then rerun it and commit the second attempt."""
    crashed = stage_run()
    restarted = stage_run()
    if (restarted.number, restarted.facts["started_from"]) != (
        crashed.number,
        crashed.facts["started_from"],
    ):
        raise RuntimeError(
            f"the uncommitted run in {crashed.folder} moved the job's progress"
        )
    return restarted.commit()


def read_committed_rows(
    log: RunLog, read_rows: Callable[[Run], DataFrame]
) -> DataFrame:
    """Union the rows of all committed runs, adding `run_no` and the starting watermark `started_from`."""
    run_dfs = (
        read_rows(run).withColumns(
            {
                "run_no": F.lit(run.number),
                "started_from": F.lit(run.facts["started_from"]).cast("date"),
            }
        )
        for run in log.history()
    )
    return reduce(DataFrame.unionByName, run_dfs)
