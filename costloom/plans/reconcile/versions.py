"""Versioning for the cost catalogue.

Every job that modifies the catalogue commits to the reconcile job's log. Each job therefore starts from
the latest committed version, and only one of two concurrent jobs can commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costloom.runtime.runs import Run, Workspace
from costloom.sources import typed
from costloom.sources.catalogue_files import SOURCE_TABLES
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import Tables
from costloom.sources.watermarks import WATERMARK_FIELD

CATALOGUE = "catalogue"

# State tables that carry over to later versions until rewritten: the per-tenant watermarks, and the
# headers of each tenant's catalogue file.
TENANT_WATERMARKS = "tenant_marks"
LAYOUTS = "layouts"

# Run metadata fields holding the highest catalogue file ID processed so far for each source.
LAST_FILE_ID_FIELDS = {source: f"last_{source}_id" for source in SOURCE_TABLES}

_PROGRESS_FIELDS = (
    WATERMARK_FIELD,
    f"{TENANT_WATERMARKS}_run",
    f"{LAYOUTS}_run",
    *LAST_FILE_ID_FIELDS.values(),
)


def begin_version(workspace: Workspace, change: str, label: str | None = None) -> Run:
    """Start the next catalogue version, initializing its progress fields from the previous run."""
    run = workspace.log(RECONCILE).begin(change=change, label=label)
    if run.previous:
        run.facts.update(
            {
                name: value
                for name, value in run.previous.facts.items()
                if name in _PROGRESS_FIELDS
            }
        )
    return run


def read_previous_catalogue(tables: Tables, run: Run) -> DataFrame:
    """Read the previous run's typed catalogue with all columns, or the input table on the first run."""
    return (
        run.previous.read(CATALOGUE)
        if run.previous
        else typed.read_full_catalogue(tables)
    )


def write_state_table(run: Run, name: str, df: DataFrame) -> DataFrame:
    written_df = run.write(name, df)
    run.facts[f"{name}_run"] = run.number
    return written_df


def read_state_table(run: Run, name: str) -> DataFrame | None:
    """Read the table last saved by `write_state_table` in this or an earlier run, or None if never written."""
    run_number = run.facts.get(f"{name}_run")
    return (
        (run if run_number == run.number else run.log.get(run_number)).read(name)
        if run_number
        else None
    )
