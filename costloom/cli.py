"""Command-line interface for running batch jobs, streaming jobs and queries."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
import zoneinfo
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from costloom.errors import InputError, JobsFailedError
from costloom.plans.catalogue.backfill import backfill
from costloom.plans.catalogue.changes import stage_accepted_suggestions
from costloom.plans.catalogue.round_trip import stage_round_trip
from costloom.plans.catalogue.upload import stage_uploaded_catalogues
from costloom.plans.control.from_files import run_from_files
from costloom.plans.control.nightly import JOBS, run_nightly
from costloom.plans.delivery.job import DELIVER, deliver
from costloom.plans.fill.from_files import stage_fill_from_files
from costloom.plans.fill.job import stage_fill
from costloom.plans.options import JobOptions
from costloom.plans.prep.from_files import stage_prep_from_files
from costloom.plans.prep.job import stage_prep
from costloom.plans.quality.purchases import (
    stage_deduplication,
    stage_monthly_purchases,
    stage_typed_purchases,
)
from costloom.plans.reconcile.from_files import (
    stage_files_to_listings,
    stage_reconcile_from_files,
)
from costloom.plans.reconcile.job import stage_reconcile
from costloom.plans.sheets.ingest import stage_ingest
from costloom.queries import all_queries
from costloom.runtime import files
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.session import build_session
from costloom.sources import folders
from costloom.sources.registry import PREP, RECONCILE, read_users_file
from costloom.sources.tables import SCHEMAS, Tables
from costloom.sources.watermarks import PREP_TIMEZONE
from costloom.streaming import costs, fill, prep, sheets
from costloom.streaming.arrivals import read_file_stream
from costloom.streaming.batches import run_available_now

_STAGES: dict[str, Callable[[Tables, Workspace, JobOptions], Run]] = {
    "prep": stage_prep,
    "prep-from-files": stage_prep_from_files,
    "reconcile": stage_reconcile,
    "reconcile-from-files": stage_reconcile_from_files,
    "files-to-listings": stage_files_to_listings,
    "round-trip": lambda tables, workspace, _: stage_round_trip(tables, workspace),
    "fill": stage_fill,
    "fill-from-files": stage_fill_from_files,
    "apply-uploads": lambda tables, workspace, _: stage_uploaded_catalogues(
        tables, workspace
    ),
    "accept-suggestions": lambda tables, workspace, _: stage_accepted_suggestions(
        tables, workspace
    ),
    "ingest-sheets": lambda tables, workspace, _: stage_ingest(tables, workspace),
    "type-purchases": lambda tables, workspace, _: stage_typed_purchases(
        tables, workspace
    ),
    "partition-purchases": lambda tables, workspace, _: stage_monthly_purchases(
        tables, workspace
    ),
    "deduplicate": lambda tables, workspace, _: stage_deduplication(tables, workspace),
}

# Maps each job whose results can be emailed to tenants to the type of message it sends.
_EMAIL_STAGES = {
    "prep": PREP,
    "prep-from-files": PREP,
    "reconcile": RECONCILE,
    "files-to-listings": RECONCILE,
}


@dataclass
class _StreamContext:
    """Inputs for a streaming job: the static tables, its run log, and a landing directory per table."""

    tables: Tables
    log: RunLog
    inbox: str
    max_bytes_per_batch: int | None

    def arriving(self, table: str) -> DataFrame:
        return read_file_stream(
            self.tables.spark, table, f"{self.inbox}/{table}", self.max_bytes_per_batch
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return self.arriving("purchases")


_STREAMS: dict[str, Callable[[_StreamContext], DataStreamWriter]] = {
    "prep-sheet": lambda ctx: prep.deliver_prep_rows(
        ctx.purchases, ctx.tables, ctx.log
    ),
    "daily-inbound": lambda ctx: prep.maintain_daily_totals(ctx.purchases, ctx.log),
    "late-rows": lambda ctx: prep.write_late_rows(ctx.purchases, ctx.log),
    "entry-sessions": lambda ctx: prep.write_closed_entry_sessions(
        ctx.purchases, ctx.log
    ),
    "reconcile": lambda ctx: costs.merge_into_catalogue(
        ctx.purchases, ctx.tables, ctx.log
    ),
    "cost-alerts": lambda ctx: costs.raise_cost_alerts(
        ctx.purchases, ctx.tables, ctx.log
    ),
    "latest-cost": lambda ctx: costs.track_latest_costs(ctx.purchases, ctx.log),
    "cost-fill": lambda ctx: fill.maintain_filled_offers(
        ctx.arriving("repricer_offers"), ctx.purchases, ctx.log
    ),
    "upload-fill": lambda ctx: fill.process_uploads(
        ctx.arriving("uploads"),
        fill.materialize_first_purchase_candidates(ctx.tables),
        ctx.log,
    ),
    "new-rows": lambda ctx: sheets.extract_new_rows(
        ctx.arriving("sheet_files"), ctx.log
    ),
}


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {', '.join(SCHEMAS)}"
        )
    return name, path


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _validate_timezone(name: str) -> str:
    if name not in zoneinfo.available_timezones():
        raise argparse.ArgumentTypeError(f"unknown time zone {name}")
    return name


def _build_parser() -> argparse.ArgumentParser:
    location_parser = argparse.ArgumentParser(add_help=False)
    add = location_parser.add_argument
    add("--input", required=True, help="folder with NAME.parquet for each input table")
    add("--output", required=True, help="folder for the outputs")
    add("--state", required=True, help="folder for commits, watermarks and checkpoints")
    add(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table elsewhere",
    )
    add(
        "--users",
        help="the registry as a JSON file with a users list; each needs a tenant_id",
    )
    add("--sheets", help="fetched sheets as TENANT_ID/FILE_ID.csv")
    add("--uploads", help="uploads as KIND/TENANT_ID/UPLOAD_ID.csv or .xlsx")
    add("--workbooks", help="catalogue workbooks as TENANT_ID/WORKBOOK_ID.xlsx")
    add("--template", help="the marketplace's blank listing workbook")

    parser = argparse.ArgumentParser(prog="costloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[location_parser], help="run a batch job and commit it"
    )
    run_parser.set_defaults(command=_run)
    add = run_parser.add_argument
    add("job", choices=["nightly", "nightly-from-files", "backfill", *_STAGES])
    add(
        "--jobs",
        nargs="+",
        choices=[*JOBS, DELIVER],
        default=[*JOBS, DELIVER],
        help="the steps of a nightly run",
    )
    add(
        "--clock",
        type=_parse_timestamp,
        help="the time of the run in ISO form; by default now",
    )
    add(
        "--zone",
        type=_validate_timezone,
        default=PREP_TIMEZONE,
        help="the time zone of the prep centre",
    )
    add("--strict", action="store_true", help="refuse unreadable costs and prices")
    add(
        "--plain-listings",
        action="store_true",
        help="write listings without a template",
    )
    add(
        "--mail",
        action="store_true",
        help=f"queue the tenants' messages after {', '.join(_EMAIL_STAGES)}",
    )
    add("--operator", help="the address for messages about failures")
    add(
        "--identified-only",
        action="store_true",
        help="never match rows that lack a product code",
    )
    add(
        "--tenant-watermarks",
        action="store_true",
        help="keep a reconcile watermark per tenant",
    )
    add(
        "--follow-purchases",
        action="store_true",
        help="move the prep watermark to the highest day delivered",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[location_parser], help="process arriving files"
    )
    stream_parser.set_defaults(command=_run_stream)
    add = stream_parser.add_argument
    add("job", choices=_STREAMS)
    add(
        "--inbox",
        required=True,
        help="folder with a subfolder of arriving Parquet files per table",
    )
    add(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default stop when idle",
    )
    add("--max-bytes-per-batch", type=int)

    query_parser = subparsers.add_parser(
        "query", help="compute a query from the input tables alone"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see 'costloom list'"
    )
    query_parser.add_argument(
        "--input", required=True, help="folder with NAME.parquet for each input table"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; by default the first rows are shown",
    )

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _resolve_locations(
    arguments: argparse.Namespace,
) -> tuple[Tables, Workspace, bytes | None]:
    spark = _get_or_create_session()
    sources = dict(arguments.table)
    template = (
        files.read_bytes(spark, arguments.template) if arguments.template else None
    )
    for table, source, reader in (
        ("tenants", arguments.users, read_users_file),
        ("sheet_files", arguments.sheets, folders.read_sheet_folder),
        ("uploads", arguments.uploads, folders.read_upload_folder),
        ("catalogue_workbooks", arguments.workbooks, folders.read_workbook_folder),
        ("template_cells", template, folders.template_workbook_cells),
    ):
        if source:
            sources[table] = reader(spark, source)
    return (
        Tables(spark, arguments.input, sources),
        Workspace(spark, arguments.output, arguments.state),
        template,
    )


def _run(arguments: argparse.Namespace) -> None:
    tables, workspace, template = _resolve_locations(arguments)
    options = JobOptions(
        clock=arguments.clock or dt.datetime.now(dt.UTC),
        zone=arguments.zone,
        strict=arguments.strict,
        identified_only=arguments.identified_only,
        tenant_watermarks=arguments.tenant_watermarks,
        follow_purchases=arguments.follow_purchases,
        plain_listings=arguments.plain_listings,
        template_workbook=template,
        operator=arguments.operator,
    )
    if arguments.job == "nightly":
        runs = run_nightly(tables, workspace, options, arguments.jobs).values()
    elif arguments.job == "nightly-from-files":
        runs = run_from_files(tables, workspace, options).values()
    elif arguments.job == "backfill":
        runs = backfill(tables, workspace)
    else:
        runs = [_STAGES[arguments.job](tables, workspace, options).commit()]
        if arguments.mail and arguments.job in _EMAIL_STAGES:
            runs.append(
                deliver(
                    tables, workspace, options, _EMAIL_STAGES[arguments.job], runs[0]
                )
            )
    for run in runs:
        print(json.dumps({"folder": run.folder, **run.facts}))


def _run_stream(arguments: argparse.Namespace) -> None:
    tables, workspace, _ = _resolve_locations(arguments)
    log = workspace.log(f"stream-{arguments.job}")
    writer = _STREAMS[arguments.job](
        _StreamContext(tables, log, arguments.inbox, arguments.max_bytes_per_batch)
    )
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)
        print(json.dumps({"folder": log.output, "batches": log.count()}))


def _run_query(arguments: argparse.Namespace) -> None:
    result_df = all_queries()[arguments.name](_get_or_create_session(), arguments.input)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name}: {inspect.getdoc(query).splitlines()[0]}"
            for name, query in all_queries().items()
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if the input was invalid or a job in a nightly run failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.command(arguments)
    except (InputError, JobsFailedError) as error:
        print(f"costloom: {error}", file=sys.stderr)
        return 1
    return 0
