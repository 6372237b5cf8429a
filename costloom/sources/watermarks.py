"""Job watermarks and incremental reads of pending purchases."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.dates import date_literal
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run
from costloom.sources import typed
from costloom.sources.registry import PREP, RECONCILE, filter_by_eligible_tenants
from costloom.sources.tables import MONTH, Tables

logger = logging.getLogger(__name__)

# The date field in a watermark file, and the fallback date for a job with no readable file.
WATERMARK_FIELD = "last_processed_date"
DEFAULT_WATERMARK = dt.date(2000, 1, 1)

# The time zone of the prep centre's calendar.
PREP_TIMEZONE = "America/New_York"


def _parse_watermark_date(json_col: str) -> Column:
    # from_json ignores trailing text after a complete value. Wrapping it in an array makes that a parse error.
    parsed = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(", null]")),
        f"array<struct<{WATERMARK_FIELD}:string>>",
        {"allowSingleQuotes": "false"},
    )
    date_text = F.when(F.size(parsed) == 2, F.get(parsed, 0)[WATERMARK_FIELD])
    return F.when(
        date_text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_text.try_cast("date"),
    )


def marks(tables: Tables) -> DataFrame:
    """Return every stored watermark file with its `mark_date` and a `readable` flag."""
    parsed_date = _parse_watermark_date("body")
    return tables.read("job_watermarks").select(
        "job_name",
        "mark_id",
        "committed_at",
        F.coalesce(parsed_date, date_literal(DEFAULT_WATERMARK)).alias("mark_date"),
        parsed_date.isNotNull().alias("readable"),
    )


def read_run_history(tables: Tables, job: str) -> DataFrame:
    """Return one row per watermark file of `job`: the run that wrote it and that run's `started_from` date."""
    previous_watermark = F.lag("mark_date").over(
        Window.partitionBy("job_name").orderBy("mark_id")
    )
    started_from = F.coalesce(previous_watermark, date_literal(DEFAULT_WATERMARK))
    job_watermarks = marks(tables).filter(F.col("job_name") == job)
    return job_watermarks.select(
        "mark_id", "committed_at", started_from.alias("started_from")
    )


def stored_watermark(tables: Tables, job: str) -> dt.date:
    """Return the job's latest stored watermark. Collects one row so the date can be a literal in the query plan."""
    if not tables.has("job_watermarks"):
        return DEFAULT_WATERMARK
    latest = (
        marks(tables)
        .filter(F.col("job_name") == job)
        .orderBy(F.desc("mark_id"))
        .first()
    )
    if latest is None:
        return DEFAULT_WATERMARK
    if not latest.readable:
        logger.warning(
            "%s mark %d is unreadable; starting from %s",
            job,
            latest.mark_id,
            DEFAULT_WATERMARK,
        )
    return latest.mark_date


def read_stored_watermarks(tables: Tables) -> dict[str, dt.date]:
    """Return the stored watermarks of the prep and reconcile jobs."""
    jobs = (PREP, RECONCILE)
    return dict(
        zip(
            jobs,
            run_concurrently(
                tables.spark, *(partial(stored_watermark, tables, job) for job in jobs)
            ),
        )
    )


def resolve_starting_watermark(tables: Tables, job: str, run: Run) -> dt.date:
    """Return the previous run's committed watermark, falling back to the stored one, and record it on `run`."""
    committed_watermark = (
        run.previous.facts.get(WATERMARK_FIELD) if run.previous else None
    )
    since = (
        dt.date.fromisoformat(committed_watermark)
        if committed_watermark
        else stored_watermark(tables, job)
    )
    run.facts["started_from"] = since.isoformat()
    return since


def to_local_date(timestamp: dt.datetime, timezone: str = PREP_TIMEZONE) -> dt.date:
    if timestamp.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    return timestamp.astimezone(ZoneInfo(timezone)).date()


def prune_month_partitions(purchases: DataFrame, since: dt.date) -> DataFrame:
    """Prune the months before `since` from raw purchases, if the table is partitioned by MONTH.

    Filters on the parsed free-text date can't be pushed down, so only this layout avoids a full table scan.
    """
    if MONTH not in purchases.columns:
        return purchases
    return purchases.filter(
        F.col(MONTH).isNull() | (F.col(MONTH) >= date_literal(since.replace(day=1)))
    )


def read_purchases_since(
    tables: Tables, since: dt.date, having: Sequence[str] = ()
) -> DataFrame:
    """Read typed purchases dated on or after `since`. The bound is inclusive, as that day may have new rows."""
    raw_purchases = prune_month_partitions(tables.read("purchases"), since)
    purchases = typed.type_purchases(
        raw_purchases, having=["day", *(name for name in having if name != "day")]
    )
    return purchases.filter(F.col("day") >= date_literal(since))


def read_pending_purchases(
    tables: Tables, job: str, since: dt.date | None = None, having: Sequence[str] = ()
) -> DataFrame:
    """Read the purchases of tenants eligible for `job`, starting at `since` (default: its stored watermark)."""
    purchases = read_purchases_since(
        tables, since or stored_watermark(tables, job), having
    )
    return filter_by_eligible_tenants(purchases, tables.read("tenants"), job)


def read_purchases_since_tenant_watermarks(
    tables: Tables, watermarks: DataFrame
) -> DataFrame:
    """Read typed purchases for the tenants in `watermarks`, dated on or after each tenant's `since`.

    Months before the earliest watermark are pruned, and those before a tenant's own are dropped before parsing.
    """
    purchases = tables.read("purchases")
    watermarks = watermarks.select("tenant_id", "since")
    if MONTH in purchases.columns:
        purchases = prune_month_partitions(
            purchases, watermarks.agg(F.min("since")).first()[0] or DEFAULT_WATERMARK
        )
        purchases = purchases.join(watermarks, "tenant_id").filter(
            F.isnull(MONTH) | (F.col(MONTH) >= F.trunc("since", "month"))
        )
    else:
        purchases = purchases.join(watermarks, "tenant_id")
    return (
        typed.type_purchases(purchases, having=["day"])
        .filter("day >= since")
        .drop("since")
    )


def with_tenant_watermark(df: DataFrame, run: Run, since: dt.date) -> DataFrame:
    """Add `since`: the shared watermark, or the tenant's earlier one if the previous run held it back."""
    if not run.previous:
        return df.withColumn("since", date_literal(since))
    joined = df.join(run.previous.read("held_back"), "tenant_id", "left")
    return joined.withColumn("since", F.least("since", date_literal(since)))


def hold_tenant_watermarks(
    skipped_tenants: DataFrame, run: Run, since: dt.date
) -> None:
    """Persist the watermarks of `skipped_tenants` so their rows stay pending when the shared watermark moves."""
    run.write(
        "held_back",
        with_tenant_watermark(skipped_tenants.select("tenant_id"), run, since),
    )


def batch_bounds_aggregates(since: dt.date) -> list[Column]:
    """Return aggregates over typed purchases: the pending row count (`waiting`), `first_day` and `last_day`."""
    pending_day = F.when(F.col("day") >= date_literal(since), F.col("day"))
    return [
        F.count(pending_day).alias("waiting"),
        F.min(pending_day).alias("first_day"),
        F.max(pending_day).alias("last_day"),
    ]
