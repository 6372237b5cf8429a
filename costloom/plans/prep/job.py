"""The prep job.

A run writes `purchases` (`delivered` rows with their exported text, plus `undated` rows), `sheets` (a
CSV file per tenant) and `tenants` (the outcome for each registry record), and then commits the next
watermark. The purchase history is scanned only once, to write `purchases`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.csv_text import csv_line_from_columns
from costloom.functions.dates import date_literal
from costloom.operators.running import with_row_number
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.sheet import (
    PREP_HEADERS,
    SHEETS,
    build_sheet_rows,
    write_sheets,
)
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch
from costloom.sinks.text_files import write_lines
from costloom.sources import typed
from costloom.sources.registry import PREP, get_eligible_tenants, skip_reason
from costloom.sources.tables import Tables
from costloom.sources.watermarks import (
    WATERMARK_FIELD,
    batch_bounds_aggregates,
    prune_month_partitions,
    resolve_starting_watermark,
    read_pending_purchases,
)

logger = logging.getLogger(__name__)

PREP_INPUTS = ("purchases", "tenants", "job_watermarks")

DELIVERED = "prep_sheet"
NOTHING_NEW = "no_new_purchases"


@frees_scratch
def stage_prep(tables: Tables, workspace: Workspace, options: JobOptions) -> Run:
    """Stage all outputs of a prep run. The outputs and the new watermark take effect only on commit."""
    today = options.today
    tables.validate(*PREP_INPUTS)
    run = workspace.log(PREP).begin(label=options.label)
    watermark = resolve_starting_watermark(tables, PREP, run)
    purchases = run.write(
        "purchases",
        _delivered_and_undated_rows(tables, watermark),
        partition_by=["status"],
    )
    outcomes = run.write(
        "tenants", _tenant_outcomes(tables.read("tenants"), purchases, watermark)
    )

    def write_tenant_sheets() -> None:
        write_sheets(
            run,
            read_delivered_rows(run),
            sizes=outcomes.withColumnRenamed("delivered", "count"),
        )

    def summarize_outcomes() -> dt.date | None:
        skipped_agg = F.count_if(~F.col("outcome").isin(DELIVERED, NOTHING_NEW))
        skipped_count, last_day = outcomes.agg(skipped_agg, F.max("last_day")).first()
        if skipped_count:
            logger.warning(
                "skipped %d tenants without sheet or email: %s",
                skipped_count,
                run.path("tenants"),
            )
        return last_day

    _, max_delivered_day = run_concurrently(
        tables.spark, write_tenant_sheets, summarize_outcomes
    )
    run.facts[WATERMARK_FIELD] = (
        (max_delivered_day or watermark) if options.follow_purchases else today
    ).isoformat()
    return run


def read_delivered_rows(run: Run) -> DataFrame:
    return run.read("purchases").filter("status = 'delivered'").drop("status")


def _delivered_and_undated_rows(tables: Tables, watermark: dt.date) -> DataFrame:
    purchases = typed.type_purchases(
        prune_month_partitions(tables.read("purchases"), watermark), filtered=["day"]
    )
    eligible_tenants = get_eligible_tenants(tables.read("tenants"), PREP).select(
        "tenant_id", F.lit(True).alias("served")
    )
    recent_or_undated = purchases.filter(
        F.isnull("day") | (F.col("day") >= date_literal(watermark))
    )
    rows = build_sheet_rows(
        recent_or_undated.join(eligible_tenants, "tenant_id", "left").filter(
            "served OR day IS NULL"
        )
    )
    return rows.withColumn(
        "status", F.when(F.isnull("order_date"), "undated").otherwise("delivered")
    )


def _tenant_outcomes(
    tenants: DataFrame, purchases: DataFrame, watermark: dt.date
) -> DataFrame:
    """Return each registry record's outcome: a skip reason, a delivered sheet, or no new purchases."""
    purchase_days = purchases.select(
        "tenant_id", F.col("order_date").cast("date").alias("day")
    )
    counts = purchase_days.groupBy("tenant_id").agg(
        F.count_if(F.isnull("day")).alias("undated"),
        *batch_bounds_aggregates(watermark),
    )
    outcome = F.coalesce(
        skip_reason(PREP),
        F.when(F.col("waiting") > 0, DELIVERED).otherwise(NOTHING_NEW),
    )
    is_delivered = outcome == DELIVERED
    return tenants.join(counts, "tenant_id", "left").select(
        "tenant_id",
        F.col("email").alias("recipient"),
        outcome.alias("outcome"),
        F.when(is_delivered, F.col("waiting")).otherwise(0).alias("delivered"),
        F.coalesce("undated", F.lit(0)).alias("undated"),
        *(
            F.when(is_delivered, F.col(name)).alias(name)
            for name in ("first_day", "last_day")
        ),
    )


def prep_sheet_job(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Run the prep job and return the sheet rows it delivered, one per pending purchase."""
    run = stage_prep(
        Tables(spark, folder), Workspace.fresh(spark, PREP), JobOptions(clock)
    )
    return read_delivered_rows(run.commit())


def build_sheet_lines(rows: DataFrame) -> DataFrame:
    """Render each tenant's sheet as CSV lines, with the header as line 0 and rows numbered from 1."""
    records = rows.select(
        "tenant_id",
        "purchase_id",
        csv_line_from_columns(list(PREP_HEADERS), quote_all=True).alias("line"),
    )
    numbered = with_row_number(records, "line_no", ["tenant_id"], ["purchase_id"])
    header_text = csv_line_from_columns(
        [F.lit(header) for header in PREP_HEADERS.values()], quote_all=True
    )
    header = F.struct(
        F.lit(0).cast("bigint").alias("line_no"), header_text.alias("line")
    )
    record = F.struct("line_no", "line")
    lines = F.when(F.col("line_no") == 1, F.array(header, record)).otherwise(
        F.array(record)
    )
    return numbered.select("tenant_id", F.inline(lines))


def prep_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the exact CSV text of each tenant's next prep sheet, one row per record."""
    run = Workspace.fresh(spark, "prep-text").log("prep_text").begin()
    lines = run.write(
        "lines",
        build_sheet_lines(
            build_sheet_rows(read_pending_purchases(Tables(spark, folder), PREP))
        ),
    )
    write_lines(run, SHEETS, "csv", lines, ["line_no"], F.col("line"))
    run.commit()
    return lines
