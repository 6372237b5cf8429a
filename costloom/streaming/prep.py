"""Streaming jobs for the prep centre: sheet rows, daily totals and entry sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.functions.aggregates import total
from costloom.functions.dates import utc_date
from costloom.plans.prep.sheet import build_sheet_rows, write_sheets
from costloom.runtime.layers import LayeredTable
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.session import MERGE_SESSIONS_EARLY, settings
from costloom.sources import typed
from costloom.sources.registry import PREP
from costloom.sources.tables import Tables
from costloom.streaming.arrivals import replay
from costloom.streaming.batches import (
    get_checkpoint_path,
    build_idempotent_writer,
    run_available_now,
    filter_pending_by_initial_snapshot,
)

LATE_AFTER_DAYS = 7
SESSION_GAP = "30 minutes"

DAILY_TOTALS = LayeredTable("totals", ("tenant_id", "purchase_day"))

# Maps Spark's state store column names for the session aggregates to output column names.
_SESSION_STATE_COLUMNS = {
    "tenant_id": "tenant_id",
    "min": "started_at",
    "max": "ended_at",
    "count": "lines",
    "sum": "units",
}


def deliver_prep_rows(
    purchases: DataFrame, tables: Tables, log: RunLog
) -> DataStreamWriter:
    """Write `rows` and `sheets` for each micro-batch.

    Progress is tracked by the checkpoint rather than an advancing date watermark, so backdated rows are delivered too.
    """
    pending_purchases = filter_pending_by_initial_snapshot(purchases, tables, PREP, log)

    def write_batch(batch: DataFrame, run: Run) -> None:
        write_sheets(run, run.write("rows", batch))

    return build_idempotent_writer(
        build_sheet_rows(pending_purchases), log, write_batch
    )


def stream_prep_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each prep-sheet row exactly once as purchases arrive, and return all delivered rows."""
    tables = Tables(spark, data_dir)
    log = Workspace.fresh(spark, "stream").log("prep_sheet")
    for purchases in replay(tables, "purchases", "entered_at"):
        run_available_now(deliver_prep_rows(purchases, tables, log))
    return log.read_all("rows")


def _with_late_flag(purchases: DataFrame) -> DataFrame:
    typed_purchases = typed.type_purchases(purchases, having=["day"])
    return typed_purchases.withColumn(
        "is_late", F.datediff(utc_date("entered_at"), "day") > LATE_AFTER_DAYS
    )


def maintain_daily_totals(purchases: DataFrame, log: RunLog) -> DataStreamWriter:
    """Upsert the totals per tenant and day into DAILY_TOTALS.

    There is no event-time watermark: rows are counted however late they arrive, and a mistyped future
    date must not finalize earlier days.
    """
    is_late = F.col("is_late")
    totals = (
        _with_late_flag(purchases)
        .groupBy("tenant_id", F.col("day").alias("purchase_day"))
        .agg(
            F.count_if(~is_late).alias("lines"),
            total(F.when(~is_late, F.col("units"))).alias("units"),
            F.count_if(is_late).alias("late_lines"),
            total(F.when(is_late, F.col("units"))).alias("late_units"),
        )
    )
    return build_idempotent_writer(totals, log, DAILY_TOTALS.add).outputMode("update")


def write_late_rows(purchases: DataFrame, log: RunLog) -> DataStreamWriter:
    """Append rows entered more than a week after their purchase date to the `late_rows` table."""
    late_rows = (
        _with_late_flag(purchases)
        .filter("is_late")
        .withColumn("asin", F.col("asin_text"))
    )
    return build_idempotent_writer(
        late_rows.select(purchases.columns),
        log,
        lambda batch, run: run.write("late_rows", batch),
    )


def stream_daily_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units per tenant and day as purchases arrive, counting late entries separately."""
    workspace = Workspace.fresh(spark, "stream")
    totals_log = workspace.log("daily_inbound")
    late_rows_log = workspace.log("late_rows")
    for purchases in replay(Tables(spark, data_dir), "purchases", "entered_at"):
        run_available_now(
            maintain_daily_totals(purchases, totals_log),
            write_late_rows(purchases, late_rows_log),
        )
    return DAILY_TOTALS.as_of(totals_log.latest())


def write_closed_entry_sessions(
    purchases: DataFrame, log: RunLog, watermark_delay: str = "1 second"
) -> DataStreamWriter:
    """Append each entry session to `sessions` once, when the watermark passes the end of its session window.

    Batches must arrive in `entered_at` order, to within `watermark_delay`. Start the query with
    MERGE_SESSIONS_EARLY set, as it is in Spark sessions created by `build_session`.
    """
    entries = typed.type_purchases(purchases).withWatermark(
        "entered_at", watermark_delay
    )
    sessions = entries.groupBy(
        "tenant_id", F.session_window("entered_at", SESSION_GAP)
    ).agg(
        F.min("entered_at").alias("started_at"),
        F.max("entered_at").alias("ended_at"),
        F.count("*").alias("lines"),
        total("units").alias("units"),
    )
    return build_idempotent_writer(
        sessions.drop("session_window"),
        log,
        lambda batch, run: run.write("sessions", batch),
    )


def read_open_entry_sessions(log: RunLog) -> DataFrame:
    """Read the entry sessions that are still open from the stream's state store."""
    state = (
        log.spark.read.format("statestore")
        .load(get_checkpoint_path(log))
        .select("value.*")
    )
    if state.drop("session_window").columns != list(_SESSION_STATE_COLUMNS):
        raise RuntimeError(
            f"this version of Spark keeps sittings in an unknown form: {state.columns}"
        )
    return (
        state.select(*_SESSION_STATE_COLUMNS)
        .toDF(*_SESSION_STATE_COLUMNS.values())
        .fillna(0, "units")
    )


def stream_entry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tenant's entries at gaps of over 30 minutes, and return both closed and open sessions."""
    log = Workspace.fresh(spark, "stream").log("entry_sessions")
    with settings(spark, MERGE_SESSIONS_EARLY):
        for purchases in replay(Tables(spark, data_dir), "purchases", "entered_at"):
            run_available_now(write_closed_entry_sessions(purchases, log))
    return log.read_all("sessions").unionByName(read_open_entry_sessions(log))
