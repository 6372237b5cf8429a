"""Test stream restarts, batch replays and out-of-order data. Final results are compared with SQL elsewhere."""

import datetime as dt
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from costloom.plans.catalogue.upload import stage_uploaded_catalogues
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.layers import LayeredTable
from costloom.runtime.runs import Run
from costloom.runtime.scratch import materialize
from costloom.session import settings
from costloom.streaming import costs, fill, prep, sheets
from costloom.streaming.arrivals import read_file_stream
from costloom.streaming.batches import (
    get_checkpoint_path,
    build_idempotent_writer,
    run_available_now,
)
from tests.support import (
    ARROW_SCHEMAS,
    NOON,
    read_csv_parts,
    catalogue_entry,
    local,
    mark,
    offer,
    read_part_files,
    purchase,
    collect_sorted_rows,
    sheet_file,
    tenant,
    upload,
)


@pytest.fixture
def log(workspace):
    return workspace.log("stream")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes any rows to a new file in a table's inbox and returns that inbox's stream."""
    file_ids = itertools.count()

    def append_to_source(table, *rows, inbox="inbox"):
        inbox = tmp_path / inbox / table
        inbox.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]),
                inbox / f"{next(file_ids)}.parquet",
            )
        return read_file_stream(spark, table, str(inbox))

    return append_to_source


def crash_at_commit(monkeypatch, writer, committed):
    """Run a stream and fail its micro-batch just before or after the commit, so Spark replays it on restart."""
    original_commit = Run.commit

    def crash(run):
        if committed:
            original_commit(run)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Run, "commit", crash)
        run_available_now(writer)


def test_delivers_rows_once_using_initial_watermark_and_registry(
    make_tables, deliver, log
):
    tables = make_tables(
        tenants=[tenant()], job_watermarks=[mark(1, "prep", "2025-01-01")]
    )
    run_available_now(
        prep.deliver_prep_rows(
            deliver("purchases", purchase(1, date_text="3/1/2025")), tables, log
        )
    )
    updated_tables = make_tables(
        tenants=[tenant(email="")], job_watermarks=[mark(2, "prep", "2025-03-01")]
    )
    run_available_now(
        prep.deliver_prep_rows(
            deliver("purchases", purchase(2, date_text="1/1/2025")), updated_tables, log
        )
    )
    output_paths = set(local(log.output).rglob("*"))
    run_available_now(prep.deliver_prep_rows(deliver("purchases"), updated_tables, log))
    assert set(local(log.output).rglob("*")) == output_paths
    dates = [
        [row[0] for row in read_csv_parts(run.path("sheets/tenant_id=1"))[0]]
        for run in log.history()
    ]
    assert dates == [["Order Date", "2025-03-01"], ["Order Date", "2025-01-01"]]


@pytest.mark.parametrize("committed", [False, True])
def test_replayed_batch_is_counted_once(deliver, log, monkeypatch, committed):
    crash_at_commit(
        monkeypatch,
        costs.track_latest_costs(deliver("purchases", purchase(1, cogs="4")), log),
        committed,
    )
    run_available_now(
        costs.track_latest_costs(
            deliver("purchases", purchase(2, cogs="2", date_text="1/1/2025")), log
        )
    )
    assert collect_sorted_rows(
        costs.LATEST_COSTS.as_of(log.latest()), "last_cost", "units", "average_cost"
    ) == [(4.0, 4, 3.0)]


def test_merge_is_idempotent_and_later_batches_write_only_changes(
    make_tables, deliver, log, monkeypatch
):
    tables = make_tables(tenants=[tenant()])
    initial_stream = deliver("purchases", purchase(1, "A", None), purchase(2, "B"))
    crash_at_commit(
        monkeypatch,
        costs.merge_into_catalogue(initial_stream, tables, log),
        committed=True,
    )
    run_available_now(
        costs.merge_into_catalogue(
            deliver("purchases", purchase(3, "A", "4")), tables, log
        )
    )
    before_df, after_df = (costs.CATALOGUE.as_of(run) for run in log.history())
    assert collect_sorted_rows(after_df, "asin", "sku") == collect_sorted_rows(
        before_df, "asin", "sku"
    )
    assert collect_sorted_rows(after_df, "asin", "sku") == collect_sorted_rows(
        log.read_all("listings"), "search_term", "seller_sku"
    )
    assert collect_sorted_rows(log.latest().read("catalogue"), "asin", "cost") == [
        ("A", 4.0)
    ]
    assert collect_sorted_rows(log.read_all("events"), "purchase_id", "kind") == [
        (1, "NEW"),
        (2, "NEW"),
        (3, "ACTUAL"),
    ]


def test_preserves_uploaded_entries_when_ids_overlap_across_tenants(
    make_tables, workspace, deliver, log
):
    uploads = [
        upload(n, "catalogue", f"ASIN,SKU,Cost,Shelf\nA,S{n},,top", n) for n in (1, 2)
    ]
    tables = make_tables(tenants=[tenant(1), tenant(2)], uploads=uploads)
    tables = tables.using(
        cost_catalogue=stage_uploaded_catalogues(tables, workspace)
        .commit()
        .path("catalogue")
    )
    run_available_now(
        costs.merge_into_catalogue(deliver("purchases", purchase(1, "B")), tables, log)
    )
    tables_without_tenants = tables.using(tenants=make_tables().read("tenants"))
    run_available_now(
        costs.merge_into_catalogue(
            deliver("purchases", purchase(2, "A", "4")), tables_without_tenants, log
        )
    )
    actual = collect_sorted_rows(
        costs.CATALOGUE.as_of(log.latest()),
        "tenant_id",
        "asin",
        "cost",
        "own_cells.text",
    )
    assert actual == [
        (1, "A", 4.0, ("top",)),
        (1, "B", 5.0, None),
        (2, "A", None, ("top",)),
    ]


@pytest.mark.parametrize("job", ["reconcile", "alerts", "fill", "new rows"])
def test_small_batch_shuffle_does_not_scale_with_state_size(
    spark, events_of, make_tables, workspace, deliver, job
):
    def build_writer(tables, log, product_ids):
        def make_stream(table, rows):
            return deliver(table, *rows, inbox=log.name)

        if job == "new rows":
            body = "ASIN\n" + "\n".join(f"P{product_id}" for product_id in product_ids)
            return sheets.extract_new_rows(
                make_stream("sheet_files", [sheet_file(product_ids[-1], body)]), log
            )
        purchases = make_stream(
            "purchases",
            [
                purchase(product_ids[0] + n, f"P{n}", str(product_ids[0]))
                for n in product_ids
            ],
        )
        if job == "fill":
            offers = make_stream(
                "repricer_offers",
                [offer(product_ids[0] + n, f"P{n}") for n in product_ids],
            )
            return fill.maintain_filled_offers(offers, purchases, log)
        return (
            costs.raise_cost_alerts if job == "alerts" else costs.merge_into_catalogue
        )(purchases, tables, log)

    def measure_second_batch_shuffle(size):
        tables = make_tables(
            tenants=[tenant()],
            cost_catalogue=[catalogue_entry(n, f"P{n}", 1.0) for n in range(size)],
        )
        log = workspace.log(f"state of {size}")
        run_available_now(build_writer(tables, log, range(size)))
        events = events_of(
            lambda: run_available_now(
                build_writer(tables, log, range(size - 5, size + 5))
            )
        )
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    # Only the batch is small enough to be broadcast, as it would be in production.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert (
            0
            < measure_second_batch_shuffle(20_000)
            <= 1.5 * measure_second_batch_shuffle(200)
        )


def test_late_first_purchase_without_cost_reverts_fill(deliver, log):
    run_available_now(
        fill.maintain_filled_offers(
            deliver("repricer_offers", offer(1)), deliver("purchases"), log
        )
    )
    for row in (purchase(5, cogs="3"), purchase(2, cogs=None)):
        run_available_now(
            fill.maintain_filled_offers(
                deliver("repricer_offers"), deliver("purchases", row), log
            )
        )
    versions = [
        collect_sorted_rows(fill.FILLED_OFFERS.as_of(run), "status", "cost")
        for run in log.history()
    ]
    assert versions == [
        [("waiting", None)],
        [("filled", 3.0)],
        [("first_costless", None)],
    ]


def test_duplicate_upload_is_processed_once(make_tables, deliver, log):
    after_upload = NOON + dt.timedelta(microseconds=1)
    tables = make_tables(
        purchases=[
            purchase(2, cogs="3"),
            purchase(1, cogs="9", entered_at=after_upload),
        ]
    )
    candidates = fill.materialize_first_purchase_candidates(tables)
    offers_upload = upload(1, "offers", "cost,asin\n,A\n,B")
    run_available_now(
        fill.process_uploads(deliver("uploads", offers_upload), candidates, log)
    )
    run_available_now(
        fill.process_uploads(
            deliver("uploads", offers_upload, upload(2, "offers", '"')), candidates, log
        )
    )
    assert collect_sorted_rows(log.read_all("answers")) == [
        (1, 1, "done", 2, 1, 1),
        (2, 1, "broken", None, None, None),
    ]
    assert [
        read_part_files(run.path("exports/upload_id=1")) for run in log.history()
    ] == [["cost,asin\n3.0,A\n,B\n"], []]


def test_new_rows_exclude_reappearing_row_but_include_extra_duplicate(deliver, log):
    first_file = sheet_file(1, "ASIN\nA\nB")
    run_available_now(
        sheets.extract_new_rows(
            deliver("sheet_files", first_file, sheet_file(2, "ASIN\nB")), log
        )
    )
    updated_stream = deliver(
        "sheet_files", first_file, sheet_file(3, ""), sheet_file(4, "ASIN\nB\nA\nB")
    )
    run_available_now(sheets.extract_new_rows(updated_stream, log))
    actual = collect_sorted_rows(
        log.read_all("new_rows"), "file_id", "record_no", "asin"
    )
    assert actual == [(1, 1, "A"), (1, 2, "B"), (4, 3, "B")]
    assert collect_sorted_rows(log.read_all("quarantine"), "file_id", "status") == [
        (3, "no_header")
    ]


def test_gap_of_exactly_30_minutes_extends_session_across_batches(deliver, log):
    def make_purchase_at(purchase_id, tenant_id, **offset):
        return purchase(
            purchase_id, tenant_id=tenant_id, entered_at=NOON + dt.timedelta(**offset)
        )

    run_available_now(
        prep.write_closed_entry_sessions(
            deliver(
                "purchases", make_purchase_at(1, 1), make_purchase_at(2, 2, minutes=30)
            ),
            log,
        )
    )
    second_batch = [
        make_purchase_at(3, 1, minutes=30),
        make_purchase_at(4, 1, hours=1, microseconds=1),
        make_purchase_at(5, 2, hours=1.2),
    ]
    run_available_now(
        prep.write_closed_entry_sessions(deliver("purchases", *second_batch), log)
    )
    assert collect_sorted_rows(log.read_all("sessions"), "tenant_id", "lines") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(
        prep.read_open_entry_sessions(log), "tenant_id", "lines"
    ) == [(1, 1), (2, 1)]


def test_rejects_checkpoint_that_does_not_match_commit_log(deliver, log):
    log.begin().commit()
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_available_now(
            costs.track_latest_costs(deliver("purchases", purchase(1)), log)
        )
    assert not local(get_checkpoint_path(log)).exists()


def test_all_layered_table_versions_are_readable_across_snapshots(spark, log):
    table = LayeredTable("values", ["key"], snapshot_every=3)
    expected = []
    state = {}
    for changes in ({1: "a", 2: "b"}, {2: "c"}, {2: None, 3: "d"}, {1: "e"}, {3: "f"}):
        run = log.begin()
        table.add(spark.createDataFrame(changes.items(), "key int, value string"), run)
        run.commit()
        state |= changes
        expected.append(sorted(state.items()))
    assert [collect_sorted_rows(table.as_of(run)) for run in log.history()] == expected
    assert not any(
        log.get(1).folder.rpartition("/")[2] in path
        for path in table.as_of(log.latest()).inputFiles()
    )


def test_batch_uses_aqe_and_cleans_up_intermediate_tables(spark, deliver, log):
    captured = {}

    def process_batch(batch_df, _):
        [materialized_df] = run_concurrently(spark, lambda: materialize(batch_df))
        captured.update(
            files=materialized_df.inputFiles(),
            adaptive=batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
        )

    run_available_now(
        build_idempotent_writer(deliver("purchases", purchase(1)), log, process_batch)
    )
    assert captured["adaptive"] == "true"
    assert [local(path).exists() for path in captured["files"]] == [False]
