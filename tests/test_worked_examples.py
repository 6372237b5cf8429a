"""Small cases with hand-computed results, as an independent check on both the plans and their SQL equivalents."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from costloom.queries import all_queries
from costloom.runtime.runs import Workspace
from tests.support import (
    NOON,
    read_csv_parts,
    catalogue_entry,
    local,
    mark,
    offer,
    purchase,
    collect_sorted_rows,
    sheet_file,
    tenant,
)

QUERIES = all_queries()


def on(month, day):
    return dt.date(2025, month, day)


def noon_on(month, day):
    return NOON.replace(month=month, day=day)


@pytest.fixture
def query(spark, make_tables, workspace, monkeypatch):
    """Collect a query's sorted rows for the given tables (one tenant by default), writing output to `workspace`."""
    monkeypatch.setattr(Workspace, "fresh", lambda spark, name: workspace)
    return lambda name, **rows: collect_sorted_rows(
        QUERIES[name](spark, make_tables(**{"tenants": [tenant()], **rows}).folder)
    )


def test_prep_restart(query, workspace):
    rows = [
        purchase(1, 'a "b"\r\n'),
        purchase(2, date_text="2/28/2025", entered_at=noon_on(2, 28)),
        purchase(3, date_text="2/27/2025", entered_at=noon_on(3, 2)),
        purchase(4, date_text="4/1/2025", entered_at=noon_on(4, 1), sale_price="ask"),
        purchase(5, date_text="7/2/2025", entered_at=noon_on(7, 2)),
    ]
    assert query(
        "prep_restart", purchases=rows, job_watermarks=[mark(1, "prep", "2025-01-10")]
    ) == [
        (1, 1, 1, on(1, 10), "2025-01-10", 'a "b"\r\n', "11.5"),
        (1, 2, 1, on(1, 10), "2025-02-28", "A", "11.5"),
        (2, 2, 1, on(2, 28), "2025-02-28", "A", "11.5"),
        (2, 4, 1, on(2, 28), "2025-04-01", "A", ""),
    ]
    assert len(list(local(workspace.output).rglob("*.csv"))) == 2


def test_prep_restart_does_not_launch_task_per_tenant(query, events_of):
    tenant_ids, actual = range(1, 81), []
    asins = [" a,b ", "", 'é\r"\n\n\\', "x" * 200_000]
    rows = [
        purchase(n, asins[n - 1] if n <= 4 else f"P{n}", tenant_id=max(n - 3, 1))
        for n in range(1, 84)
    ]
    events = events_of(
        lambda: actual.extend(
            query("prep_restart", tenants=list(map(tenant, tenant_ids)), purchases=rows)
        )
    )
    assert max(
        event["Stage Info"]["Number of Tasks"]
        for event in events
        if "Stage Info" in event
    ) < len(tenant_ids)
    assert [(*row[:3], row[5]) for row in actual] == [
        (1, row["purchase_id"], row["tenant_id"], row["asin"] or "nan") for row in rows
    ]


def test_reconcile_restart(query):
    rows = [
        purchase(1, cogs=None),
        purchase(2, cogs="4", date_text="2/1/2025"),
        purchase(3, "B", date_text="1/31/2025", entered_at=noon_on(3, 1)),
        purchase(4, cogs="6", date_text="3/1/2025", entered_at=noon_on(3, 1)),
    ]
    assert query(
        "reconcile_restart",
        purchases=rows,
        job_watermarks=[mark(1, "reconcile", "2025-01-01")],
    ) == [
        (1, 1, 1, on(1, 1), "A", "NEW", None, None),
        (1, 2, 1, on(1, 1), "A", "ACTUAL", None, 4.0),
        (2, 2, 1, on(2, 1), "A", "NOOP", 4.0, 4.0),
        (2, 4, 1, on(2, 1), "A", "POTENTIAL", 4.0, 6.0),
    ]


def test_prep_delivery_audit(query):
    watermarks = [
        mark(1, "prep", "2025-01-10", noon_on(1, 10)),
        mark(2, "prep", "2025-01-20", noon_on(1, 20)),
    ]
    purchase_dates = [
        ("1/9/2025", 9),
        ("1/10/2025", 10),
        ("1/9/2025", 11),
        ("1/20/2025", 21),
        ("soon", 1),
        ("1/15/2025", 15),
    ]
    rows = [
        purchase(purchase_id, date_text=text, entered_at=noon_on(1, day))
        for purchase_id, (text, day) in enumerate(purchase_dates)
    ]
    assert [
        row[2:]
        for row in query(
            "prep_delivery_audit", purchases=rows, job_watermarks=watermarks
        )
    ] == [
        (1, 1, "once"),
        (2, 1, "repeated"),
        (0, None, "lost"),
        (0, None, "pending"),
        (0, None, "undated"),
        (1, 2, "once"),
    ]


def test_watermark_advance(query, workspace):
    rows = [
        purchase(1, date_text="3/1/2025", sale_price="Replen"),
        purchase(2, tenant_id=2),
    ]
    watermarks = [mark(1, "prep", "2025-01-05"), mark(2, "reconcile", "2025-02-01")]
    actual = query(
        "watermark_advance",
        tenants=[tenant(), tenant(2, email="")],
        purchases=rows,
        job_watermarks=watermarks,
    )
    assert actual == [
        (1, "prep_new_york", on(1, 5), on(7, 1)),
        (1, "prep_utc", on(1, 5), on(7, 2)),
        (1, "reconcile_shared", on(2, 1), on(3, 1)),
        (1, "reconcile_tenant", on(2, 1), on(3, 1)),
        (2, "reconcile_shared", on(2, 1), on(3, 1)),
        (2, "reconcile_tenant", on(2, 1), on(2, 1)),
    ]
    lines = (
        line
        for path in local(workspace.output).rglob("*.json")
        for line in path.read_text().splitlines()
    )
    saved_watermarks = [
        (record["tenant_id"], record["last_processed_date"])
        for record in map(json.loads, lines)
    ]
    assert sorted(saved_watermarks) == sorted((row[0], str(row[3])) for row in actual)


def test_watermark_scope_replay(query):
    rows = [
        purchase(1, date_text="3/1/2025"),
        purchase(2, date_text="1/1/2025", entered_at=noon_on(1, 12)),
        purchase(3, date_text="1/13/2025", entered_at=noon_on(1, 13)),
        purchase(4, date_text="1/13/2025", entered_at=noon_on(1, 13), tenant_id=2),
    ]
    actual = query(
        "watermark_scope_replay", tenants=list(map(tenant, (1, 2, 3))), purchases=rows
    )
    assert actual == [(1, 3, 1, 1), (2, 1, 1, 0), (3, 0, 0, 0)]


def test_catalogue_change_feed(query):
    entries = [
        catalogue_entry(1),
        catalogue_entry(2, cost=9.0),
        catalogue_entry(3, cost=5.0),
        catalogue_entry(4, "E"),
        catalogue_entry(5, "E", 2.0),
        catalogue_entry(6, "K", 1.0),
    ]
    rows = [
        purchase(1, cogs=None),
        purchase(2),
        purchase(3, "E", None),
        purchase(4, "K"),
        purchase(5, "N"),
    ]
    assert query("catalogue_change_feed", purchases=rows, cost_catalogue=entries) == [
        (1, "A", 1, "fill", None, 5.0, 2),
        (1, "A", 2, "overwrite", 9.0, 5.0, 2),
        (1, "E", 5, "erase", 2.0, None, 3),
        (1, "N", None, "insert", None, 5.0, 5),
    ]


def test_sheet_fetch_diff(query):
    bodies = ["ASIN,COGS\nA,1\nB,2\nB,2", '"', "COGS,ASIN,Name\n2,B,N/A\n3,A,"]
    assert query(
        "sheet_fetch_diff",
        sheet_files=[sheet_file(*file) for file in enumerate(bodies, 1)],
    ) == [
        (3, "added", 2, 1, 1, "A", "3"),
        (3, "removed", 1, 1, 1, "A", "1"),
        (3, "removed", 3, 1, 1, "B", "2"),
    ]


def test_restock_list_price(query):
    prices = [
        ("1/10/2025", "Replen"),
        ("1/7/2025", "9"),
        ("1/7/2025", "$0.50"),
        ("1/8/2025", "0"),
        ("1/11/2025", "7"),
    ]
    rows = [
        purchase(purchase_id, date_text=date, sale_price=price)
        for purchase_id, (date, price) in enumerate(prices)
    ]
    actual = query(
        "restock_list_price", purchases=[*rows, purchase(9, "B", sale_price="Replen")]
    )
    assert actual == [(0, 1, "A", 2, 3, Decimal("0.57")), (9, 1, "B", None, None, None)]


def test_tenant_cost_index(query):
    rows = [
        purchase(1, cogs="2"),
        purchase(2, cogs="8"),
        purchase(3, cogs="1", tenant_id=2),
        purchase(4, "B", "99"),
    ]
    assert query("tenant_cost_index", purchases=rows) == [
        (1, 1, pytest.approx(2)),
        (2, 1, pytest.approx(0.5)),
    ]


def test_stream_cost_alerts(query):
    purchase_costs = [
        ("A", "6"),
        ("B", "1"),
        ("A", "5"),
        ("A", "6"),
        ("B", None),
        ("B", "2"),
        ("A", "7"),
        ("B", "1"),
    ]
    rows = [
        purchase(purchase_id, *fields)
        for purchase_id, fields in enumerate(purchase_costs)
    ]
    actual = query(
        "stream_cost_alerts",
        purchases=rows,
        cost_catalogue=[catalogue_entry(1, cost=5.0), catalogue_entry(2, "B")],
    )
    assert actual == [
        (0, 1, "A", 1, 5.0, 6.0),
        (5, 1, "B", 1, 1.0, 2.0),
        (6, 1, "A", 2, 5.0, 7.0),
    ]


def test_stream_daily_inbound(query, workspace):
    rows = [
        purchase(1, date_text="12/1/2025", amount_purchased="some"),
        purchase(2, entered_at=noon_on(1, 17)),
        purchase(3, " late ", entered_at=noon_on(1, 18), amount_purchased="3"),
        purchase(4, date_text="soon"),
    ]
    assert query("stream_daily_inbound", purchases=rows) == [
        (1, on(1, 10), 1, 2, 1, 3),
        (1, on(12, 1), 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        workspace.log("late_rows").read_all("late_rows"), "purchase_id", "asin"
    ) == [(3, " late ")]


def test_offers_fill_from_catalogue(query, workspace):
    offers = [offer(1, cost="0"), offer(2), offer(3, "B"), offer(4, "C")]
    rows = [purchase(1), purchase(2, "B", None), purchase(3, "B", "7")]
    actual = query("offers_fill_from_catalogue", repricer_offers=offers, purchases=rows)
    assert [row[3:] for row in actual] == [
        (0.0, "offer"),
        (5.0, "purchase"),
        (7.0, "catalogue"),
        (None, "none"),
    ]
    [[headers, *records]] = read_csv_parts(
        workspace.log("fill_from_catalogue").latest().path("exports/tenant_id=1")
    )
    assert [record[headers.index("cost")] for record in records] == [
        "0.0",
        "5.0",
        "7.0",
        "",
    ]


def test_nightly_ledger(query):
    rows = [
        purchase(1),
        purchase(2, cogs="6"),
        purchase(3, "N"),
        purchase(4, "Q", sale_price="ask"),
    ]
    rows += [purchase(5, "R", sale_price="Replen"), purchase(6, tenant_id=2)]
    assert query(
        "nightly_run",
        tenants=[tenant(), tenant(2, sheet=None)],
        purchases=rows,
        cost_catalogue=[catalogue_entry(1), catalogue_entry(2, tenant_id=2)],
        repricer_offers=[offer(1, "R"), offer(2, cost="1"), offer(3, tenant_id=2)],
    ) == [(1, 5, 3, 2, 1, 1, 1, 1, 1), (2, 0, 1, 0, 0, 0, 0, 0, 1)]
