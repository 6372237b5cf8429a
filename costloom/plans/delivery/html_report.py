"""Render each tenant's cost report as an HTML document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import money
from costloom.functions.markup import wrap_in_tags, escape_xml
from costloom.operators.reconciliation import ACTUAL, NEW, NOOP, POTENTIAL
from costloom.operators.totals import with_tenant_counts
from costloom.plans.reconcile.job import REPORT_BY_KIND
from costloom.plans.reconcile.pending import pending_reconciliation_for_events
from costloom.plans.reconcile.reports import build_report_lines
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import materialize
from costloom.sinks.text_files import write_lines
from costloom.sources.registry import RECONCILE, get_eligible_tenants
from costloom.sources.tables import Tables

REPORT_TITLE = "New listings and cost changes"

_HTML_HEADER = f"""<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>{REPORT_TITLE}</title><style>
body {{ font-family: sans-serif }} table {{ border-spacing: 0 }}
th, td {{ border-bottom: 1px solid silver; padding: 0.4em 0.8em; text-align: left }}
.up {{ color: firebrick }} .down {{ color: seagreen }}
</style></head><body><h1>{REPORT_TITLE}</h1>"""
_HTML_FOOTER = (
    "<p>Suggested updates have not been applied to your catalogue.</p></body></html>"
)

# Report sections in display order, each with its heading and column titles.
_PRODUCT_COLUMNS = {"asin": "ASIN", "sku": "SKU", "item_name": "Name"}
_SECTIONS = {
    ACTUAL: ("Completed updates", {**_PRODUCT_COLUMNS, "new_cost": "New cost"}),
    POTENTIAL: (
        "Suggested updates",
        {
            **_PRODUCT_COLUMNS,
            "old_cost": "Old cost",
            "new_cost": "New cost",
            "difference": "Difference",
        },
    ),
    NEW: ("New products", {**_PRODUCT_COLUMNS, "new_cost": "Initial cost"}),
}
_OPENING, _ROW, _CLOSING = range(3)


def _table_cell(name: str) -> Column:
    if name == "difference":
        return F.format_string('<td class="%s">%s</td>', "direction", "difference")
    if name in _PRODUCT_COLUMNS:
        return wrap_in_tags("<td>", escape_xml(name), "</td>")
    return F.coalesce(
        wrap_in_tags("<td>$", money.two_decimals(name), "</td>"),
        F.lit("<td>unknown</td>"),
    )


def _value_by_kind(values: dict[str, Column | str | int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in values.items())
    )


def _line(section: Column | int, step: int, html: Column | str) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(step).alias("step"),
        F.lit(html).alias("html"),
    )


def _table_row() -> Column:
    cells = {
        kind: F.concat(*map(_table_cell, titles))
        for kind, (_, titles) in _SECTIONS.items()
    }
    return wrap_in_tags("<tr>", _value_by_kind(cells), "</tr>")


def _document_lines(events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Union the reportable events with static `html` rows. The sort keys are `section`, `step` and `purchase_id`."""
    section = _value_by_kind({kind: number for number, kind in enumerate(_SECTIONS, 1)})
    section_headers = {
        kind: f"<h2>{heading}</h2><table><tr><th>{'</th><th>'.join(titles.values())}</th></tr>"
        for kind, (heading, titles) in _SECTIONS.items()
    }
    reportable_events = events.filter(F.col("kind") != NOOP).join(
        tenants, "tenant_id", "left_semi"
    )
    rows = reportable_events.withColumns({"section": section, "step": F.lit(_ROW)})
    table_markup = F.array(
        _line(section, _OPENING, _value_by_kind(section_headers)),
        _line(section, _CLOSING, "</table>"),
    )
    page_markup = F.array(
        _line(0, _OPENING, _HTML_HEADER),
        _line(len(_SECTIONS) + 1, _CLOSING, _HTML_FOOTER),
    )
    table_markup_rows = (
        rows.select("tenant_id", "kind")
        .distinct()
        .select("tenant_id", F.inline(table_markup))
    )
    return rows.unionByName(
        table_markup_rows.unionByName(
            tenants.select("tenant_id", F.inline(page_markup))
        ),
        allowMissingColumns=True,
    )


def write_html_reports(run: Run, events: DataFrame, tenants: DataFrame) -> DataFrame:
    """Write a complete HTML document for each of `tenants`, omitting empty sections, and return the file index."""
    sort_columns = ["section", "step", "purchase_id"]
    html = F.coalesce("html", _table_row())
    return write_lines(
        run, "cost_report", "html", _document_lines(events, tenants), sort_columns, html
    )


def cost_report_html(spark: SparkSession, folder: str) -> DataFrame:
    """Render the pending reconciliation for each tenant with a sheet; return each document's location and counts."""
    tables = Tables(spark, folder)
    lines = build_report_lines(
        pending_reconciliation_for_events(tables, "item_name").with_skus()
    )
    events = materialize(lines.filter(F.col("kind") != NOOP))
    run = Workspace.fresh(spark, "html-report").log("html_report").begin()
    report_index = write_html_reports(
        run, events, get_eligible_tenants(tables.read("tenants"), RECONCILE)
    )
    run.commit()
    counts = {
        REPORT_BY_KIND[kind]: F.count_if(F.col("kind") == kind) for kind in _SECTIONS
    }
    return with_tenant_counts(report_index, (events, counts))
