"""Map listing fields to columns in the marketplace's listing template."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import InvalidTemplateError
from costloom.sources.tables import Tables

TEMPLATE_TAB = "Template"
HEADER_ROW = 4

# Listing fields located by header, mapped to the marketplace's header text.
LISTING_HEADERS = {
    "search_term": "Your Search Term",
    "recommended_action": "Recommended Action",
    "title": "Amazon's Title",
    "record_action": "Record Action",
    "seller_sku": "Seller SKU",
    "suggested_asin": "Merchant Suggested ASIN",
    "condition_type": "Offering Condition Type",
    "fulfillment_channel": "Fulfillment Channel Code (US)",
    "price": "Your Price USD (Sell on Amazon, US)",
}

# Listing fields with a fixed column number, regardless of that column's header.
FIXED_COLUMNS = {"batteries_required": 55, "dangerous_goods": 58}


@dataclass(frozen=True)
class TemplateLayout:
    """A template's headers and listing fields, keyed by 1-based column number, and its last used row."""

    template_id: int | None
    width: int
    last_row: int
    headers: Mapping[int, str]
    values: Mapping[int, str]


# Layout for runs configured to skip the template: the eleven fields in consecutive columns.
DEFAULT_LAYOUT = TemplateLayout(
    template_id=None,
    width=len(LISTING_HEADERS) + len(FIXED_COLUMNS),
    last_row=1,
    headers=dict(
        enumerate(
            [*LISTING_HEADERS.values(), "Batteries Required", "Dangerous Goods"], 1
        )
    ),
    values=dict(enumerate([*LISTING_HEADERS, *FIXED_COLUMNS], 1)),
)


def summarize_template_versions(cells: DataFrame) -> DataFrame:
    """Return one row per template version with its field positions, dimensions and a `usable` flag."""
    is_template_tab = F.col("tab_name") == TEMPLATE_TAB
    header = F.when(
        is_template_tab & (F.col("row_no") == HEADER_ROW), F.col("cell_text")
    )
    col_no = F.col("col_no")
    summary = cells.groupBy("template_id").agg(
        *(
            F.min(F.when(header == text, col_no)).alias(name)
            for name, text in LISTING_HEADERS.items()
        ),
        F.coalesce(F.max(F.when(is_template_tab, col_no)), F.lit(0)).alias("width"),
        F.max(F.when(is_template_tab, F.col("row_no"))).alias("last_row"),
        F.collect_list(
            F.when(header.isNotNull(), F.struct("col_no", "cell_text"))
        ).alias("header_row"),
    )
    has_all_headers = F.size(F.array_compact(F.array(*LISTING_HEADERS))) == len(
        LISTING_HEADERS
    )
    return summary.withColumn(
        "usable", has_all_headers & (F.col("width") >= max(FIXED_COLUMNS.values()))
    )


def get_current_layout(cells: DataFrame) -> TemplateLayout | None:
    """Return the latest version's layout, or None if it is missing or unusable. Older versions would be rejected."""
    latest = summarize_template_versions(cells).orderBy(F.desc("template_id")).first()
    if latest is None or not latest.usable:
        return None
    positions = {**{name: latest[name] for name in LISTING_HEADERS}, **FIXED_COLUMNS}
    fields_by_column = {col_no: name for name, col_no in positions.items()}
    return TemplateLayout(
        latest.template_id,
        latest.width,
        latest.last_row,
        dict(latest.header_row),
        fields_by_column,
    )


def require_current_layout(tables: Tables) -> TemplateLayout:
    """Return the current layout or fail fast, since a run without one would never list its new products."""
    layout = (
        get_current_layout(tables.read("template_cells"))
        if tables.has("template_cells")
        else None
    )
    if layout is None:
        raise InvalidTemplateError("the newest listing template is unusable or absent")
    return layout
