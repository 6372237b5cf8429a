"""Job run configuration."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from costloom.sources.tables import Tables
from costloom.sources.template import (
    DEFAULT_LAYOUT,
    TemplateLayout,
    require_current_layout,
)
from costloom.sources.watermarks import PREP_TIMEZONE, to_local_date

# Run timestamp for queries that take only a session and a folder. Fixed so that results are reproducible.
DEFAULT_CLOCK = dt.datetime(2025, 7, 2, 2, tzinfo=dt.UTC)


@dataclass(frozen=True)
class JobOptions:
    """Options for a run. Each job uses only those that apply to it.

    clock, zone: the run timestamp, and the time zone used to derive the run date.
    strict: fail on an unparseable cost or sale price instead of quarantining it.
    identified_only: exclude purchases without a product code instead of matching them to each other.
    follow_purchases: advance the prep watermark to the latest purchase date delivered, not to the run date.
    tenant_watermarks: keep a reconcile watermark per tenant, so one tenant's dates cannot skip another's rows.
    listings: whether reconciliation writes listings.
    plain_listings: write listings as eleven plain columns, so that no template is needed.
    template_workbook: the marketplace's blank workbook, whose macros and styles are preserved.
    operator: the address for failure notifications. If unset, they are queued without a recipient.
    label: a name for looking up the committed run.
    """

    clock: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))
    zone: str = PREP_TIMEZONE
    strict: bool = False
    identified_only: bool = False
    follow_purchases: bool = False
    tenant_watermarks: bool = False
    listings: bool = True
    plain_listings: bool = False
    template_workbook: bytes | None = field(default=None, repr=False)
    operator: str | None = None
    label: str | None = None

    @property
    def today(self) -> dt.date:
        return to_local_date(self.clock, self.zone)

    def layout(self, tables: Tables) -> TemplateLayout:
        return DEFAULT_LAYOUT if self.plain_listings else require_current_layout(tables)
