"""Preview the next reconciliation for read-only reports."""

from __future__ import annotations

from costloom.operators.reconciliation import (
    BATCH_TEXTS,
    Reconciliation,
    reconcile,
    materialize_batch,
)
from costloom.sources import typed
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import Tables
from costloom.sources.watermarks import read_pending_purchases


def pending_reconciliation(tables: Tables) -> Reconciliation:
    """Reconcile purchases since the stored watermark against the stored catalogue, for tenants with a sheet."""
    return reconcile(read_pending_purchases(tables, RECONCILE), typed.catalogue(tables))


def pending_reconciliation_for_events(
    tables: Tables, *text_columns: str
) -> Reconciliation:
    """Reconcile pending purchases materialized with `text_columns`, for callers that need events or text fields."""
    return reconcile(
        materialize_batch(read_pending_purchases(tables, RECONCILE), *text_columns),
        typed.catalogue(tables),
    )


def pending_reconciliation_for_listings(tables: Tables) -> Reconciliation:
    """Reconcile pending purchases materialized with all the columns that listings require."""
    return pending_reconciliation_for_events(tables, *BATCH_TEXTS)
