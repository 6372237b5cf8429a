"""Reconciliation: merge new purchases into each tenant's cost catalogue in sheet order."""
