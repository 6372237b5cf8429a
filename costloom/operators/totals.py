"""Per-tenant control totals across multiple tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_tenant_counts(
    tenants: DataFrame, *count_specs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Join each DataFrame's named per-tenant counts to `tenants`, defaulting to 0 for tenants with no rows."""
    for df, count_exprs in count_specs:
        totals = df.groupBy("tenant_id").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        tenants = tenants.join(totals, "tenant_id", "left")
    return tenants.fillna(
        0, [name for _, count_exprs in count_specs for name in count_exprs]
    )
