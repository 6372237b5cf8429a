"""Forecast each tenant's weekly units.

Most tenants buy in bursts, so a simple mean overestimates the typical week. The forecast is the square
of an exponentially weighted mean of the square roots of the weekly totals. It stays close to the
median and decays to zero for inactive tenants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.aggregates import total
from costloom.functions.dates import date_literal
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import Tables

FIRST_FORECAST_WEEK = dt.date(2025, 5, 5)

# The half-life with the lowest absolute error in a backtest on all tenants' most recent weeks is used.
HALF_LIVES_IN_WEEKS = (2, 4, 8, 16)


def _smoothed_level(origin: int, half_life: int) -> Column:
    """Aggregate a tenant's weekly totals into the forecast as of the start of week `origin`."""
    decay = 0.5 ** (1 / half_life)
    age = F.when(F.col("week") < origin, origin - 1 - F.col("week"))
    # Weeks without purchases have no row but count as zero, back to the tenant's first week.
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.pow(F.sum(F.sqrt("units") * F.pow(decay, age)) / total_weight, 2)


def inbound_forecast(
    spark: SparkSession,
    folder: str,
    first_week: dt.date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly units from the history before `first_week`, alongside actuals and a naive baseline.

    The naive baseline repeats the last `weeks` weeks of history.
    """
    start = date_literal(first_week)
    purchases = typed.purchases(Tables(spark, folder), having=["day", "units"])
    week = F.floor(F.datediff("day", start) / 7).alias("week")
    weekly_units = purchases.groupBy("tenant_id", week).agg(
        F.sum("units").alias("units")
    )

    def weekly_totals(offsets: range) -> Column:
        return F.array(
            *(
                total(F.when(F.col("week") == offset, F.col("units")))
                for offset in offsets
            )
        )

    def smoothed_levels(origin: int) -> Column:
        return F.array(
            *(_smoothed_level(origin, half_life) for half_life in HALF_LIVES_IN_WEEKS)
        )

    tenants = weekly_units.groupBy("tenant_id").agg(
        F.min("week").alias("first_week"),
        weekly_totals(range(-weeks, 0)).alias("recent"),
        weekly_totals(range(weeks)).alias("actual"),
        smoothed_levels(-weeks).alias("rehearsals"),
        smoothed_levels(0).alias("forecasts"),
    )
    tenants = materialize(tenants.filter("first_week < 0"))
    backtests = tenants.select(
        F.posexplode("rehearsals").alias("choice", "level"),
        F.explode("recent").alias("units"),
    )
    errors = backtests.groupBy("choice").agg(
        total(F.abs(F.col("level") - F.col("units"))).alias("error")
    )
    best_half_life_index = errors.agg(
        F.min_by("choice", F.struct("error", "choice"))
    ).scalar()
    return tenants.select(
        "*", F.posexplode("actual").alias("ahead", "actual_units")
    ).select(
        "tenant_id",
        F.date_add(start, F.col("ahead") * 7).alias("week_start"),
        "actual_units",
        F.get("recent", "ahead").alias("naive_units"),
        F.get("forecasts", best_half_life_index).alias("forecast_units"),
    )
