"""Estimate a purchase's cost or sale price from earlier purchases and the row's other fields.

Estimates use medians on a log scale, so they are robust to outliers such as a missing decimal point in
the training data. A row has up to three candidate estimates: the median for its product code, the median
for its item name, and its other amount times the median ratio between cost and price. If all three exist,
their median is used. Otherwise the first available in that order is used, or else the global median.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.dates import date_literal
from costloom.operators.skew import lookup_join
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import Tables

TRAINING_CUTOFF = dt.date(2025, 4, 1)

# Price ranges are calibrated on the residuals from the last days of the training period.
CALIBRATION_DAYS = 90
MIN_CALIBRATION_ROWS = 20
UNCALIBRATED_SPREAD = math.log(1.5)

_LOG_LIMITS = (math.log(1e-6), math.log(cells.NUMBER_LIMIT))


def _build_features(tables: Tables, target_col: str, other_col: str) -> DataFrame:
    """Return each purchase's `known` target amount and the features used to estimate it."""
    target_amount, other_amount = (
        F.when(F.col(name) > 0, F.col(name)) for name in (target_col, other_col)
    )
    return materialize(
        typed.purchases(tables).select(
            "purchase_id",
            "tenant_id",
            "day",
            target_amount.alias("known"),
            F.log(other_amount).alias("log_other"),
            F.when(cells.is_identified("asin"), F.col("asin")).alias("code"),
            F.when(
                cells.null_if_missing("item_name").isNotNull(), F.xxhash64("item_name")
            ).alias("name"),
        )
    )


def _split_by_date(examples: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (known amount, dated before `cutoff`) and all remaining rows."""
    is_training = (
        F.col("known").isNotNull() & (F.col("day") < date_literal(cutoff))
    ).eqNullSafe(True)
    return examples.filter(is_training), examples.filter(~is_training)


def _steps(log_value: Column) -> Column:
    """Quantize to 0.5% steps. Quantile aggregates keep a count per distinct value, so this bounds their state."""
    return F.rint(log_value * 200) / 200


def _amount_from_log(log_value: Column) -> Column:
    return F.exp(
        F.least(F.greatest(log_value, F.lit(_LOG_LIMITS[0])), F.lit(_LOG_LIMITS[1]))
    )


def _with_log_estimate(training: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `log_estimate` and its `evidence` type. The result is empty if there are no training rows."""
    log_known = F.log("known")
    global_median, log_ratio = training.agg(
        F.median(_steps(log_known)), F.median(_steps(log_known - F.col("log_other")))
    ).first()
    for feature in ("code", "name"):
        medians = training.groupBy(feature).agg(
            F.median(_steps(log_known)).alias(f"by_{feature}")
        )
        rows = lookup_join(rows, medians, [feature])
    candidates = [
        F.col("by_code"),
        F.col("by_name"),
        F.col("log_other") + F.lit(log_ratio).cast("double"),
    ]
    candidate_median = sum(candidates) - F.least(*candidates) - F.greatest(*candidates)
    evidence = (
        F.when(F.coalesce("by_code", "by_name").isNotNull(), "history")
        .when(candidates[-1].isNotNull(), "other_amount")
        .otherwise("none")
    )
    estimate = F.coalesce(candidate_median, *candidates, F.lit(global_median))
    return rows.withColumns({"log_estimate": estimate, "evidence": evidence}).filter(
        F.lit(global_median is not None)
    )


def cost_estimate(
    spark: SparkSession, folder: str, trained_before: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate a unit cost for every purchase outside the training set, alongside its known cost if any."""
    training, to_score = _split_by_date(
        _build_features(Tables(spark, folder), "cost", "sale_amount"), trained_before
    )
    return _with_log_estimate(training, to_score).select(
        "purchase_id",
        "tenant_id",
        F.col("known").alias("known_cost"),
        _amount_from_log(F.col("log_estimate")).alias("estimate"),
    )


def sale_price_range(
    spark: SparkSession,
    folder: str,
    trained_before: dt.date = TRAINING_CUTOFF,
    coverage: float = 0.8,
) -> DataFrame:
    """Return a sale price prediction interval for every purchase outside the training set.

    The interval is the estimate plus the central `coverage` of the residuals on a holdout of the most
    recent training rows. It is calibrated per evidence type, so weaker evidence gets a wider interval.
    """
    training, to_score = _split_by_date(
        _build_features(Tables(spark, folder), "sale_amount", "cost"), trained_before
    )
    calibration_train, holdout = _split_by_date(
        training, trained_before - dt.timedelta(days=CALIBRATION_DAYS)
    )
    residual = _steps(F.log("known") - F.col("log_estimate"))
    residual_quantiles = (
        _with_log_estimate(calibration_train, holdout)
        .groupBy("evidence")
        .agg(
            F.percentile(residual, [(1 - coverage) / 2, (1 + coverage) / 2]).alias(
                "errors"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Safe to broadcast: at most three rows, one per evidence type.
    calibration = F.broadcast(
        residual_quantiles.filter(F.col("rows") >= MIN_CALIBRATION_ROWS)
    )
    bounds = F.coalesce("errors", F.lit([-UNCALIBRATED_SPREAD, UNCALIBRATED_SPREAD]))
    return (
        _with_log_estimate(training, to_score)
        .join(calibration, "evidence", "left")
        .select(
            "purchase_id",
            "tenant_id",
            F.col("known").alias("known_price"),
            _amount_from_log(F.col("log_estimate") + bounds[0]).alias("low"),
            _amount_from_log(F.col("log_estimate") + bounds[1]).alias("high"),
        )
    )
