"""Predict which products will be repurchased."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.dates import date_literal
from costloom.operators.skew import lookup_join
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

PREDICTION_START = dt.date(2025, 4, 1)
HORIZON_DAYS = 61

# Half-life of a purchase's weight in the product's momentum feature.
_HALF_LIFE_DAYS = 60


def _build_labelled_snapshots(
    purchases: DataFrame, as_of_dates: list[dt.date], horizon_days: int
) -> DataFrame:
    """Aggregate each product's history before each as-of date, labelled by repurchase within the horizon."""
    rows = purchases.withColumn(
        "as_of", F.explode(F.array(*map(date_literal, as_of_dates)))
    )
    age = F.datediff("as_of", "day")
    past_day = F.when(age > 0, F.col("day"))
    products = (
        rows.filter(age > -horizon_days)
        .groupBy(*PRODUCT_KEY, "as_of")
        .agg(
            F.max(past_day).alias("last_day"),
            F.min(past_day).alias("first_day"),
            F.count(past_day).alias("purchases"),
            F.sum(F.when(age > 0, F.pow(0.5, age / _HALF_LIFE_DAYS))).alias("momentum"),
            F.bool_or(age <= 0).alias("bought_again"),
        )
    )
    products = materialize(products.filter("purchases > 0"))
    tenants = products.groupBy("tenant_id", "as_of").agg(
        F.max("last_day").alias("tenant_last_day")
    )
    return lookup_join(products, tenants, ["tenant_id", "as_of"])


def _feature_columns() -> list[Column]:
    recency = (
        F.log(F.datediff("as_of", day))
        for day in ("last_day", "first_day", "tenant_last_day")
    )
    return [
        *recency,
        F.log("purchases"),
        F.log1p("momentum"),
        (F.col("last_day") > F.col("first_day")).cast("double"),
    ]


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds. Fall back to recency if either class is missing."""
    features = _feature_columns()
    label = F.col("bought_again").cast("double").alias("label")
    if training.select("bought_again").distinct().count() < 2:
        return 2 - features[0]
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"), label
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
    weighted_features = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(weighted_features, F.lit(model.intercept))


def restock_prediction(
    spark: SparkSession,
    folder: str,
    start: dt.date = PREDICTION_START,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each product's probability of repurchase within the horizon, alongside the actual outcome.

    The model is trained on a snapshot from one horizon earlier, whose labels are all known by
    `start`. No data dated on or after `start` leaks into training or scoring.
    """
    training_date = start - dt.timedelta(days=horizon_days)
    purchases = typed.purchases(Tables(spark, folder), having=["asin", "day"])
    snapshots = _build_labelled_snapshots(
        purchases, [training_date, start], horizon_days
    )
    training, to_score = (
        snapshots.filter(F.col("as_of") == date_literal(date))
        for date in (training_date, start)
    )
    probability = 1 / (1 + F.exp(-_fit_log_odds(training)))
    return to_score.select(
        *PRODUCT_KEY, "last_day", "bought_again", probability.alias("probability")
    )
