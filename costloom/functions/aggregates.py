"""Aggregate expressions shared across plans. All support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.cells import ColumnOrName, to_column


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def order_if_not_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return `order_by` where `value` is not null, otherwise null so that `min` and `min_by` skip the row."""
    return F.when(to_column(value).isNotNull(), to_column(order_by))


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value by `order_by`. Plain `min_by` returns null if the first row's value is null."""
    return F.min_by(value, order_if_not_null(value, order_by))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    return F.max_by(value, order_if_not_null(value, order_by))


def latest_purchase(*fields: str) -> Column:
    """Return a struct of `day`, `purchase_id` and `fields` for the latest day, breaking ties by highest id."""
    return F.max(F.struct("day", "purchase_id", *fields))
