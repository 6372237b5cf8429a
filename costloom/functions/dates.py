"""Parsing for user-entered dates, and date arithmetic that is independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.cells import (
    ColumnOrName,
    to_column,
    null_if_missing,
    trimmed_match,
)

# Matches the years 1678 to 2261. Years outside this range are treated as typos.
_YEAR = "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE = f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}|{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME})?"

PARSEABLE_STYLES = ("slashes", "iso", "iso_time")

_SECONDS_PER_DAY = 86_400


def day(cell: ColumnOrName) -> Column:
    """Parse a date in M/d/yyyy, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss format, returning null for anything else.

    The format is detected per cell. Validating with a regex and casting once is much cheaper than
    trying three formatters, each of which throws internally on the other two formats.
    """
    year_first = F.regexp_replace(
        trimmed_match(cell, _DATE), r"\A([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2"
    )
    return year_first.try_cast("date")


def date_style(cell: ColumnOrName) -> Column:
    """Classify the cell's date format as one of PARSEABLE_STYLES, 'missing' or 'unreadable'."""
    cell = to_column(cell)
    return (
        F.when(null_if_missing(cell).isNull(), "missing")
        .when(day(cell).isNull(), "unreadable")
        .when(cell.contains("/"), "slashes")
        .when(cell.contains(":"), "iso_time")
        .otherwise("iso")
    )


def date_literal(value: dt.date) -> Column:
    """Return a date literal. Casting from a string preserves dates before the Gregorian cutover."""
    return F.lit(value.isoformat()).cast("date")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def month_number(date: ColumnOrName) -> Column:
    """Return an absolute month index that increases across years."""
    return F.year(date) * 12 + F.month(date)
