"""Price calculations and formatting.

Two rounding modes are used. Prices in delivered files round the exact binary value of a double
half-even, so $0.50 with markup is 0.57. Only `format_number` does that; `round`, `bround` and
`format_string` start from the shortest decimal representation and give 0.58. Report totals deliberately
use that shortest representation, as decimals, so that sums are exact and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.cells import MISSING_TEXT, ColumnOrName, to_column

# Products are listed 15 percent above the sale price that the tenant expects.
MARKUP = 1.15

MONEY_TYPE = "decimal(38,2)"


def apply_markup(sale_price: ColumnOrName) -> Column:
    return to_column(sale_price) * MARKUP


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    return F.call_function("format_number", to_column(value), F.lit(pattern))


def two_decimals(value: ColumnOrName) -> Column:
    """Format with two decimal places, e.g. '23.00' or '0.57'."""
    return _format_number(value, "0.00")


def short_decimals(value: ColumnOrName) -> Column:
    """Format like `two_decimals` but drop a zero in the second decimal place, e.g. '23.0' or '0.57'."""
    return _format_number(value, "0.0#")


def signed_decimals(value: ColumnOrName) -> Column:
    """Format with a sign and two decimal places, e.g. '+1.25' or '-0.00'. Null becomes '+nan'."""
    return F.coalesce(_format_number(value, "+0.00;-0.00"), F.lit(f"+{MISSING_TEXT}"))


def to_cents(value: ColumnOrName) -> Column:
    """Cast a double to a decimal with two places, rounding half away from zero."""
    return to_column(value).cast("decimal(15,2)")


def money_total(value: ColumnOrName) -> Column:
    """Return the exact sum of decimal amounts, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TYPE)


def per_unit(spend: ColumnOrName, units: ColumnOrName) -> Column:
    """Return the spend per unit as a double. Decimal division would round to six places."""
    return to_column(spend).cast("double") / to_column(units)
