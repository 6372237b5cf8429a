"""Parse user-entered spreadsheet cells into missing values, numbers, unit counts and product keys.

These expressions never raise on any text, with or without ANSI mode. Unparseable values become null.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters that Python's str.strip removes.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Cell values treated as missing. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder for a missing cell in keys and delivered files.
MISSING_TEXT = "nan"

# Marker that tenants enter as the sale price of a product that is already listed.
RESTOCK_TEXT = "Replen"

# Numbers of this magnitude or greater are treated as data entry errors.
NUMBER_LIMIT = 1e12

PRODUCT_CODE_LENGTH = 10

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Fast path: almost all numbers match this pattern, which needs no second parse for the range check.
_SHORT_DECIMAL = r"[0-9]{1,11}+(?:\.[0-9]*+)?+"
# Zero or more WHITE_SPACE characters.
_PADDING = r"[\h\v\x1c-\x1f&&[^\u180e]]*+"


def to_column(cell: ColumnOrName) -> Column:
    return F.col(cell) if isinstance(cell, str) else cell


def by_name(name: str) -> Column:
    """Reference a column by a tenant-supplied name, quoted because it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def once(expr: Column) -> Column:
    """Evaluate `expr` once in a separate operator, for a column that is both filtered on and selected.

    Catalyst inlines a projected expression into every filter on it, which would parse each cell twice.
    It cannot inline the output of a generator.
    """
    return F.explode(F.array(expr))


@cache
def _missing_literals() -> list[Column]:
    return [F.lit(marker) for marker in MISSING_MARKERS]


def null_if_missing(cell: ColumnOrName) -> Column:
    """Return the raw cell, or null if it is missing."""
    cell = to_column(cell)
    return F.when(~cell.isin(_missing_literals()), cell)


def text_or_default(cell: ColumnOrName, default: str = MISSING_TEXT) -> Column:
    """Return the raw cell, or `default` if it is missing."""
    return F.coalesce(null_if_missing(cell), F.lit(default))


def trimmed(cell: ColumnOrName) -> Column:
    return F.btrim(cell, F.lit(WHITE_SPACE))


def is_padded(cell: ColumnOrName) -> Column:
    """Check whether a non-empty cell has leading or trailing whitespace."""
    whitespace = F.lit(WHITE_SPACE)
    return whitespace.contains(F.substring(cell, 1, 1)) | whitespace.contains(
        F.substring(cell, -1, 1)
    )


def trimmed_match(cell: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed cell if it fully matches `pattern`, otherwise null. Scans the text only once."""
    return F.get(
        F.regexp_extract_all(cell, F.lit(rf"\A{_PADDING}({pattern}){_PADDING}\z"), 1), 0
    )


def ascii_lower(cell: ColumnOrName) -> Column:
    return F.translate(cell, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(cell: ColumnOrName) -> Column:
    return F.translate(cell, string.ascii_lowercase, string.ascii_uppercase)


def strip_dollar_signs(cell: ColumnOrName) -> Column:
    return F.replace(cell, F.lit("$"))


def strip_currency_formatting(cell: ColumnOrName) -> Column:
    return F.replace(strip_dollar_signs(cell), F.lit(","))


def null_if_out_of_range(value: ColumnOrName) -> Column:
    """Return the double unchanged, or null if it is NaN or its magnitude is at least NUMBER_LIMIT."""
    return F.when(F.abs(value) < NUMBER_LIMIT, to_column(value))


def number(cell: ColumnOrName) -> Column:
    """Parse a cell in decimal notation as a double. A plain cast would also accept '5d', 'inf' and '0x1p3'."""
    fast_path, fallback = (
        trimmed_match(cell, pattern).cast("double")
        for pattern in (_SHORT_DECIMAL, _DECIMAL)
    )
    return F.coalesce(fast_path, null_if_out_of_range(fallback))


def parse_amount(cell: ColumnOrName) -> Column:
    """Parse the cell as a monetary amount, ignoring dollar signs and commas."""
    return number(strip_currency_formatting(cell))


def is_invalid_amount(cell: ColumnOrName) -> Column:
    """Check whether a non-missing cell has content besides dollar signs and commas but is not a valid amount."""
    return (strip_currency_formatting(text_or_default(cell, "")) != "") & parse_amount(
        cell
    ).isNull()


def units(cell: ColumnOrName) -> Column:
    """Parse the cell as a unit count from 1 to 999,999."""
    return trimmed_match(cell, "(?=0*[1-9])[0-9]{1,6}").cast("int")


def key(cell: ColumnOrName) -> Column:
    """Return the join key for products and SKUs: trimmed, case-sensitive, and 'nan' if missing."""
    return trimmed(text_or_default(cell))


def is_identified(product_key: ColumnOrName) -> Column:
    """Check whether a key identifies a product, meaning it is neither blank nor the missing-value placeholder."""
    return ~to_column(product_key).isin(MISSING_TEXT, "")


def is_valid_product_code(product_key: ColumnOrName) -> Column:
    """Check whether a key matches the marketplace product code format."""
    return to_column(product_key).rlike(rf"\A[A-Z0-9]{{{PRODUCT_CODE_LENGTH}}}\z")


def is_restock(sale_price: ColumnOrName) -> Column:
    """Check whether the sale price equals the restock marker, ignoring dollar signs and padding. Never null."""
    # The first condition only short-circuits the much more expensive second one for regular prices.
    return to_column(sale_price).contains(RESTOCK_TEXT[0]) & trimmed(
        strip_dollar_signs(sale_price)
    ).eqNullSafe(RESTOCK_TEXT)


def mentions_restock(cell: ColumnOrName) -> Column:
    """Check whether the cell contains the restock marker (case-insensitive)."""
    return to_column(cell).rlike(f"(?i){RESTOCK_TEXT}")


def fingerprint(columns: Iterable[ColumnOrName]) -> Column:
    """Return a SHA-256 hash of the columns, so that rows can be compared without shuffling long strings."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
