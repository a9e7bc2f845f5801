"""Parsing of exported text numbers.

Prices and rates arrive as text. A value counts as a number only if, after
removing surrounding spaces, it is a plain decimal: an optional sign, digits,
an optional fraction and an optional exponent. Currency symbols, thousands
separators, unit suffixes and decimal commas are not repaired: '$5.00',
'1,200.00', '12.00 USD' and '0,8949' are not numbers. A number that does not fit
the target decimal type is not a price either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.sources.schemas import PRICE_TYPE, RATE_TYPE

# The accepted shape of a plain decimal number.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text: Column | str) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def parse_decimal_text(text: Column | str, dtype: DecimalType) -> Column:
    """Text to ``dtype``, rounded half up to its scale; NULL if not a number
    or too large for the type."""
    trimmed = strip(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast(dtype))


def parse_price(text: Column | str = "unit_price_raw") -> Column:
    """Unit price in USD as ``decimal(10,2)``."""
    return parse_decimal_text(text, PRICE_TYPE)


def parse_rate(text: Column | str = "exchange") -> Column:
    """Exchange rate (local units per USD) as ``decimal(12,6)``."""
    return parse_decimal_text(text, RATE_TYPE)


def normalize_code(code: Column | str = "currency_code") -> Column:
    """Currency code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(code)))


def price_status(raw: Column | str = "unit_price_raw") -> Column:
    """'ok' if the price parses, 'missing' if the text is NULL or blank,
    otherwise 'invalid'."""
    raw = _col(raw)
    return (
        F.when(parse_price(raw).isNotNull(), F.lit("ok"))
        .when(raw.isNull() | (strip(raw) == ""), F.lit("missing"))
        .otherwise(F.lit("invalid"))
    )
