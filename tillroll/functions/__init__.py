"""Column expressions shared by the analyses. All are built-in Spark
expressions, so they compile into whole-stage generated code."""

from tillroll.functions.parsing import (
    parse_decimal_text,
    parse_price,
    parse_rate,
    normalize_code,
    price_status,
)
from tillroll.functions.ratios import pct, ratio

__all__ = [
    "parse_decimal_text",
    "parse_price",
    "parse_rate",
    "normalize_code",
    "price_status",
    "pct",
    "ratio",
]
