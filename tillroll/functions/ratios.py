"""Ratios of exact sums.

Money is summed as decimals; a ratio is formed only at the end, by dividing the
two exact values as doubles. ``try_divide`` makes a zero denominator give NULL
instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL if the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator × 100 as a double; NULL if the denominator is 0."""
    return ratio(numerator, denominator) * F.lit(100.0)
