"""Reusable table operators built from Spark's relational operators."""

from tillroll.operators.joins import bounded_broadcast, join_null_safe
from tillroll.operators.lines import (
    current_lines,
    split_valid_lines,
    with_prices,
    line_revenue,
)
from tillroll.operators.windows import top_k_per_group, running_sum, previous_value

__all__ = [
    "bounded_broadcast",
    "join_null_safe",
    "current_lines",
    "split_valid_lines",
    "with_prices",
    "line_revenue",
    "top_k_per_group",
    "running_sum",
    "previous_value",
]
