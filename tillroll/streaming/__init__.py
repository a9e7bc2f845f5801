"""Incremental and streaming maintenance of the order line tables.

All jobs share one idempotent step, ``upsert_latest``: the current-lines rule
(latest arrival wins, ties to the larger quantity) is a commutative and
idempotent merge, so replaying a batch or an interval after a failure leaves
the same target, and the final target does not depend on how arrivals were
cut into batches.
"""

from tillroll.streaming.upsert import upsert_latest, read_target, order_block
from tillroll.streaming.increments import merge_order_lines_increment, yearly_intervals
from tillroll.streaming.jobs import (
    stream_current_lines,
    stream_daily_volume,
    stream_order_totals,
    stream_hourly_arrivals,
    read_late_lines,
    read_daily_volume,
    read_hourly_arrivals,
)

__all__ = [
    "upsert_latest",
    "read_target",
    "order_block",
    "merge_order_lines_increment",
    "yearly_intervals",
    "stream_order_totals",
    "read_late_lines",
    "read_daily_volume",
    "read_hourly_arrivals",
]
