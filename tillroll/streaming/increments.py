"""Interval-by-interval merge of the order line log into the current lines.

Each run takes the rows that arrived in one half-open ``loaded_at`` interval,
sends rows without an order number to a quarantine folder of that interval,
upserts the rest, and then records the interval as done. A restart skips the
recorded intervals; an interval interrupted before its record is simply run
again, which the idempotent upsert allows. Every interval's outputs are
written with overwrite, so a rerun replaces rather than duplicates them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.streaming.upsert import DEFAULT_BLOCK_SIZE, upsert_latest

Interval = tuple[dt.datetime, dt.datetime]


def _interval_id(interval: Interval) -> str:
    return f"{interval[0]:%Y%m%dT%H%M%S%f}-{interval[1]:%Y%m%dT%H%M%S%f}"


def processed_intervals(spark: SparkSession, progress_path: str) -> set[str]:
    """Identifiers of the intervals already recorded as done."""
    try:
        done = spark.read.option("recursiveFileLookup", "true").parquet(progress_path)
        return {r[0] for r in done.select("interval_id").collect()}
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without data files
            raise
        return set()


def yearly_intervals(order_lines: DataFrame) -> list[Interval]:
    """Consecutive calendar-year intervals covering every ``loaded_at``."""
    bounds = order_lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if bounds[0] is None:
        return []
    years = range(bounds[0].year, bounds[1].year + 1)
    return [(dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in years]


def merge_order_lines_increment(
    order_lines: DataFrame,
    intervals: Sequence[Interval],
    target: str,
    quarantine: str,
    progress: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> list[str]:
    """Apply ``intervals`` in time order; return the identifiers applied now."""
    spark = order_lines.sparkSession
    done = processed_intervals(spark, progress)
    applied = []
    for interval in sorted(intervals):
        iid = _interval_id(interval)
        if iid in done:
            continue
        start, end = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in interval)
        rows = order_lines.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        rows.where(F.col("order_number").isNull()).write.mode("overwrite").parquet(f"{quarantine}/{iid}")
        upsert_latest(rows.where(F.col("order_number").isNotNull()), target, block_size)
        record = spark.createDataFrame(
            [(iid, interval[0], interval[1])],
            "interval_id string, start timestamp_ntz, end timestamp_ntz",
        )
        record.write.mode("overwrite").parquet(f"{progress}/{iid}")
        applied.append(iid)
    return applied
