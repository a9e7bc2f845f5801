"""Window operators: top-k per group, running sums and previous values.

Each expects a pre-aggregated input (one row per entity and period) so that a
window partition holds at most a calendar's worth of rows per group, never the
raw fact rows of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_name: str
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a group limit that also runs before the
    shuffle, so each map task forwards at most ``k`` rows per group: a hot group
    costs no more shuffle than a cold one.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def running_sum(
    df: DataFrame, partition: Sequence[str], order: Sequence[str], col: str, name: str
) -> DataFrame:
    """Running total of ``col`` in ``order`` within each partition, current row included."""
    w = (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(col).over(w))


def previous_value(
    df: DataFrame, partition: Sequence[str], order: Sequence[str], col: str, name: str
) -> DataFrame:
    """Value of ``col`` on the previous row in ``order`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.lag(col).over(w))
