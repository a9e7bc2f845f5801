"""A left join whose rows without a key stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_known(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``other`` on ``key``.

    A NULL key matches nothing, but a shuffle would send all such rows to one
    task. They are left out of the join and get NULLs in the columns of ``other``."""
    known = rows.where(rows[key].isNotNull()).join(other, key, "left")
    return known.unionByName(rows.where(rows[key].isNull()), allowMissingColumns=True)
