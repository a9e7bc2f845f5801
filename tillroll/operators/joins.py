"""Join helpers.

Dimensions here grow with the business (products, customers and stores all
scale with the fact table), so none is broadcast on faith. ``bounded_broadcast``
counts the rows of a side and hints a broadcast only when the side is proven
small; otherwise the join stays a shuffle join, which adaptive execution may
still turn into a broadcast from runtime sizes, and whose skewed keys (a hot
product, a hot customer) adaptive skew-join handling splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for a broadcast side: a few million narrow rows stay well
# below the executor memory a broadcast relation may take.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, witness: DataFrame | None = None
) -> DataFrame:
    """``F.broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df``.

    The check is a plain ``count()``: every partition counts its own rows and
    only the partial counts meet, and column pruning leaves a dimension scan
    with no columns to decode. (A ``limit(n).count()`` would instead funnel up
    to n rows per partition through one task.) ``witness`` is a cheaper
    DataFrame with at least as many rows as ``df`` (for a per-country
    aggregate, the distinct countries of the dimension); if given, it is
    counted instead, so the check does not run the plan behind ``df``.
    """
    probe = df if witness is None else witness
    if probe.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping one copy of each key.

    Group keys such as category or country may be NULL and still form a group,
    so joining a per-group result back needs null-safe equality. Spark plans
    ``<=>`` as an ordinary equi-join key.
    """
    on = list(on)
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in on],
        *[F.col(c) for c in right.columns if c not in on],
    )
    cond = None
    for c in on:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        for c in on:
            joined = joined.withColumn(c, F.coalesce(F.col(f"__r_{c}"), F.col(c)))
    elif how in ("full", "full_outer", "outer"):
        raise ValueError("full joins are not supported by join_null_safe")
    return joined.drop(*[f"__r_{c}" for c in on])
