"""Closing the books: each month's sales as known when the month closed, and what
arrived or was corrected afterwards.

A month closes at 00:00 on a fixed day of the next month. Counted from that day of a
month to the same day of the next, an arrival also has a month: it is in time for a
sales month if its own is not a later one. So one look at a line's next version tells
whether a version was the last one known at the close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lines import latest_versions, line_identity, product_prices
from tillroll.sources.checkpoints import materialize
from tillroll.sources.ingest import write_table
from tillroll.sources.schemas import MONEY_TYPE

CLOSE_DAY = 5


@dataclass(frozen=True)
class ClosedBooks:
    """Where the closed months, and the lines that changed them later, were written."""

    months: str
    changes: str


def closed_versions(order_lines: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """The versions of each order line that its month counted at its close (``closed``) or
    counts today (``current``), with ``month_start`` and with ``late``: no version of the
    line had arrived before the close.

    ``order_lines`` is the raw log. Only a line's last version of each arrival month
    matters, and that choice is made before rows are shuffled, so a line that arrives
    again and again costs one row a month."""
    if not 1 <= close_day <= 28:
        raise ValueError("close_day must be a day that every month has, 1 to 28")
    cols = order_lines.columns
    arrival = F.trunc(F.date_sub(F.to_date("loaded_at"), close_day - 1), "month")
    month = F.trunc("order_date", "month")
    versions = latest_versions(order_lines, arrival).withColumn("__arrival", arrival)

    line = Window.partitionBy(*line_identity(cols))
    following = F.lead("__arrival").over(line.orderBy(F.col("__arrival").asc_nulls_first()))
    seen = versions.select(
        *cols, "__arrival", month.alias("month_start"), following.alias("__following"),
        F.min("__arrival").over(line).alias("__first"),
    )

    def in_time(arrived: str) -> Column:
        return F.coalesce(F.col(arrived) <= F.col("month_start"), F.lit(False))

    flagged = seen.select(
        *cols, "month_start", F.col("__following").isNull().alias("current"),
        (in_time("__arrival") & ~in_time("__following")).alias("closed"), (~in_time("__first")).alias("late"),
    )
    return flagged.where("month_start IS NOT NULL AND (closed OR current)")


def month_figures(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Volume and revenue per month from ``closed_versions``: at the close, today, and the
    volume that came late or by correction. Versions are summed per month and product
    before they meet the prices."""

    def units(flag: str) -> Column:
        return F.sum(F.when(F.expr(flag), F.col("quantity")))

    sums = versions.groupBy("month_start", "product_key").agg(
        units("closed").alias("closed"), units("current").alias("current"), units("current AND late").alias("late")
    )

    def volume(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long")

    def revenue(name: str) -> Column:
        return F.coalesce(F.sum(F.col(name).cast("decimal(20,0)") * F.col("unit_price_usd")), F.lit(0)).cast(MONEY_TYPE)

    months = sums.join(product_prices(products), "product_key", "left").groupBy("month_start").agg(
        volume("closed").alias("closed_volume"), revenue("closed").alias("closed_revenue"),
        volume("current").alias("current_volume"), revenue("current").alias("current_revenue"),
        volume("late").alias("late_volume"),
    )
    return months.withColumn("corrected_volume", F.expr("current_volume - closed_volume - late_volume"))


def close_sales_months(order_lines: DataFrame, products: DataFrame, out_dir: str, close_day: int = CLOSE_DAY) -> ClosedBooks:
    """Write the figures of every month to ``<out_dir>/months`` and, to ``<out_dir>/changes``,
    the lines that changed a month after its close: ``late`` and ``corrected`` ones with
    their current values, and ``superseded`` ones as they had been closed."""
    out = ClosedBooks(f"{out_dir.rstrip('/')}/months", f"{out_dir.rstrip('/')}/changes")
    versions = materialize(closed_versions(order_lines, close_day))
    change = F.when(F.col("closed"), "superseded").when(F.col("late"), "late").otherwise("corrected")
    changed = versions.where("closed != current").withColumn("change", change).drop("closed", "current", "late")
    write_table(changed, out.changes)
    write_table(month_figures(versions, products), out.months)
    return out
