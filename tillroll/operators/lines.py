"""Order line operators: current versions, validity and prices.

The order line export is an arrival log. An order line may arrive several times:
as exact repeats and as later corrected versions. The *current lines* are the
distinct rows, keeping for each non-NULL (order_number, line_item) only the
latest arrival; ties go to the larger quantity, then to the larger value of the
other columns in order, NULL lowest, so that a known product or currency is never
lost to a NULL. Rows without an order number have no key to be corrected by and
stay once per distinct row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import normalize_code, parse_price
from tillroll.operators.joins import bounded_broadcast

KEY = ("order_number", "line_item")


def current_lines(order_lines: DataFrame) -> DataFrame:
    """Current lines of a raw order line log, all columns unchanged.

    One shuffle: rows are partitioned by their key (and, when the order number
    is NULL, by the whole row, so that exact repeats meet), and the first row of
    each partition in version order is kept. Spark plans the ``row_number() = 1``
    filter as a group limit, which already runs before the shuffle.
    """
    return latest_versions(order_lines)


def line_identity(cols: Sequence[str]) -> list[Column]:
    """What makes two rows of a log with columns ``cols`` versions of one order line."""
    return [F.col("order_number"), F.col("line_item"), F.when(F.col("order_number").isNull(), F.struct(*cols))]


def latest_versions(order_lines: DataFrame, *per: Column) -> DataFrame:
    """The latest version of each order line, or of each line and value of ``per``."""
    cols = order_lines.columns
    rest = [c for c in cols if c not in ("order_number", "line_item", "loaded_at", "quantity")]
    w = Window.partitionBy(*line_identity(cols), *per).orderBy(
        F.col("loaded_at").desc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in rest],
    )
    return (
        order_lines.withColumn("__version", F.row_number().over(w))
        .where(F.col("__version") == 1)
        .drop("__version")
    )


def line_rules() -> list[tuple[str, F.Column]]:
    """The validity rules of an order line, in the order they are reported:
    (name, condition that breaks the rule)."""
    return [
        ("null_order_number", F.col("order_number").isNull()),
        ("null_product", F.col("product_key").isNull()),
        ("null_quantity", F.col("quantity").isNull()),
        ("nonpositive_quantity", F.col("quantity") < 1),
    ]


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current lines into (valid, quarantined).

    Valid lines have an order number, a product and a quantity of at least 1;
    their currency code is trimmed and upper-cased. Quarantined lines keep all
    columns unchanged plus ``failed_rule``, the comma-separated names of every
    rule the line breaks.
    """
    failed = F.concat_ws(
        ",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in line_rules()]
    )
    tagged = lines.withColumn("failed_rule", failed)
    valid = tagged.where(F.col("failed_rule") == "").drop("failed_rule")
    valid = valid.withColumn("currency_code", normalize_code("currency_code"))
    quarantined = tagged.where(F.col("failed_rule") != "")
    return valid, quarantined


def product_prices(products: DataFrame, *extra: str | F.Column) -> DataFrame:
    """One row per product: key, parsed price and the requested extra columns."""
    return products.select(
        "product_key", parse_price("unit_price_raw").alias("unit_price_usd"), *extra
    )


def with_prices(lines: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    """Lines left-joined to their product's price (and ``extra`` product columns).

    Adds ``known_product`` (the key is in products) and ``unit_price_usd``.
    The product side is narrowed to the needed columns and broadcast only
    behind a row-count check.
    """
    dim = product_prices(products, *extra).withColumn("known_product", F.lit(True))
    joined = lines.join(bounded_broadcast(dim), "product_key", "left")
    return joined.withColumn("known_product", F.coalesce(F.col("known_product"), F.lit(False)))


def line_revenue() -> F.Column:
    """quantity × unit price, exactly, as ``decimal(21,2)``; NULL if either is NULL."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_usd")
