"""Product, price and category analyses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_price, price_status
from tillroll.functions.ratios import pct, ratio
from tillroll.operators.joins import bounded_broadcast, join_null_safe
from tillroll.operators.lines import line_revenue, product_prices
from tillroll.operators.ranking import rank_desc, weighted_before
from tillroll.operators.returns import with_returned_quantity
from tillroll.operators.windows import previous_value, top_k_per_group
from tillroll.sources.schemas import MONEY_TYPE, PRICE_TYPE
from tillroll.sources.checkpoints import materialize


def in_year(date_col: str, year: int) -> F.Column:
    """Rows of one calendar year, as a half-open date range: unlike
    ``year(d) = y`` it reaches the Parquet scan as a pushed filter."""
    return (F.col(date_col) >= F.lit(dt.date(year, 1, 1))) & (
        F.col(date_col) < F.lit(dt.date(year + 1, 1, 1))
    )


def _sold_keys(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_key").isNotNull()).select("product_key").distinct()


def products_sold_in_year(lines: DataFrame, products: DataFrame, year: int = 2020) -> DataFrame:
    """Catalog products with at least one sale in ``year``: key, name, category."""
    sold = _sold_keys(lines.where(in_year("order_date", year)))
    return products.join(sold, "product_key", "left_semi").select(
        "product_key", "product_name", "category"
    )


def products_unsold_in_year(lines: DataFrame, products: DataFrame, year: int = 2020) -> DataFrame:
    """Catalog products with no sale in ``year`` (sold in other years or never)."""
    sold = _sold_keys(lines.where(in_year("order_date", year)))
    return products.join(sold, "product_key", "left_anti").select("product_key", "product_name")


def products_never_sold(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog products that appear in no order line."""
    return products.join(_sold_keys(lines), "product_key", "left_anti").select(
        "product_key", "product_name"
    )


def product_total_quantity(lines: DataFrame, product_key: int = 2115) -> DataFrame:
    """Units sold of one product; no row if it has no line."""
    return (
        lines.where(F.col("product_key") == product_key)
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Plain mean of the parsed unit prices per category (not sales-weighted);
    categories are compared exactly and a category without a price has no row."""
    priced = products.select("category", parse_price().alias("price")).where(F.col("price").isNotNull())
    return priced.groupBy("category").agg(ratio(F.sum("price"), F.count("price")).alias("avg_unit_price"))


def priced_product_count_per_category(products: DataFrame) -> DataFrame:
    """Products per category and how many have a parsed price."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"), F.count(parse_price()).alias("priced_count")
    )


def price_parse_report(products: DataFrame) -> DataFrame:
    """Every product's raw price text, parsed price and parse status."""
    return products.select(
        "product_key",
        "unit_price_raw",
        parse_price().alias("unit_price_usd"),
        price_status().alias("price_status"),
    )


def product_volumes(lines: DataFrame) -> DataFrame:
    """Units sold per non-NULL product key (0 if all quantities are NULL)."""
    return (
        lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_volume"))
    )


def product_volume_ranking(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest volume, ties to the lower key.

    ``orderBy(...).limit(k)`` is planned as a top-k: every partition keeps its
    own ``k`` best and only those are merged."""
    return product_volumes(lines).orderBy(F.desc("total_volume"), F.asc("product_key")).limit(k)


def products_ranked_in_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product with its volume (0 if unsold) and its rank by
    volume within its category; ties share a rank and leave a gap."""
    volumes = products.select("product_key", "category").join(product_volumes(lines), "product_key", "left")
    volumes = volumes.withColumn("total_volume", F.coalesce("total_volume", F.lit(0)))
    return rank_desc(volumes, ["category"], "total_volume", "category_rank").select(
        "product_key", "category", "total_volume", "category_rank"
    )


def store_product_sums(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and known product: summed quantity (NULL if all NULL),
    revenue of priced lines, and the product's category. Lines are summed per
    (store, product) before the product join, so the join sees pairs, not lines."""
    sums = (
        lines.where(F.col("product_key").isNotNull())
        .groupBy("store_key", "product_key")
        .agg(F.sum("quantity").alias("volume"))
    )
    dim = product_prices(products, "category")
    joined = sums.join(bounded_broadcast(dim), "product_key")
    return joined.withColumn(
        "revenue", F.col("volume").cast("decimal(20,0)") * F.col("unit_price_usd")
    )


def top_products_per_store_category(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with the largest volume in each store and category
    (NULL volumes last, ties to the lower key), numbered 1..n."""
    sums = store_product_sums(lines, products)
    top = top_k_per_group(
        sums,
        ["store_key", "category"],
        [F.col("volume").desc_nulls_last(), F.col("product_key").asc()],
        n,
        "product_rank",
    )
    return top.select(
        "store_key", "category", "product_key", F.col("volume").alias("total_volume"), "product_rank"
    )


def store_product_assortment(lines: DataFrame, products: DataFrame, coverage_pct: float = 80) -> DataFrame:
    """For each store and category, the fewest top-revenue products whose
    revenue reaches ``coverage_pct`` % of the group's revenue.

    Products are taken by revenue descending, then key; a product is kept while
    the revenue before it is below the target. The running revenue comes from
    ``weighted_before``, so a hot store's category is not sorted in one task."""
    sums = store_product_sums(lines, products).where(F.col("revenue") > 0)
    sums = sums.select("store_key", "category", "product_key", F.col("revenue").cast(MONEY_TYPE).alias("revenue"))
    sums = materialize(sums)
    totals = sums.groupBy("store_key", "category").agg(F.sum("revenue").alias("group_total"))
    with_before = weighted_before(sums, ["store_key", "category"], "revenue", True, "product_key", "revenue_before")
    joined = join_null_safe(with_before, totals, ["store_key", "category"])
    kept = joined.where(
        F.col("revenue_before") * F.lit(100) < F.lit(coverage_pct).cast("decimal(10,4)") * F.col("group_total")
    )
    return kept.select(
        "store_key",
        "category",
        "product_key",
        "revenue",
        ratio(F.col("revenue_before") + F.col("revenue"), "group_total").alias("cumulative_share"),
    )


def product_sales_span(lines: DataFrame) -> DataFrame:
    """Per sold product key: first and last sale dates, selling days, volume
    and number of stores.

    Lines are summed per product, day and store first; days and stores are then
    counted in a pass each, so no line is copied for a second distinct count."""
    daily = materialize(
        lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key", "order_date", "store_key")
        .agg(F.sum("quantity").alias("units"))
    )
    days = daily.groupBy("product_key").agg(
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.count_distinct("order_date").alias("selling_days"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("total_volume"),
    )
    stores = daily.groupBy("product_key").agg(F.count_distinct("store_key").alias("store_count"))
    return days.join(stores, "product_key")


def monthly_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and category of known products: volume, revenue and orders."""
    dim = product_prices(products, "category")
    joined = lines.join(bounded_broadcast(dim), "product_key")
    return joined.groupBy(F.trunc("order_date", "month").alias("month_start"), "category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("volume"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        F.count_distinct("order_number").alias("order_count"),
    )


def category_revenue_by_year(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of priced lines per category and calendar year. Quantities are
    summed per product and year first; the price multiplies the sum exactly."""
    sums = (
        lines.where(F.col("quantity").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key", F.year("order_date").alias("sales_year"))
        .agg(F.sum("quantity").alias("units"))
    )
    dim = product_prices(products, "category").where(F.col("unit_price_usd").isNotNull())
    joined = sums.join(bounded_broadcast(dim), "product_key")
    return joined.groupBy("category", "sales_year").agg(
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("unit_price_usd")).cast(MONEY_TYPE).alias("total_sales")
    )


def category_yoy_growth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Annual revenue per category, the previous calendar year's revenue (NULL
    if that year has no row) and the growth in percent (NULL if no previous
    year or a zero one)."""
    yearly = category_revenue_by_year(lines, products)
    yearly = previous_value(yearly, ["category"], ["sales_year"], "total_sales", "__prev")
    yearly = previous_value(yearly, ["category"], ["sales_year"], "sales_year", "__prev_year")
    prev = F.when(F.col("__prev_year") == F.col("sales_year") - 1, F.col("__prev"))
    return yearly.select(
        "category",
        "sales_year",
        "total_sales",
        prev.alias("prev_year_sales"),
        pct(F.col("total_sales") - prev, prev).alias("yoy_growth_pct"),
    )


def _units(name: str) -> F.Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long")


def _money(units: F.Column) -> F.Column:
    return (units.cast("decimal(20,0)") * F.col("unit_price_usd")).cast(MONEY_TYPE)


def product_net_sales(lines: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Per catalog product with a line: units sold and returned, the return rate, and
    revenue before and after returns. Lines are summed per product before the product
    join."""
    sold = with_returned_quantity(lines.where(F.col("product_key").isNotNull()), returns)
    sums = sold.groupBy("product_key").agg(_units("quantity").alias("sold_units"), _units("returned_quantity").alias("returned_units"))
    sold_units, returned_units = F.col("sold_units"), F.col("returned_units")
    return sums.join(product_prices(products), "product_key").select(
        "product_key",
        "sold_units",
        "returned_units",
        F.when(sold_units >= 1, pct(returned_units, sold_units)).alias("return_rate_pct"),
        _money(sold_units).alias("gross_revenue"),
        _money(sold_units - returned_units).alias("net_revenue"),
    )


def product_profitability(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, gross profit and margin of every product with priced lines, without
    regard to returns. The unit cost is taken in whole cents, so all sums are exact."""
    volumes = (
        lines.where(F.col("product_key").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("total_volume"))
    )
    dim = product_prices(products, "category", F.col("unit_cost_usd").try_cast("decimal(17,2)").alias("unit_cost"))
    priced = volumes.join(dim.where(F.col("unit_price_usd").isNotNull()), "product_key")
    priced = priced.withColumn("revenue", _money(F.col("total_volume"))).withColumn(
        "cost", (F.col("total_volume").cast("decimal(20,0)") * F.col("unit_cost")).cast(MONEY_TYPE)
    )
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY_TYPE)
    return priced.select(
        "product_key", "category", "total_volume", "revenue", "cost", profit.alias("gross_profit"), pct(profit, "revenue").alias("margin_pct")
    )


# Default lower edges of the price bands above the first, in USD.
PRICE_EDGES = (50, 100, 250, 500, 1000)


def category_price_bands(lines: DataFrame, products: DataFrame, edges: Sequence[float] = PRICE_EDGES) -> DataFrame:
    """Products and units sold per category and unit-price band.

    A product's band is the number of ascending ``edges`` at or below its price; one
    without a price has no band, and those of a category share a row. Unsold products
    count with no units."""
    cents = [Decimal(str(edge)).quantize(Decimal("0.01")) for edge in edges]
    if cents != sorted(set(cents)):
        raise ValueError(f"price edges must ascend: {list(edges)}")
    steps = F.array(*[F.lit(edge).cast(PRICE_TYPE) for edge in cents]) if cents else F.array().cast(f"array<{PRICE_TYPE.simpleString()}>")
    band = F.when(F.col("unit_price_usd").isNotNull(), F.size(F.filter(steps, lambda edge: edge <= F.col("unit_price_usd"))))
    sold = product_prices(products, "category").join(product_volumes(lines), "product_key", "left")
    bands = sold.groupBy("category", band.alias("price_band")).agg(
        F.count("*").alias("product_count"), _units("total_volume").alias("total_volume")
    )
    return bands.select(
        "category",
        "price_band",
        F.get(steps, F.col("price_band") - 1).alias("price_from"),
        F.get(steps, F.col("price_band")).alias("price_to"),
        "product_count",
        "total_volume",
    )
