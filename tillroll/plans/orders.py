"""Order counts, order totals and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import normalize_code, parse_price, parse_rate
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.lines import line_revenue, with_prices
from tillroll.operators.rates import daily_rates, rate_in_force
from tillroll.sources.schemas import MONEY_TYPE, RATE_TYPE


def orders_per_customer(lines: DataFrame) -> DataFrame:
    """Order lines with an order number per customer, largest count first.

    Counts lines, not distinct orders (the line-count definition of the
    report): an order of three lines counts three. Sorted by count descending,
    then customer key."""
    return (
        lines.groupBy("customer_key")
        .agg(F.count("order_number").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("customer_key"))
    )


def distinct_orders_per_customer(lines: DataFrame) -> DataFrame:
    """Distinct orders per customer, largest first: the order count as the
    question means it. Never above ``orders_per_customer``."""
    return (
        lines.groupBy("customer_key")
        .agg(F.count_distinct("order_number").alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("customer_key"))
    )


def _known_customer_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return lines.join(customers.select("customer_key", "gender"), "customer_key")


def orders_by_gender(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with an order number per customer gender (NULL is a group).

    Lines are counted per customer first, so the join to customers and the
    final grouping see one row per customer, not per line."""
    per_customer = lines.groupBy("customer_key").agg(F.count("order_number").alias("n"))
    return (
        _known_customer_lines(per_customer, customers)
        .groupBy("gender")
        .agg(F.sum("n").cast("long").alias("order_count"))
    )


def distinct_orders_by_gender(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer gender. An order whose lines belong to
    customers of two genders counts in both; a gender whose lines all lack an
    order number has 0."""
    pairs = lines.select("customer_key", "order_number").distinct()
    return (
        _known_customer_lines(pairs, customers)
        .groupBy("gender")
        .agg(F.count_distinct("order_number").alias("order_count"))
    )


def priced_terms(lines: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    """Lines with their price and ``revenue``: quantity × price for lines of a
    known product with quantity and price, NULL otherwise."""
    return with_prices(lines, products, *extra).withColumn(
        "revenue", F.when(F.col("known_product"), line_revenue())
    )


def order_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: date, customer and store (smallest among its lines),
    currency (smallest normalized code), line and unit counts, priced revenue
    in USD and the number of lines left out of it."""
    terms = priced_terms(lines.where(F.col("order_number").isNotNull()), products)
    return terms.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_key").alias("customer_key"),
        F.min("store_key").alias("store_key"),
        F.min(normalize_code("currency_code")).alias("currency_code"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue_usd"),
        (F.count(F.lit(1)) - F.count("revenue")).alias("unpriced_lines"),
    )


def order_total_usd(lines: DataFrame, products: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Per order (NULL a row of its own): sum of quantity × price × rate factor,
    rounded to cents after summing: the legacy conversion report, kept as it is
    defined so that its figures stay comparable.

    Its quirks are kept: rates match on the raw currency code alone, so a line
    counts once per matching rate row; the factor is the rate rounded to two
    places, or 1 if unmatched or unparsable; USD orders are multiplied too.
    Instead of joining every line to every rate row, the factors are summed per
    currency first (a handful of rows, broadcast behind a size check): the same
    exact total without the fan-out.
    """
    factors = (
        exchange_rates.groupBy("currency")
        .agg(
            F.sum(F.coalesce(F.round(parse_rate("exchange"), 2), F.lit(1))).cast("decimal(20,2)").alias("factor")
        )
    )
    priced = lines.join(
        bounded_broadcast(products.select("product_key", parse_price().alias("unit_price_usd"))),
        "product_key",
    )
    rated = priced.join(
        bounded_broadcast(factors), F.col("currency_code") == F.col("currency"), "left"
    )
    term = line_revenue() * F.coalesce(F.col("factor"), F.lit(1).cast("decimal(20,2)"))
    return rated.groupBy("order_number").agg(
        F.round(F.sum(term), 2).cast(MONEY_TYPE).alias("total_amount_usd")
    )


def foreign_order_totals(lines: DataFrame, products: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Orders not in USD: USD total, the rate in force on the order date and
    the local-currency total rounded to cents.

    Lines are summed per order before the rate lookup, so the lookup runs once
    per order."""
    terms = priced_terms(
        lines.where(F.col("order_number").isNotNull()).withColumn(
            "currency_code", normalize_code("currency_code")
        ),
        products,
    ).where(F.col("currency_code").isNotNull() & (F.col("currency_code") != "USD"))
    orders = terms.groupBy("order_number", "currency_code", "order_date").agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("total_usd")
    )
    rated = rate_in_force(orders, daily_rates(exchange_rates), F.col("currency_code"), F.col("order_date"))
    local = F.round(F.col("total_usd").cast("decimal(20,2)") * F.col("exchange"), 2)
    return rated.select(
        "order_number",
        "currency_code",
        "order_date",
        "total_usd",
        F.col("exchange").cast(RATE_TYPE).alias("exchange"),
        local.cast(MONEY_TYPE).alias("total_local"),
    )


def line_amounts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with an order number, its unit price and exact line amount."""
    priced = with_prices(lines.where(F.col("order_number").isNotNull()), products)
    return priced.select(
        "order_number",
        "line_item",
        "product_key",
        "quantity",
        "unit_price_usd",
        line_revenue().alias("line_amount"),
    )


def lines_with_rate(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Every line with an order number and the rate of its currency in force
    on the order date (NULL if none)."""
    keyed = lines.where(F.col("order_number").isNotNull())
    cols = keyed.columns
    rated = rate_in_force(
        keyed, daily_rates(exchange_rates), normalize_code("currency_code"), F.col("order_date")
    )
    return rated.select(*cols, "rate_date", F.col("exchange").cast(RATE_TYPE).alias("exchange"))


def latest_rate_per_currency(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Each currency code used in sales (exact text) with its latest rate; 1
    and no date where the currency has no rate (a lower-case code has none)."""
    codes = lines.where(F.col("currency_code").isNotNull()).select("currency_code").distinct()
    latest = (
        daily_rates(exchange_rates)
        .groupBy("currency")
        .agg(F.max(F.struct("rate_date", "exchange")).alias("latest"))
        .select(
            F.col("currency").alias("currency_code"),
            F.col("latest.rate_date").alias("rate_date"),
            F.col("latest.exchange").alias("exchange"),
        )
    )
    return codes.join(bounded_broadcast(latest), "currency_code", "left").select(
        "currency_code",
        "rate_date",
        F.coalesce(F.col("exchange"), F.lit(1)).cast(RATE_TYPE).alias("exchange"),
    )


def mean_rate_per_currency(exchange_rates: DataFrame) -> DataFrame:
    """Days with a parsed rate and the mean daily rate per currency."""
    return (
        daily_rates(exchange_rates)
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("rate_days"),
            (F.sum("exchange").cast("double") / F.count("exchange")).alias("avg_exchange"),
        )
    )


def currency_revenue_by_year(lines: DataFrame, products: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Per order currency and year: priced lines, USD revenue, local revenue
    at each order day's rate, and lines without a rate.

    Priced lines are summed per currency and day before the rate lookup, so the
    lookup touches at most currencies × days rows; the local total is exact
    because the rate is constant within a day."""
    terms = (
        priced_terms(lines.withColumn("currency_code", normalize_code("currency_code")), products)
        .where(F.col("revenue").isNotNull() & F.col("currency_code").isNotNull())
    )
    daily = terms.groupBy("currency_code", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("usd")
    )
    rated = rate_in_force(daily, daily_rates(exchange_rates), F.col("currency_code"), F.col("order_date"))
    return rated.groupBy("currency_code", F.year("order_date").alias("sales_year")).agg(
        F.sum("n").cast("long").alias("line_count"),
        F.sum("usd").cast(MONEY_TYPE).alias("revenue_usd"),
        F.round(F.sum(F.col("usd").cast("decimal(25,2)") * F.col("exchange")), 2)
        .cast(MONEY_TYPE)
        .alias("revenue_local"),
        F.sum(F.when(F.col("exchange").isNull(), F.col("n")).otherwise(0)).cast("long").alias("lines_without_rate"),
    )


def store_currency_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (store, currency code) pairs of sales, codes exactly as stored."""
    return lines.select("store_key", "currency_code").distinct()
