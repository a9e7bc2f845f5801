"""Customer analyses: lookups, segments, lifetime value, order history,
retention and RFM scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.demographics import age_group
from tillroll.functions.parsing import strip
from tillroll.functions.ratios import pct, ratio
from tillroll.operators.joins import bounded_broadcast, join_null_safe
from tillroll.operators.ranking import exact_percentiles, rank_desc, row_positions, tile_of_position
from tillroll.operators.windows import top_k_per_group
from tillroll.plans.orders import priced_terms
from tillroll.sources.checkpoints import ensure_checkpoint_dir, materialize
from tillroll.sources.schemas import MONEY_TYPE

# Retention window after the first order, in calendar months.
RETENTION_MONTHS = 3


def customers_in_state(customers: DataFrame, state: str = "California") -> DataFrame:
    """Customers whose state equals ``state`` exactly (case and spaces count)."""
    return customers.where(F.col("state") == F.lit(state))


def _fold(c: Column) -> Column:
    return F.lower(strip(c))


def customers_in_state_normalized(customers: DataFrame, state: str = "California") -> DataFrame:
    """Customers whose state matches ``state`` ignoring case and surrounding
    white space; inner spaces and accents still matter."""
    return customers.where(_fold(F.col("state")) == _fold(F.lit(state)))


def customer_purchases(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer key with lines: distinct orders, priced spend and latest order date."""
    terms = priced_terms(lines, products)
    return terms.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("revenue").alias("total_spend"),
        F.max("order_date").alias("latest_date"),
    )


def _with_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    joined = customers.join(purchases, "customer_key", "left")
    return joined.withColumn("order_count", F.coalesce("order_count", F.lit(0))).withColumn(
        "total_spend", F.coalesce("total_spend", F.lit(0)).cast(MONEY_TYPE)
    )


def customer_segments(
    lines: DataFrame, products: DataFrame, customers: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Every customer with orders, spend, a spend tier and a frequency tier.

    Tiers compare with the buyers' means: spend 'high' from 1.5 × the mean,
    'low' below 0.5 ×, else 'mid'; frequency 'frequent' from the mean order
    count, else 'occasional'; non-buyers get 'none'. The means come from a
    one-row scalar subquery and are compared by cross-multiplying, so the
    comparisons are exact. Age group is taken at ``as_of`` (default: the latest
    order date)."""
    purchases = materialize(customer_purchases(lines, products))
    as_of = purchases.agg(F.max("latest_date")).scalar() if as_of is None else as_of
    base = _with_purchases(purchases, customers)
    buyers = base.where(F.col("order_count") >= 1)
    totals = buyers.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_spend").alias("spend"),
            F.sum("order_count").alias("orders"),
        )
    ).scalar()
    # The one-row totals and the as-of day are evaluated once into columns, so
    # the subqueries are not repeated in every comparison.
    base = base.withColumn("__totals", totals).withColumn("__as_of", as_of)
    n = F.col("__totals.n")
    spend2n = F.col("total_spend") * n.cast("decimal(20,0)") * 2
    spend_sum = F.col("__totals.spend")
    is_buyer = F.col("order_count") >= 1
    spend_tier = (
        F.when(~is_buyer, "none")
        .when(spend2n >= spend_sum * 3, "high")
        .when(spend2n < spend_sum, "low")
        .otherwise("mid")
    )
    freq_tier = (
        F.when(~is_buyer, "none")
        .when(F.col("order_count") * n >= F.col("__totals.orders"), "frequent")
        .otherwise("occasional")
    )
    return base.select(
        "customer_key",
        "gender",
        age_group(F.col("birthday"), F.col("__as_of")).alias("age_group"),
        "country",
        "order_count",
        "total_spend",
        spend_tier.alias("spend_tier"),
        freq_tier.alias("frequency_tier"),
    )


def customer_lifetime_values(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer with its country and lifetime revenue (0 if none)."""
    purchases = materialize(customer_purchases(lines, products))
    base = _with_purchases(purchases, customers.select("customer_key", "country"))
    return base.select("customer_key", "country", F.col("total_spend").alias("lifetime_value"))


def customer_ltv_by_country(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's lifetime value beside the mean over its country's
    customers (non-buyers included). The per-country means are joined back,
    broadcast when the distinct countries are proven few."""
    ltv = customer_lifetime_values(lines, products, customers)
    means = ltv.groupBy("country").agg(
        ratio(F.sum("lifetime_value"), F.count(F.lit(1))).alias("country_avg_ltv")
    )
    means = bounded_broadcast(means, witness=customers.select("country").distinct())
    return join_null_safe(ltv, means, ["country"]).select(
        "customer_key", "country", "lifetime_value", "country_avg_ltv"
    )


def ltv_percentiles_by_country(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of lifetime value per country."""
    ltv = customer_lifetime_values(lines, products, customers)
    return exact_percentiles(
        ltv, ["country"], "lifetime_value", {"median_ltv": 0.5, "p90_ltv": 0.9}, "customer_count"
    )


def customer_purchase_rank_in_store(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's orders ranked within their store by order total,
    largest first; only priced lines count."""
    terms = priced_terms(lines.where(F.col("order_number").isNotNull()), products).where(
        F.col("revenue").isNotNull()
    )
    orders = terms.groupBy("store_key", "customer_key", "order_number").agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("order_total")
    )
    return rank_desc(orders, ["store_key"], "order_total", "purchase_rank")


def orders_of(lines: DataFrame) -> DataFrame:
    """One row per order: its earliest line date and smallest customer key."""
    return (
        lines.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min("order_date").alias("order_date"), F.min("customer_key").alias("customer_key"))
    )


def first_two_orders(orders: DataFrame) -> DataFrame:
    """Per customer: the dates of its first and second order (by date, then
    order number). The top-2 filter runs before the shuffle as a group limit,
    so a customer with many orders forwards two rows per task."""
    top = top_k_per_group(orders, ["customer_key"], [F.col("order_date"), F.col("order_number")], 2, "__seq")
    return top.groupBy("customer_key").agg(
        F.max(F.when(F.col("__seq") == 1, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(F.col("__seq") == 2, F.col("order_date"))).alias("second_order_date"),
    )


def _retention_base(lines: DataFrame, customers: DataFrame, months: int) -> DataFrame:
    firsts = first_two_orders(orders_of(lines))
    retained = F.coalesce(
        F.col("second_order_date") <= F.add_months("first_order_date", months), F.lit(False)
    )
    return customers.join(firsts, "customer_key").withColumn("retained", retained)


def customer_retention(lines: DataFrame, customers: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """Share of buyers whose second order came within ``months`` calendar
    months of their first, per gender, age group (at the first order) and
    country."""
    base = _retention_base(lines, customers, months)
    return base.groupBy(
        "gender", age_group(F.col("birthday"), F.col("first_order_date")).alias("age_group"), "country"
    ).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if("retained").alias("retained_count"),
    ).withColumn("retention_pct", pct("retained_count", "customer_count"))


def cohort_retention_by_month(lines: DataFrame, customers: DataFrame, months: int = RETENTION_MONTHS) -> DataFrame:
    """The same repeat-purchase rate, per month of the first order."""
    base = _retention_base(lines, customers, months)
    return base.groupBy(F.trunc("first_order_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if("retained").alias("retained_count"),
    ).withColumn("retention_pct", pct("retained_count", "customer_count"))


def order_sums(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines summed per order, written once; those without an order number form one row."""
    return materialize(
        priced_terms(lines, products).groupBy("order_number").agg(
            F.min("order_date").alias("order_date"),
            F.max("order_date").alias("latest_date"),
            F.min("customer_key").alias("customer_key"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def customer_order_history(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer key: order count, first, second and last order
    dates, units and priced revenue. Lines are summed per order first."""
    return _history(order_sums(lines, products))


def _history(order_sums: DataFrame) -> DataFrame:
    orders = order_sums.where(F.col("order_number").isNotNull())
    per_customer = orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("last_order_date"),
        F.sum("units").alias("total_quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )
    firsts = first_two_orders(orders.select("order_number", "order_date", "customer_key"))
    return per_customer.join(firsts, "customer_key").select(
        "customer_key",
        "order_count",
        "first_order_date",
        "second_order_date",
        "last_order_date",
        F.col("total_quantity").cast("long").alias("total_quantity"),
        "revenue",
    )


def new_vs_returning_buyers_monthly(lines: DataFrame) -> DataFrame:
    """Buyers per month, split into first-time and returning buyers."""
    orders = materialize(orders_of(lines))
    first = orders.groupBy("customer_key").agg(F.trunc(F.min("order_date"), "month").alias("first_month"))
    active = orders.select("customer_key", F.trunc("order_date", "month").alias("month_start")).distinct()
    joined = active.join(first, "customer_key")
    return (
        joined.groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("first_month") == F.col("month_start")).alias("new_buyers"),
        )
        .withColumn("returning_buyers", F.col("buyers") - F.col("new_buyers"))
    )


def dormant_customers(
    lines: DataFrame, products: DataFrame, customers: DataFrame, days: int = 365, as_of: Column | None = None
) -> DataFrame:
    """Known buyers whose last order is more than ``days`` days before
    ``as_of`` (default: the latest order date)."""
    orders = order_sums(lines, products)
    as_of = orders.agg(F.max("latest_date")).scalar() if as_of is None else as_of
    history = _history(orders)
    joined = history.join(customers.select("customer_key", "country", "gender"), "customer_key")
    joined = joined.withColumn("__as_of", as_of)
    since = F.datediff(F.col("__as_of"), F.col("last_order_date"))
    return joined.where(since > days).select(
        "customer_key", "country", "gender", "last_order_date",
        since.alias("days_since"), "order_count", "revenue",
    )


def customer_rfm_scores(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 of every known buyer.

    Each score cuts the buyers, in its order, into five consecutive groups as
    equal as possible (SQL ``ntile(5)``), ties broken by customer key. The
    buyers table (one row per buyer) is materialized once, which cuts the
    lineage of the order history; the three positions are then computed from
    it independently by ``row_positions``, so no task sorts all buyers."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    orders = order_sums(lines, products)
    as_of = orders.agg(F.max("latest_date")).scalar()
    history = _history(orders).join(
        customers.select("customer_key"), "customer_key", "left_semi"
    )
    base = history.select(
        "customer_key",
        F.datediff(as_of, F.col("last_order_date")).alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    base = materialize(base)
    # The buyer count is evaluated once into a column for the three scores.
    scores = base.withColumn("__n", base.agg(F.count(F.lit(1))).scalar())
    n = F.col("__n")
    for col, descending, score in (
        ("recency_days", True, "r_score"),
        ("frequency", False, "f_score"),
        ("monetary", False, "m_score"),
    ):
        pos = row_positions(base, [], col, descending, "customer_key", "__pos")
        scores = (
            scores.join(pos.select("customer_key", "__pos"), "customer_key")
            .withColumn(score, tile_of_position(F.col("__pos"), n, 5))
            .drop("__pos")
        )
    return scores.select(
        "customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm"),
    )


def top_customers_per_country(lines: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` known customers with the largest volume in each country,
    ties to the lower key, numbered 1..k."""
    volumes = lines.groupBy("customer_key").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_volume"))
    joined = volumes.join(customers.select("customer_key", "country"), "customer_key")
    top = top_k_per_group(
        joined, ["country"], [F.col("total_volume").desc(), F.col("customer_key").asc()], k, "customer_rank"
    )
    return top.select("country", "customer_key", "total_volume", "customer_rank")


def revenue_by_age_group_gender(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, buyers, orders and revenue per gender and age group."""
    seg = customer_segments(lines, products, customers)
    return seg.groupBy("gender", "age_group").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("order_count") >= 1).alias("buyer_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_spend").cast(MONEY_TYPE).alias("revenue"),
        ratio(F.sum("total_spend"), F.count_if(F.col("order_count") >= 1)).alias("revenue_per_buyer"),
    )


def category_share_by_country(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer country and product category, and the category's
    share of the country's revenue. Lines are summed per customer and category
    before the customer join; the share's window sees one row per category."""
    terms = priced_terms(lines, products, "category").where(F.col("revenue").isNotNull())
    per_customer = terms.groupBy("customer_key", "category").agg(F.sum("revenue").alias("revenue"))
    joined = per_customer.join(customers.select("customer_key", "country"), "customer_key")
    per_country = joined.groupBy("country", "category").agg(F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    return per_country.withColumn("share_pct", pct(F.col("revenue"), total))


def customer_city_ranking(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """All buyers and their priced revenue per customer city, with the city's rank by
    revenue within its country (ties share a rank). Spend is summed per
    customer before the customer join; the rank is skew-safe, so the largest
    country is not ranked in one task."""
    spend = customer_purchases(lines, products)
    joined = spend.join(customers.select("customer_key", "country", "city"), "customer_key")
    cities = joined.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("buyer_count"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )
    return rank_desc(cities, ["country"], "revenue", "city_rank")
