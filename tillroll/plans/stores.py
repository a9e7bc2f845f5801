"""Store analyses: transactions, volume, size, rankings and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.demographics import age_in_years
from tillroll.functions.ratios import pct, ratio
from tillroll.operators.lines import product_prices
from tillroll.operators.ranking import rank_desc, row_positions
from tillroll.operators.returns import with_returned_quantity
from tillroll.operators.windows import previous_value, running_sum, top_k_per_group
from tillroll.plans.orders import priced_terms
from tillroll.plans.products import store_product_sums
from tillroll.sources.checkpoints import materialize
from tillroll.sources.schemas import MONEY_TYPE

# Store size band edges in square meters: small below the first, medium below
# the second, large from the second.
SIZE_EDGES = (750, 1500)


def top_stores_by_transactions(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stores with the most order lines, ties to the lower key."""
    return (
        lines.groupBy("store_key")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.desc("transaction_count"), F.asc("store_key"))
        .limit(n)
    )


def store_volumes(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store of ``stores`` with its units sold (0 if none); lines of
    unknown stores are ignored."""
    sums = lines.groupBy("store_key").agg(F.sum("quantity").alias("total_volume"))
    return stores.join(sums, "store_key", "left").withColumn(
        "total_volume", F.coalesce("total_volume", F.lit(0)).cast("long")
    )


def store_sales_rank(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store's volume and rank by volume, largest first (ties share a
    rank and leave a gap)."""
    volumes = store_volumes(lines, stores.select("store_key"))
    return rank_desc(volumes, [], "total_volume", "sales_rank").select(
        "store_key", "total_volume", "sales_rank"
    )


def size_band(area: F.Column, edges: tuple[int, int] = SIZE_EDGES) -> F.Column:
    """'small', 'medium' or 'large' by selling area; 'unknown' if NULL."""
    return (
        F.when(area.isNull(), F.lit("unknown"))
        .when(area < edges[0], F.lit("small"))
        .when(area < edges[1], F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def store_size_sales_bands(lines: DataFrame, stores: DataFrame, edges: tuple[int, int] = SIZE_EDGES) -> DataFrame:
    """Stores, total and mean volume per size band."""
    volumes = store_volumes(lines, stores.select("store_key", "square_meters"))
    return (
        volumes.groupBy(size_band(F.col("square_meters"), edges).alias("size_band"))
        .agg(F.count(F.lit(1)).alias("store_count"), F.sum("total_volume").alias("total_volume"))
        .withColumn("avg_volume", ratio("total_volume", "store_count"))
    )


def store_size_sales_correlation(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Pearson r and least-squares slope of volume on area over stores of
    known size; NULL where undefined (fewer than two stores, no variance)."""
    volumes = store_volumes(lines, stores.select("store_key", "square_meters")).where(
        F.col("square_meters").isNotNull()
    )
    x, y = F.col("square_meters").cast("double"), F.col("total_volume").cast("double")
    stats = volumes.agg(
        F.count(F.lit(1)).alias("store_count"),
        F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("var_x"),
        F.stddev_pop(x).alias("sd_x"),
        F.stddev_pop(y).alias("sd_y"),
    )
    return stats.select(
        "store_count",
        F.when(F.col("store_count") >= 2, F.try_divide("cov", F.col("sd_x") * F.col("sd_y"))).alias("pearson_r"),
        F.when(F.col("store_count") >= 2, F.try_divide("cov", "var_x")).alias("slope"),
    )


def stores_unknown_size(stores: DataFrame) -> DataFrame:
    """Stores whose selling area is not recorded, all columns."""
    return stores.where(F.col("square_meters").isNull())


def daily_sales_running_total(lines: DataFrame) -> DataFrame:
    """Daily units sold and their running total. The window runs over one row
    per day, so its single partition is bounded by the calendar."""
    daily = lines.groupBy("order_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("daily_volume"))
    return running_sum(daily, [], ["order_date"], "daily_volume", "running_volume")


def store_daily_running_volume(lines: DataFrame) -> DataFrame:
    """Daily units sold per store and their running total per store."""
    daily = lines.groupBy("store_key", "order_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("daily_volume")
    )
    return running_sum(daily, ["store_key"], ["order_date"], "daily_volume", "running_volume")


def store_annual_volume_with_previous(lines: DataFrame) -> DataFrame:
    """Annual units sold per store beside the store's previous year with sales."""
    yearly = lines.groupBy("store_key", F.year("order_date").alias("sales_year")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("volume")
    )
    return previous_value(yearly, ["store_key"], ["sales_year"], "volume", "prev_volume")


def store_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Volume and revenue per store and category, with the category's share
    of the store's revenue. The share's window sees one row per category."""
    sums = store_product_sums(lines, products)
    per_cat = sums.groupBy("store_key", "category").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_key"))
    return per_cat.withColumn("share_pct", pct(F.col("revenue"), store_total))


def store_basket_stats(summary: DataFrame) -> DataFrame:
    """Per store, from order summaries: orders, mean lines, units and priced
    revenue per order, and single-line orders."""
    return summary.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("line_count").alias("avg_lines"),
        F.avg("total_quantity").alias("avg_units"),
        ratio(F.sum("revenue_usd"), F.count("revenue_usd")).alias("avg_revenue"),
        F.count_if(F.col("line_count") == 1).alias("single_line_orders"),
    )


def store_scorecard(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store: country, size band, lines, units, priced revenue,
    distinct customers and orders, and volume rank; zeros without lines.

    Lines are summed per order first; each distinct count then takes its own
    pass over those sums, so no line is copied for a second distinct count."""
    terms = priced_terms(lines, products).where("store_key IS NOT NULL")
    orders = materialize(
        terms.groupBy("store_key", "customer_key", "order_number").agg(
            F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
        )
    )
    sums = orders.groupBy("store_key").agg(
        F.sum("n").alias("line_count"),
        F.sum("units").alias("total_volume"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_key").alias("customer_count"),
    )
    order_counts = orders.groupBy("store_key").agg(F.count_distinct("order_number").alias("order_count"))
    per_store = sums.join(order_counts, "store_key")
    card = stores.select("store_key", "country", "square_meters").join(per_store, "store_key", "left")
    card = card.select(
        "store_key",
        "country",
        size_band(F.col("square_meters")).alias("size_band"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("total_volume", F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
    )
    return rank_desc(card, [], "total_volume", "sales_rank")


def store_age_sales(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines, units and priced revenue per store and completed years since its
    opening (NULL if the opening day is unknown; negative for sales dated
    before the recorded opening day, which are kept rather than hidden), to see
    whether stores sell more as they mature. Lines are summed per store and day before the store
    join; lines of unknown stores are ignored."""
    terms = priced_terms(lines, products)
    daily = terms.groupBy("store_key", "order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    joined = daily.join(stores.select("store_key", "open_date"), "store_key")
    years = F.when(F.col("open_date").isNotNull(), age_in_years(F.col("open_date"), F.col("order_date")))
    return joined.groupBy("store_key", years.cast("int").alias("years_open")).agg(
        F.sum("n").cast("long").alias("line_count"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_volume"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
    )


# The store key of the online store.
ONLINE_STORE = 0


def basket_size_by_channel(summary: DataFrame) -> DataFrame:
    """Per channel ('online' for the online store, 'store' for physical
    stores) and order year, from order summaries: orders, mean lines, mean
    units and mean priced revenue per order, to compare baskets across
    channels."""
    channel = F.when(F.col("store_key") == ONLINE_STORE, F.lit("online")).otherwise(F.lit("store"))
    return summary.groupBy(channel.alias("channel"), F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("line_count").alias("avg_lines"),
        F.avg("total_quantity").alias("avg_units"),
        ratio(F.sum("revenue_usd"), F.count("revenue_usd")).alias("avg_revenue"),
    )


def store_net_sales(lines: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Per store with lines: units sold and returned, the return rate, and revenue before
    and after returns. A return counts for the store that sold the line.

    Lines are summed per store and product first, so prices meet pairs, not lines."""
    sold = with_returned_quantity(lines, returns)
    pairs = sold.groupBy("store_key", "product_key").agg(F.sum("quantity").alias("sold"), F.sum("returned_quantity").alias("returned"))
    priced = pairs.join(product_prices(products), "product_key", "left")

    def revenue(units: F.Column) -> F.Column:
        total = F.sum(units.cast("decimal(20,0)") * F.col("unit_price_usd"))
        return F.coalesce(total, F.lit(0)).cast(MONEY_TYPE)

    sums = priced.groupBy("store_key").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold_units"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned_units"),
        revenue(F.col("sold")).alias("gross_revenue"),
        revenue(F.col("sold") - F.col("returned")).alias("net_revenue"),
    )
    rate = F.when(F.col("sold_units") >= 1, pct("returned_units", "sold_units"))
    return sums.select("store_key", "sold_units", "returned_units", rate.alias("return_rate_pct"), "gross_revenue", "net_revenue")


def store_missed_sales(lines: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Per store the ``n`` products that miss the most revenue against the rest of the
    chain: what the store would sell if it had the product mix of all other stores,
    less what it does sell, at the product's price.

    Products that a store never sold compete too, without pairing stores with the whole
    catalog. What such a product misses is its chain volume times its price, times a
    factor of the store. So all stores agree on the order of these products, and among
    the first n + m of them are at least n that a store with m products has not sold.
    Places are compared exactly, ties go to the smaller product key."""
    sums = lines.where("store_key IS NOT NULL").groupBy("store_key", "product_key").agg(F.sum("quantity").alias("volume"))
    priced = sums.join(product_prices(products).where("unit_price_usd IS NOT NULL"), "product_key").where("volume IS NOT NULL")
    pairs = materialize(priced)

    chain = pairs.groupBy("product_key", "unit_price_usd").agg(F.sum("volume").alias("chain_volume"))
    worth = F.col("chain_volume").cast("decimal(20,0)") * F.col("unit_price_usd")
    chain = materialize(chain.withColumn("worth", worth))
    places = row_positions(chain.where("worth > 0"), [], "worth", True, "product_key", "place").select("product_key", "place")

    total = chain.agg(F.sum("chain_volume")).scalar()
    stores = pairs.groupBy("store_key").agg(F.sum("volume").alias("store_volume"), F.count("*").alias("m"))
    stores = materialize(stores.withColumn("rest", total - F.col("store_volume")).where("rest >= 1"))

    # The first m places are numbered off the store's own pairs, which lie in many tasks:
    # the few rows of stores lie in one, which would hold the places of the whole chain.
    by_product = Window.partitionBy("store_key").orderBy("product_key")
    first = pairs.select("store_key", (F.row_number().over(by_product) - 1).cast("long").alias("place"))
    more = F.explode(F.sequence("m", F.col("m") + n - 1)).alias("place")
    first = first.unionByName(stores.select("store_key", more))
    unsold = first.join(places, "place").select("store_key", "product_key", F.lit(0).cast("long").alias("volume"))
    mix = pairs.select("store_key", "product_key", "volume").unionByName(unsold)
    mix = mix.groupBy("store_key", "product_key").agg(F.sum("volume").alias("volume"))
    mix = mix.join(chain.drop("worth"), "product_key").join(stores.drop("m"), "store_key")

    elsewhere = F.col("chain_volume") - F.col("volume")
    expected = F.col("store_volume").cast("double") * elsewhere / F.col("rest")

    def exact(units: F.Column) -> F.Column:
        return units.cast("decimal(14,0)")

    gap = exact(F.col("store_volume")) * exact(elsewhere) - exact(F.col("volume")) * exact(F.col("rest"))
    mix = mix.select(
        "store_key", "product_key", "volume", expected.alias("expected_volume"),
        ((expected - F.col("volume")) * F.col("unit_price_usd").cast("double")).alias("missed_revenue"),
        (gap * F.col("unit_price_usd")).alias("missed"),
    )
    top = top_k_per_group(mix.where("missed > 0"), ["store_key"], [F.desc("missed"), F.asc("product_key")], n, "place")
    return top.drop("missed", "place")
