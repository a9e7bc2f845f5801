"""Job entry points: one function per report, taking a session and the folder
that holds the six raw tables (``<root>/<table>.parquet``).

Each loads the tables with their declared schemas, resolves the current order
lines, and returns the report as a lazy DataFrame. The ingest jobs write
their clean table and quarantine under a fresh folder of the session's
checkpoint root and return the clean table as read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import current_lines
from tillroll import refresh
from tillroll.plans import approx, baskets as ba, behaviour as be, closing, customers as cu, mart, models, orders as od, products as pr, quality as qa, refunds, rollup as ru, stores as st
from tillroll.sources import ingest as ig
from tillroll.sources.checkpoints import materialize
from tillroll.sources.tables import load_tables, read_table
from tillroll.streaming import increments, upsert


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines."""
    return current_lines(read_table(spark, root, "order_lines"))


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


# Order counts, totals and currencies.
def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return od.orders_per_customer(_lines(spark, root))


def distinct_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return od.distinct_orders_per_customer(_lines(spark, root))


def orders_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return od.orders_by_gender(_lines(spark, root), _t(spark, root).customers)


def distinct_orders_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return od.distinct_orders_by_gender(_lines(spark, root), _t(spark, root).customers)


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return od.order_summary(_lines(spark, root), _t(spark, root).products)


def order_total_usd(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return od.order_total_usd(_lines(spark, root), t.products, t.exchange_rates)


def foreign_order_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return od.foreign_order_totals(_lines(spark, root), t.products, t.exchange_rates)


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    return od.line_amounts(_lines(spark, root), _t(spark, root).products)


def lines_with_rate(spark: SparkSession, root: str) -> DataFrame:
    return od.lines_with_rate(_lines(spark, root), _t(spark, root).exchange_rates)


def latest_rate_per_currency(spark: SparkSession, root: str) -> DataFrame:
    return od.latest_rate_per_currency(_lines(spark, root), _t(spark, root).exchange_rates)


def mean_rate_per_currency(spark: SparkSession, root: str) -> DataFrame:
    return od.mean_rate_per_currency(_t(spark, root).exchange_rates)


def currency_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return od.currency_revenue_by_year(_lines(spark, root), t.products, t.exchange_rates)


def store_currency_pairs(spark: SparkSession, root: str) -> DataFrame:
    return od.store_currency_pairs(_lines(spark, root))


# Products and categories.
def products_sold_in_year(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    return pr.products_sold_in_year(_lines(spark, root), _t(spark, root).products, year)


def products_unsold_in_year(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    return pr.products_unsold_in_year(_lines(spark, root), _t(spark, root).products, year)


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    return pr.products_never_sold(_lines(spark, root), _t(spark, root).products)


def product_total_quantity(spark: SparkSession, root: str, product_key: int = 2115) -> DataFrame:
    return pr.product_total_quantity(_lines(spark, root), product_key)


def avg_price_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pr.avg_price_by_category(_t(spark, root).products)


def priced_product_count_per_category(spark: SparkSession, root: str) -> DataFrame:
    return pr.priced_product_count_per_category(_t(spark, root).products)


def price_parse_report(spark: SparkSession, root: str) -> DataFrame:
    return pr.price_parse_report(_t(spark, root).products)


def product_volume_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return pr.product_volume_ranking(_lines(spark, root), k)


def products_ranked_in_category(spark: SparkSession, root: str) -> DataFrame:
    return pr.products_ranked_in_category(_lines(spark, root), _t(spark, root).products)


def top_products_per_store_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return pr.top_products_per_store_category(_lines(spark, root), _t(spark, root).products, n)


def store_product_assortment(spark: SparkSession, root: str, coverage_pct: float = 80) -> DataFrame:
    return pr.store_product_assortment(_lines(spark, root), _t(spark, root).products, coverage_pct)


def product_sales_span(spark: SparkSession, root: str) -> DataFrame:
    return pr.product_sales_span(_lines(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return pr.monthly_category_revenue(_lines(spark, root), _t(spark, root).products)


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return pr.category_yoy_growth(_lines(spark, root), _t(spark, root).products)


def product_net_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pr.product_net_sales(_lines(spark, root), t.products, t.returns)


def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    return pr.product_profitability(_lines(spark, root), _t(spark, root).products)


def category_price_bands(spark: SparkSession, root: str, edges: Sequence[float] = pr.PRICE_EDGES) -> DataFrame:
    return pr.category_price_bands(_lines(spark, root), _t(spark, root).products, edges)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return ba.products_bought_together(_lines(spark, root))


def product_recommendations(spark: SparkSession, root: str, k: int = 10, as_of: dt.date | None = None) -> DataFrame:
    t = _t(spark, root)
    lines = materialize(_lines(spark, root).select("order_number", "order_date", "customer_key", "product_key"))
    return ba.product_recommendations(lines, t.products, t.customers, k, as_of)


# Stores.
def top_stores_by_transactions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return st.top_stores_by_transactions(_lines(spark, root), n)


def store_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    return st.store_sales_rank(_lines(spark, root), _t(spark, root).stores)


def store_size_sales_bands(spark: SparkSession, root: str) -> DataFrame:
    return st.store_size_sales_bands(_lines(spark, root), _t(spark, root).stores)


def store_size_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    return st.store_size_sales_correlation(_lines(spark, root), _t(spark, root).stores)


def stores_unknown_size(spark: SparkSession, root: str) -> DataFrame:
    return st.stores_unknown_size(_t(spark, root).stores)


def daily_sales_running_total(spark: SparkSession, root: str) -> DataFrame:
    return st.daily_sales_running_total(_lines(spark, root))


def store_daily_running_volume(spark: SparkSession, root: str) -> DataFrame:
    return st.store_daily_running_volume(_lines(spark, root))


def store_annual_volume_with_previous(spark: SparkSession, root: str) -> DataFrame:
    return st.store_annual_volume_with_previous(_lines(spark, root))


def store_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return st.store_category_revenue(_lines(spark, root), _t(spark, root).products)


def store_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    return st.store_basket_stats(order_summary(spark, root))


def store_age_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.store_age_sales(_lines(spark, root), t.products, t.stores)


def basket_size_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return st.basket_size_by_channel(order_summary(spark, root))


def store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.store_scorecard(_lines(spark, root), t.products, t.stores)


def store_net_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.store_net_sales(_lines(spark, root), t.products, t.returns)


def store_missed_sales(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return st.store_missed_sales(_lines(spark, root), _t(spark, root).products, n)


# Customers.
def customers_in_state(spark: SparkSession, root: str, state: str = "California") -> DataFrame:
    return cu.customers_in_state(_t(spark, root).customers, state)


def customers_in_state_normalized(spark: SparkSession, root: str, state: str = "California") -> DataFrame:
    return cu.customers_in_state_normalized(_t(spark, root).customers, state)


def customer_city_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.customer_city_ranking(_lines(spark, root), t.products, t.customers)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.customer_segments(_lines(spark, root), t.products, t.customers)


def customer_ltv_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.customer_ltv_by_country(_lines(spark, root), t.products, t.customers)


def ltv_percentiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.ltv_percentiles_by_country(_lines(spark, root), t.products, t.customers)


def customer_purchase_rank_in_store(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_purchase_rank_in_store(_lines(spark, root), _t(spark, root).products)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_retention(_lines(spark, root), _t(spark, root).customers)


def cohort_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    return cu.cohort_retention_by_month(_lines(spark, root), _t(spark, root).customers)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_order_history(_lines(spark, root), _t(spark, root).products)


def new_vs_returning_buyers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return cu.new_vs_returning_buyers_monthly(_lines(spark, root))


def dormant_customers(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    t = _t(spark, root)
    return cu.dormant_customers(_lines(spark, root), t.products, t.customers, days)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.customer_rfm_scores(_lines(spark, root), t.products, t.customers)


def top_customers_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return cu.top_customers_per_country(_lines(spark, root), _t(spark, root).customers, k)


def revenue_by_age_group_gender(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.revenue_by_age_group_gender(_lines(spark, root), t.products, t.customers)


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cu.category_share_by_country(_lines(spark, root), t.products, t.customers)


def repeat_purchase_survival(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return be.repeat_purchase_survival(_lines(spark, root), t.products, t.customers)


def customer_purchase_spells(spark: SparkSession, root: str, months: int = cu.RETENTION_MONTHS) -> DataFrame:
    return be.customer_purchase_spells(_lines(spark, root), _t(spark, root).products, months)


def category_purchase_sequences(spark: SparkSession, root: str, min_pct: float = 20) -> DataFrame:
    t = _t(spark, root)
    return be.category_purchase_sequences(_lines(spark, root), t.products, t.customers, min_pct)


# Totals over time and place.
def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ru.sales_rollup(_lines(spark, root), t.products, t.customers)


def daily_sales_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    return ru.daily_sales_anomalies(_lines(spark, root), threshold)


def expected_returns(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    t = _t(spark, root)
    return refunds.expected_returns(_lines(spark, root), t.products, t.returns, as_of)


# Data quality.
def order_lines_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return qa.order_lines_integrity_report(
        _lines(spark, root), t.products, t.customers, t.stores, t.exchange_rates
    )


def duplicate_order_lines_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_order_lines_report(read_table(spark, root, "order_lines"))


def rate_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return qa.rate_coverage_gaps(_t(spark, root).exchange_rates)


# Approximate analyses.
def approx_distinct_customers_per_store(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_per_store(_lines(spark, root))


def approx_daily_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_distinct_buyers(_lines(spark, root))


def approx_distinct_orders_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_orders_by_gender(_lines(spark, root), _t(spark, root).customers)


def approx_order_value_quantiles_by_store(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles_by_store(order_summary(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_products(_lines(spark, root))


# Ingest.
def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_order_lines(spark, root, ig.new_run_folder(spark, "ingest_order_lines"))
    return ig.read_ingested_order_lines(spark, out.table)


def ingest_products(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_products(spark, root, ig.new_run_folder(spark, "ingest_products"))
    return spark.read.parquet(out.table)


def ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_customers(spark, root, ig.new_run_folder(spark, "ingest_customers"))
    return spark.read.parquet(out.table)


def ingest_stores(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_stores(spark, root, ig.new_run_folder(spark, "ingest_stores"))
    return spark.read.parquet(out.table)


def ingest_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_exchange_rates(spark, root, ig.new_run_folder(spark, "ingest_exchange_rates"))
    return spark.read.parquet(out.table)


def ingest_returns(spark: SparkSession, root: str) -> DataFrame:
    out = ig.ingest_returns(spark, root, ig.new_run_folder(spark, "ingest_returns"))
    return spark.read.parquet(out.table)


# The wide sales table.
def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales mart to a fresh folder, as a catalog table of its own, and return it."""
    folder = ig.new_run_folder(spark, "build_sales_mart")
    table = folder.rsplit("/", 1)[-1].replace("-", "_")
    return mart.write_sales_mart(mart.sales_mart(_lines(spark, root), _t(spark, root)), table, f"{folder}/sales")


def close_sales_months(spark: SparkSession, root: str, close_day: int = closing.CLOSE_DAY) -> DataFrame:
    """Write the closed months and what changed them later to a fresh folder; return the months."""
    folder = ig.new_run_folder(spark, "close_sales_months")
    out = closing.close_sales_months(read_table(spark, root, "order_lines"), _t(spark, root).products, folder, close_day)
    return spark.read.parquet(out.months)


# Incremental merge.
def merge_order_lines_increment(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order line log into a current-lines table one arrival year at
    a time, as a scheduled incremental load would, and return the table."""
    folder = ig.new_run_folder(spark, "merge_order_lines_increment")
    raw = read_table(spark, root, "order_lines")
    target = f"{folder}/order_lines"
    increments.merge_order_lines_increment(
        raw, increments.yearly_intervals(raw), target, f"{folder}/quarantine", f"{folder}/progress"
    )
    return upsert.read_target(spark, target).drop("order_block")


# Models.
def customer_kmeans_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    t = _t(spark, root)
    return models.customer_kmeans_segments(_lines(spark, root), t.products, t.customers, k)


def repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.repeat_purchase_propensity(_lines(spark, root), t.products, t.customers)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.customer_value_forecast(_lines(spark, root), t.products, t.customers)


def daily_volume_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    return models.daily_volume_forecast(_lines(spark, root), _t(spark, root).products, horizon_days)


# All reports.
def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest jobs and every report into a fresh folder; one row per output."""
    return refresh.refresh_reports(spark, root, ig.new_run_folder(spark, "refresh_reports"))
