"""Refresh of all reports: load the six tables, run the ingest jobs, resolve
the current order lines once, and write every report to its own folder.

The current lines are materialized once under the session's checkpoint
folder, so all reports share one resolution of the arrival log and none
replays its lineage after a lost executor. What a report writes on its way is
removed as soon as the report is written. Each report is written with overwrite, so rerunning the
refresh replaces its outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import current_lines
from tillroll.plans import approx, baskets as ba, behaviour as be, customers as cu, models, orders as od, products as pr, quality as qa, refunds, rollup as ru, stores as st
from tillroll.sources import ingest as ig
from tillroll.sources.checkpoints import intermediates, materialize, shuffles_removed
from tillroll.sources.tables import Tables, load_tables


def report_builders(t: Tables, lines: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every report over the tables ``t`` and the current lines ``lines``."""
    p, c, s, r = t.products, t.customers, t.stores, t.exchange_rates
    def summary() -> DataFrame:
        return od.order_summary(lines, p)

    return {
        "orders_per_customer": lambda: od.orders_per_customer(lines),
        "distinct_orders_per_customer": lambda: od.distinct_orders_per_customer(lines),
        "orders_by_gender": lambda: od.orders_by_gender(lines, c),
        "distinct_orders_by_gender": lambda: od.distinct_orders_by_gender(lines, c),
        "order_summary": summary,
        "order_total_usd": lambda: od.order_total_usd(lines, p, r),
        "foreign_order_totals": lambda: od.foreign_order_totals(lines, p, r),
        "line_amounts": lambda: od.line_amounts(lines, p),
        "lines_with_rate": lambda: od.lines_with_rate(lines, r),
        "latest_rate_per_currency": lambda: od.latest_rate_per_currency(lines, r),
        "mean_rate_per_currency": lambda: od.mean_rate_per_currency(r),
        "currency_revenue_by_year": lambda: od.currency_revenue_by_year(lines, p, r),
        "store_currency_pairs": lambda: od.store_currency_pairs(lines),
        "products_sold_in_year": lambda: pr.products_sold_in_year(lines, p),
        "products_unsold_in_year": lambda: pr.products_unsold_in_year(lines, p),
        "products_never_sold": lambda: pr.products_never_sold(lines, p),
        "product_total_quantity": lambda: pr.product_total_quantity(lines),
        "avg_price_by_category": lambda: pr.avg_price_by_category(p),
        "priced_product_count_per_category": lambda: pr.priced_product_count_per_category(p),
        "price_parse_report": lambda: pr.price_parse_report(p),
        "product_volume_ranking": lambda: pr.product_volume_ranking(lines),
        "products_ranked_in_category": lambda: pr.products_ranked_in_category(lines, p),
        "top_products_per_store_category": lambda: pr.top_products_per_store_category(lines, p),
        "store_product_assortment": lambda: pr.store_product_assortment(lines, p),
        "product_sales_span": lambda: pr.product_sales_span(lines),
        "monthly_category_revenue": lambda: pr.monthly_category_revenue(lines, p),
        "category_yoy_growth": lambda: pr.category_yoy_growth(lines, p),
        "product_net_sales": lambda: pr.product_net_sales(lines, p, t.returns),
        "product_profitability": lambda: pr.product_profitability(lines, p),
        "category_price_bands": lambda: pr.category_price_bands(lines, p),
        "products_bought_together": lambda: ba.products_bought_together(lines),
        "product_recommendations": lambda: ba.product_recommendations(lines, p, c),
        "store_net_sales": lambda: st.store_net_sales(lines, p, t.returns),
        "store_missed_sales": lambda: st.store_missed_sales(lines, p),
        "expected_returns": lambda: refunds.expected_returns(lines, p, t.returns),
        "top_stores_by_transactions": lambda: st.top_stores_by_transactions(lines),
        "store_sales_rank": lambda: st.store_sales_rank(lines, s),
        "store_size_sales_bands": lambda: st.store_size_sales_bands(lines, s),
        "store_size_sales_correlation": lambda: st.store_size_sales_correlation(lines, s),
        "stores_unknown_size": lambda: st.stores_unknown_size(s),
        "daily_sales_running_total": lambda: st.daily_sales_running_total(lines),
        "store_daily_running_volume": lambda: st.store_daily_running_volume(lines),
        "store_annual_volume_with_previous": lambda: st.store_annual_volume_with_previous(lines),
        "store_category_revenue": lambda: st.store_category_revenue(lines, p),
        "store_basket_stats": lambda: st.store_basket_stats(summary()),
        "store_scorecard": lambda: st.store_scorecard(lines, p, s),
        "store_age_sales": lambda: st.store_age_sales(lines, p, s),
        "basket_size_by_channel": lambda: st.basket_size_by_channel(summary()),
        "customer_city_ranking": lambda: cu.customer_city_ranking(lines, p, c),
        "customers_in_state": lambda: cu.customers_in_state(c),
        "customers_in_state_normalized": lambda: cu.customers_in_state_normalized(c),
        "customer_segments": lambda: cu.customer_segments(lines, p, c),
        "customer_ltv_by_country": lambda: cu.customer_ltv_by_country(lines, p, c),
        "ltv_percentiles_by_country": lambda: cu.ltv_percentiles_by_country(lines, p, c),
        "customer_purchase_rank_in_store": lambda: cu.customer_purchase_rank_in_store(lines, p),
        "customer_retention": lambda: cu.customer_retention(lines, c),
        "cohort_retention_by_month": lambda: cu.cohort_retention_by_month(lines, c),
        "customer_order_history": lambda: cu.customer_order_history(lines, p),
        "new_vs_returning_buyers_monthly": lambda: cu.new_vs_returning_buyers_monthly(lines),
        "dormant_customers": lambda: cu.dormant_customers(lines, p, c),
        "customer_rfm_scores": lambda: cu.customer_rfm_scores(lines, p, c),
        "top_customers_per_country": lambda: cu.top_customers_per_country(lines, c),
        "revenue_by_age_group_gender": lambda: cu.revenue_by_age_group_gender(lines, p, c),
        "category_share_by_country": lambda: cu.category_share_by_country(lines, p, c),
        "repeat_purchase_survival": lambda: be.repeat_purchase_survival(lines, p, c),
        "customer_purchase_spells": lambda: be.customer_purchase_spells(lines, p),
        "category_purchase_sequences": lambda: be.category_purchase_sequences(lines, p, c),
        "sales_rollup": lambda: ru.sales_rollup(lines, p, c),
        "daily_sales_anomalies": lambda: ru.daily_sales_anomalies(lines),
        "order_lines_integrity_report": lambda: qa.order_lines_integrity_report(lines, p, c, s, r),
        "duplicate_order_lines_report": lambda: qa.duplicate_order_lines_report(t.order_lines),
        "rate_coverage_gaps": lambda: qa.rate_coverage_gaps(r),
        "approx_distinct_customers_per_store": lambda: approx.approx_distinct_customers_per_store(lines),
        "approx_daily_distinct_buyers": lambda: approx.approx_daily_distinct_buyers(lines),
        "approx_distinct_orders_by_gender": lambda: approx.approx_distinct_orders_by_gender(lines, c),
        "approx_order_value_quantiles_by_store": lambda: approx.approx_order_value_quantiles_by_store(summary()),
        "approx_heavy_products": lambda: approx.approx_heavy_products(lines),
        "customer_kmeans_segments": lambda: models.customer_kmeans_segments(lines, p, c),
        "repeat_purchase_propensity": lambda: models.repeat_purchase_propensity(lines, p, c),
        "customer_value_forecast": lambda: models.customer_value_forecast(lines, p, c),
        "daily_volume_forecast": lambda: models.daily_volume_forecast(lines, p),
    }


def refresh_reports(spark: SparkSession, root: str, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Run the ingest jobs and every report; return one row per output with
    its folder and row count.

    Reports are submitted from ``parallelism`` threads: Spark runs their jobs
    concurrently, so small reports use cores that a large one leaves idle."""
    ig.ensure_checkpoint_dir(spark)
    out_dir = out_dir.rstrip("/")
    with shuffles_removed(spark), intermediates(spark):
        outputs = _write_outputs(spark, root, out_dir, parallelism)
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in outputs]
    return spark.createDataFrame(counts, "report string, path string, row_count long")


def _write_outputs(spark: SparkSession, root: str, out_dir: str, parallelism: int) -> list[tuple[str, str]]:
    outputs = []
    for name, job in (
        ("order_lines", ig.ingest_order_lines),
        ("products", ig.ingest_products),
        ("customers", ig.ingest_customers),
        ("stores", ig.ingest_stores),
        ("exchange_rates", ig.ingest_exchange_rates),
        ("returns", ig.ingest_returns),
    ):
        with intermediates(spark):
            done = job(spark, root, f"{out_dir}/tables")
        outputs.append((f"ingest_{name}", done.table))
    t = load_tables(spark, root)
    lines = materialize(current_lines(t.order_lines))

    def run(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{out_dir}/reports/{name}"
        with intermediates(spark):
            ig.write_table(build(), path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return outputs + list(pool.map(run, report_builders(t, lines).items()))
