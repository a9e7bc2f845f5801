"""Laws that tie reports to each other and to the data, checked at sf0.01 and
on the odd tables."""

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.lines import current_lines, with_prices, line_revenue
from tillroll.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_never_sold_and_sold_partition_the_catalog(spark, root):
    t = load_tables(spark, root)
    never = {r.product_key for r in jobs.products_never_sold(spark, root).collect()}
    sold = {r.product_key for r in current_lines(t.order_lines).select("product_key").distinct().collect()}
    catalog = {r.product_key for r in t.products.select("product_key").collect()}
    assert never | (sold & catalog) == catalog and not never & sold


def test_running_total_ends_at_total_volume(spark, root):
    lines = current_lines(load_tables(spark, root).order_lines)
    last = jobs.daily_sales_running_total(spark, root).orderBy(F.desc("order_date")).first()
    assert last.running_volume == lines.agg(F.sum("quantity")).first()[0]


def test_distinct_orders_never_exceed_line_counts(spark, root):
    lines = dict(jobs.orders_per_customer(spark, root).collect())
    distinct = dict(jobs.distinct_orders_per_customer(spark, root).collect())
    assert lines.keys() == distinct.keys()
    assert all(distinct[k] <= lines[k] for k in lines)


def test_lifetime_values_sum_to_known_customers_revenue(spark, root):
    t = load_tables(spark, root)
    known = current_lines(t.order_lines).join(t.customers.select("customer_key"), "customer_key", "left_semi")
    priced = with_prices(known, t.products).where(F.col("known_product"))
    revenue = priced.agg(F.sum(line_revenue())).first()[0]
    ltv = jobs.customer_ltv_by_country(spark, root).agg(F.sum("lifetime_value")).first()[0]
    assert ltv == revenue


def test_assortment_is_the_smallest_set_reaching_the_target(spark, root):
    rows = jobs.store_product_assortment(spark, root).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.store_key, r.category), []).append(r)
    for kept in groups.values():
        kept.sort(key=lambda r: r.cumulative_share)
        last = kept[-1]
        assert last.cumulative_share >= 0.8 - 1e-12
        before_last = kept[-2].cumulative_share if len(kept) > 1 else 0.0
        assert before_last < 0.8


def test_category_shares_sum_to_100(spark, root):
    totals = (
        jobs.category_share_by_country(spark, root)
        .where(F.col("share_pct").isNotNull())
        .groupBy("country")
        .agg(F.sum("share_pct").alias("s"))
        .collect()
    )
    assert totals and all(abs(r.s - 100) < 1e-9 for r in totals)


def test_normalized_state_match_contains_the_exact_one(spark, root):
    exact = {r.customer_key for r in jobs.customers_in_state(spark, root).collect()}
    loose = {r.customer_key for r in jobs.customers_in_state_normalized(spark, root).collect()}
    assert exact <= loose and exact


def test_rankings_are_sorted_and_priced_counts_bounded(spark, root):
    ranked = [tuple(r) for r in jobs.product_volume_ranking(spark, root).collect()]
    assert ranked == sorted(ranked, key=lambda r: (-r[1], r[0]))
    assert all(r.priced_count <= r.product_count for r in jobs.priced_product_count_per_category(spark, root).collect())
    assert len(jobs.order_lines_integrity_report(spark, root).collect()) == 9
