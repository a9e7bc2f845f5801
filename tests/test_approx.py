"""Approximate reports against exact DuckDB answers, within their stated
error bounds."""

import math

import pytest

from tests.compare import duckdb_rows
from tillroll import jobs
from tillroll.plans.reference_sql import SHARED_RELATIONS

ROOTS = ["sf0.01", "sf0.1", "odd"]


def _exact(root, body):
    return duckdb_rows(root, f"WITH {SHARED_RELATIONS.strip()}\n{body}")[1]


@pytest.mark.parametrize("sf", ROOTS)
def test_distinct_customers_per_store(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.store_key: r.approx_customers for r in jobs.approx_distinct_customers_per_store(spark, root).collect()}
    exact = dict(_exact(root, "SELECT store_key, count(DISTINCT customer_key) FROM current_lines GROUP BY 1"))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("sf", ROOTS)
def test_daily_distinct_buyers(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.order_date: r.approx_buyers for r in jobs.approx_daily_distinct_buyers(spark, root).collect()}
    exact = dict(_exact(root, "SELECT order_date, count(DISTINCT customer_key) FROM current_lines GROUP BY 1"))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("sf", ROOTS)
def test_distinct_orders_by_gender(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.gender: r.approx_order_count for r in jobs.approx_distinct_orders_by_gender(spark, root).collect()}
    exact = dict(_exact(root, """SELECT c.gender, count(DISTINCT l.order_number)
        FROM current_lines l JOIN customers c ON l.customer_key = c.customer_key GROUP BY 1"""))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.02 * n, (k, got[k], n)


@pytest.mark.parametrize("sf", ROOTS)
def test_heavy_products(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.product_key: r.approx_volume for r in jobs.approx_heavy_products(spark, root).collect()}
    rows = _exact(root, """SELECT product_key, sum(quantity), (SELECT sum(quantity) FROM current_lines)
        FROM current_lines WHERE product_key IS NOT NULL GROUP BY 1""")
    total = float(rows[0][2])
    for key, vol, _ in rows:
        vol = float(vol or 0)
        if vol >= 0.01 * total:
            assert key in got
        if vol < 0.009 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - vol) <= 0.001 * total


@pytest.mark.parametrize("sf", ROOTS)
def test_order_value_quantiles_by_store(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    got = {r.store_key: r for r in jobs.approx_order_value_quantiles_by_store(spark, root).collect()}
    values = _exact(root, """SELECT store_key, CAST(revenue AS DOUBLE) FROM (
        SELECT l.order_number, min(l.store_key) AS store_key, sum(l.quantity * p.unit_price_usd) AS revenue
        FROM current_lines l LEFT JOIN priced_products p ON l.product_key = p.product_key
        WHERE l.order_number IS NOT NULL GROUP BY 1) WHERE revenue IS NOT NULL""")
    per_store = {}
    for k, v in values:
        per_store.setdefault(k, []).append(v)
    assert set(got) == set(per_store)
    for k, vals in per_store.items():
        vals.sort()
        n = len(vals)
        assert got[k].order_count == n
        for q, v in ((0.5, got[k].p50_value), (0.9, got[k].p90_value)):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and any(lo <= p <= hi for p in positions), (k, q, v)
