"""Closed months, expected returns and missed sales, on small made-up rows."""

import datetime as dt

import pytest

from tillroll.plans.closing import close_sales_months, closed_versions, month_figures
from tillroll.plans.stores import store_missed_sales
from tillroll.sources import schemas as s


def _log(spark, rows):
    """Rows of (order number, order date, product, quantity, arrival)."""
    return spark.createDataFrame([(o, 1, d, 10, 1, p, q, "USD", a) for o, d, p, q, a in rows], s.ORDER_LINES)


def _products(spark, *rows):
    return spark.createDataFrame([(k, "n", "b", "c", "s", c, 1.0, price) for k, c, price in rows], s.PRODUCTS)


JAN, FEB = dt.date(2020, 1, 10), dt.date(2020, 2, 10)
BEFORE, CLOSE, AFTER = dt.datetime(2020, 2, 4, 23, 59, 59), dt.datetime(2020, 2, 5), dt.datetime(2020, 4, 1)
LOG = [
    (1, JAN, 7, 1, dt.datetime(2020, 1, 11)), (1, JAN, 7, 2, BEFORE), (1, JAN, 7, 2, BEFORE),  # corrected in time, sent twice
    (2, JAN, 7, 10, CLOSE),  # arrives as the month closes: late
    (3, JAN, 7, 100, BEFORE), (3, JAN, 7, 150, AFTER),  # corrected after the close
    (4, JAN, 7, 1000, BEFORE), (4, FEB, 7, 1000, AFTER),  # moved to February after both closes
    (None, JAN, 8, 5, BEFORE), (None, JAN, 8, 5, BEFORE), (None, JAN, 7, None, AFTER),  # no order number; once per distinct row
]


def _figures(log, products):
    return {r.month_start.month: tuple(map(float, r[1:])) for r in month_figures(closed_versions(log), products).collect()}


def test_months_keep_what_was_known_at_their_close(spark):
    found = _figures(_log(spark, LOG), _products(spark, (7, "Audio", "0.50")))
    assert found == {1: (1107, 551.0, 167, 81.0, 10, -950), 2: (0, 0, 1000, 500.0, 0, 1000)}


def test_arrivals_after_a_close_leave_its_figures_alone(spark):
    products = _products(spark, (7, "Audio", "0.50"))
    early = _figures(_log(spark, [r for r in LOG if r[4] < CLOSE]), products)
    assert early[1][:2] == _figures(_log(spark, LOG), products)[1][:2]


def test_changes_after_the_close_are_written(spark, scratch):
    out = close_sales_months(_log(spark, LOG), _products(spark, (7, "Audio", "1")), scratch)
    changes = {(r.order_number, r.month_start.month, r.change, r.quantity) for r in spark.read.parquet(out.changes).collect()}
    assert changes == {
        (2, 1, "late", 10), (3, 1, "superseded", 100), (3, 1, "corrected", 150),
        (4, 1, "superseded", 1000), (4, 2, "corrected", 1000), (None, 1, "late", None),
    }
    with pytest.raises(ValueError):
        closed_versions(_log(spark, LOG), 31)


def test_products_never_sold_by_a_store_compete(spark):
    sold = [(1, 7, 10), (2, 7, 5), (2, 8, 5), (2, 9, 5), (2, 6, 5), (3, 5, 50)]
    rows = [(i, 1, JAN, 10, store, p, q, "USD", AFTER) for i, (store, p, q) in enumerate(sold)]
    products = _products(spark, *[(p, "Audio", price) for p, price in ((7, "1"), (8, "3"), (9, "3"), (6, "2"), (5, None), (4, "9"))])
    found = store_missed_sales(spark.createDataFrame(rows, s.ORDER_LINES), products, 2).collect()
    # Store 1 has 10 of 20 units beside it in each of 6 to 9; 8 and 9 tie. Store 2 misses product 7 only.
    assert {(r.store_key, r.product_key, r.volume, r.expected_volume, r.missed_revenue) for r in found} == {
        (1, 8, 0, 2.5, 7.5), (1, 9, 0, 2.5, 7.5), (2, 7, 5, 20.0, 15.0)}


def test_places_of_the_chain_are_not_made_in_one_task(spark):
    products = _products(spark, (7, "A", "1"), (8, "A", "2"))
    plan = store_missed_sales(_log(spark, LOG), products, 2)._jdf.queryExecution().executedPlan().toString()
    # From the few rows of stores come only the places after each store's own products.
    assert "explode(sequence(m#" in plan and "explode(sequence(0" not in plan
