"""Golden results on a hand-sized fixture: every expected value below was
worked out by hand from the report definitions, independently of the code.
The rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.lines import current_lines
from tillroll.plans import customers as cu, orders as od, products as pr, stores as st
from tillroll.sources.schemas import CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, STORES

D = dt.date


def _sales():
    # order, date, customer, store, product, quantity, currency
    rows = [
        (100, D(2019, 11, 30), 1, 1, 2115, 2, "USD"),  # order of two lines
        (100, D(2019, 11, 30), 1, 1, 4, 1, "USD"),
        (101, D(2020, 2, 29), 1, 1, 2115, 3, "USD"),  # repeat on the last day of the window
        (102, D(2020, 1, 15), 2, 2, 2, 1, "EUR"),  # currency with two rates
        (102, D(2020, 1, 15), 2, 2, 3, 4, "EUR"),  # unpriced line in a priced order
        (103, D(2020, 4, 16), 2, 2, 3, 5, "GBP"),  # repeat one day late; no priced line
        (104, D(2021, 6, 1), 3, 1, 2115, 3, "CAD"),
        (105, D(2021, 6, 1), 3, 4, 4, 2, "GBP"),  # same-day repeat; no rate
        (106, D(2021, 7, 1), 4, 1, 2, 1, "USD"),
    ]
    out, seen = [], {}
    for o, d, c, s, p, q, cur in rows:
        seen[o] = seen.get(o, 0) + 1
        out.append((o, seen[o], d, c, s, p, q, cur, dt.datetime.combine(d, dt.time(9))))
    return out


@pytest.fixture(scope="module")
def fx(spark):
    lines = current_lines(spark.createDataFrame(_sales(), ORDER_LINES))
    products = spark.createDataFrame(
        [
            (2, "Lamp", "b", "c", "s", "Home", 1.0, "19.995"),
            (3, "Cable", "b", "c", "s", "Audio", 1.0, "n/a"),
            (4, "Speaker", "b", "c", "s", "Audio", 1.0, "100.00"),
            (5, "Puzzle", "b", "c", "s", "Toys", 1.0, "$5.00"),
            (2115, "Kettle", "b", "c", "s", "Home", 1.0, "10.00"),
        ],
        PRODUCTS,
    )
    customers = spark.createDataFrame(
        [
            (1, "Female", "n", "x", "California", "US", D(1990, 3, 15)),
            (2, "Male", "n", "x", "California", "US", D(1960, 7, 1)),
            (3, "Female", "n", "x", "Ontario", "CA", D(2000, 1, 20)),
            (4, None, "n", "x", "Bavaria", "DE", None),
            (5, "Male", "n", "x", "california", "US", D(1985, 1, 1)),
        ],
        CUSTOMERS,
    )
    stores = spark.createDataFrame(
        [(1, "US", "s", 500, None), (2, "US", "s", 1000, None), (3, "US", "s", 2000, None), (4, "US", "s", None, None)],
        STORES,
    )
    rates = spark.createDataFrame(
        [("EUR", D(2019, 1, 1), "0.8949"), ("EUR", D(2020, 2, 1), "0.9051"), ("CAD", D(2020, 1, 1), "1.2950")],
        EXCHANGE_RATES,
    )
    return lines, products, customers, stores, rates


def rows(df):
    return [tuple(r) for r in df.collect()]


def srt(df):
    return sorted(rows(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_legacy_reports(fx):
    lines, products, customers, stores, rates = fx
    assert rows(od.orders_per_customer(lines)) == [(1, 3), (2, 3), (3, 2), (4, 1)]
    assert rows(od.distinct_orders_per_customer(lines)) == [(1, 2), (2, 2), (3, 2), (4, 1)]
    assert srt(pr.products_sold_in_year(lines, products)) == [(2, "Lamp", "Home"), (2115, "Kettle", "Home"), (3, "Cable", "Audio")]
    assert [r[0] for r in rows(cu.customers_in_state(customers))] == [1, 2]
    assert rows(pr.product_total_quantity(lines)) == [(2115, 8)]
    assert rows(st.top_stores_by_transactions(lines)) == [(1, 5), (2, 3), (4, 1)]
    assert srt(pr.avg_price_by_category(products)) == [("Audio", 100.0), ("Home", 15.0)]
    assert srt(od.orders_by_gender(lines, customers)) == [("Female", 5), ("Male", 3), (None, 1)]
    assert srt(od.distinct_orders_by_gender(lines, customers)) == [("Female", 4), ("Male", 2), (None, 1)]
    assert rows(pr.products_never_sold(lines, products)) == [(5, "Puzzle")]
    totals = dict(rows(od.order_total_usd(lines, products, rates)))
    assert totals == {
        100: Decimal("120.00"), 101: Decimal("30.00"), 102: Decimal("36.00"), 103: None,
        104: Decimal("39.00"), 105: Decimal("200.00"), 106: Decimal("20.00"),
    }


def test_foreign_order_totals(fx):
    lines, products, _, _, rates = fx
    got = srt(od.foreign_order_totals(lines, products, rates))
    assert got == [
        (102, "EUR", D(2020, 1, 15), Decimal("20.00"), Decimal("0.894900"), Decimal("17.90")),
        (103, "GBP", D(2020, 4, 16), None, None, None),
        (104, "CAD", D(2021, 6, 1), Decimal("30.00"), Decimal("1.295000"), Decimal("38.85")),
        (105, "GBP", D(2021, 6, 1), Decimal("200.00"), None, None),
    ]


def test_store_reports(fx):
    lines, _, _, stores, _ = fx
    assert srt(st.store_size_sales_bands(lines, stores)) == [
        ("large", 1, 0, 0.0), ("medium", 1, 10, 10.0), ("small", 1, 10, 10.0), ("unknown", 1, 2, 2.0)
    ]
    (n, r, slope), = rows(st.store_size_sales_correlation(lines, stores))
    assert n == 3 and r == pytest.approx(-0.944911, abs=1e-6) and slope == pytest.approx(-0.007143, abs=1e-6)
    assert srt(st.store_sales_rank(lines, stores)) == [(1, 10, 1), (2, 10, 1), (3, 0, 4), (4, 2, 3)]
    assert rows(st.daily_sales_running_total(lines).orderBy("order_date")) == [
        (D(2019, 11, 30), 3, 3), (D(2020, 1, 15), 5, 8), (D(2020, 2, 29), 3, 11),
        (D(2020, 4, 16), 5, 16), (D(2021, 6, 1), 5, 21), (D(2021, 7, 1), 1, 22),
    ]


def test_customer_reports(fx):
    lines, products, customers, _, _ = fx
    assert srt(cu.customer_segments(lines, products, customers)) == [
        (1, "Female", "30_44", "US", 2, Decimal("150.00"), "mid", "frequent"),
        (2, "Male", "60_plus", "US", 2, Decimal("20.00"), "low", "frequent"),
        (3, "Female", "under_30", "CA", 2, Decimal("230.00"), "high", "frequent"),
        (4, None, "unknown", "DE", 1, Decimal("20.00"), "low", "occasional"),
        (5, "Male", "30_44", "US", 0, Decimal("0.00"), "none", "none"),
    ]
    ltv = {r[0]: (r[2], r[3]) for r in rows(cu.customer_ltv_by_country(lines, products, customers))}
    assert ltv[1] == (Decimal("150.00"), pytest.approx(170 / 3))
    assert ltv[5] == (Decimal("0.00"), pytest.approx(170 / 3))
    assert ltv[3] == (Decimal("230.00"), 230.0)
    assert srt(cu.customer_purchase_rank_in_store(lines, products)) == [
        (1, 1, 100, Decimal("120.00"), 1), (1, 1, 101, Decimal("30.00"), 2), (1, 3, 104, Decimal("30.00"), 2),
        (1, 4, 106, Decimal("20.00"), 4), (2, 2, 102, Decimal("20.00"), 1), (4, 3, 105, Decimal("200.00"), 1),
    ]
    assert srt(cu.customer_retention(lines, customers)) == [
        ("Female", "under_30", "CA", 1, 1, 100.0), ("Female", "under_30", "US", 1, 1, 100.0),
        ("Male", "45_59", "US", 1, 0, 0.0), (None, "unknown", "DE", 1, 0, 0.0),
    ]


def test_product_reports(fx):
    lines, products, _, _, _ = fx
    assert srt(pr.category_yoy_growth(lines, products)) == [
        ("Audio", 2019, Decimal("100.00"), None, None), ("Audio", 2021, Decimal("200.00"), None, None),
        ("Home", 2019, Decimal("20.00"), None, None), ("Home", 2020, Decimal("50.00"), Decimal("20.00"), 150.0),
        ("Home", 2021, Decimal("50.00"), Decimal("50.00"), 0.0),
    ]
    assert srt(pr.top_products_per_store_category(lines, products)) == [
        (1, "Audio", 4, 1, 1), (1, "Home", 2, 1, 2), (1, "Home", 2115, 8, 1),
        (2, "Audio", 3, 9, 1), (2, "Home", 2, 1, 1), (4, "Audio", 4, 2, 1),
    ]
    assert srt(pr.store_product_assortment(lines, products)) == [
        (1, "Audio", 4, Decimal("100.00"), 1.0), (1, "Home", 2115, Decimal("80.00"), 0.8),
        (2, "Home", 2, Decimal("20.00"), 1.0), (4, "Audio", 4, Decimal("200.00"), 1.0),
    ]
