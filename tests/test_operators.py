"""Operators against brute force on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tillroll.functions import parsing
from tillroll.plans import orders
from tillroll.functions.parsing import parse_price, parse_rate, price_status
from tillroll.operators.lines import current_lines, split_valid_lines
from tillroll.sources.schemas import ORDER_LINES

D = dt.date
T = dt.datetime


def test_price_parsing(spark):
    cases = [
        ("129.99", Decimal("129.99"), "ok"),
        (" 12.50 ", Decimal("12.50"), "ok"),
        ("75.160", Decimal("75.16"), "ok"),
        ("75.165", Decimal("75.17"), "ok"),
        ("1e2", Decimal("100.00"), "ok"),
        ("$5.00", None, "invalid"),
        ("1,200.00", None, "invalid"),
        ("12.00 USD", None, "invalid"),
        ("n/a", None, "invalid"),
        ("999999999999.99", None, "invalid"),
        ("", None, "missing"),
        ("   ", None, "missing"),
        (None, None, "missing"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "unit_price_raw string")
    got = df.select(parse_price().alias("p"), price_status().alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [(c[1], c[2]) for c in cases]


def test_rate_parsing(spark):
    df = spark.createDataFrame([("0.8949",), ("0,8949",), ("#N/A",), ("",), (None,), ("1.0",)], "exchange string")
    got = [r[0] for r in df.select(parse_rate()).collect()]
    assert got == [Decimal("0.894900"), None, None, None, None, Decimal("1.000000")]


def _line(on, li, qty, loaded, product=1, date=D(2020, 1, 1), cur="USD"):
    return (on, li, date, 10, 1, product, qty, cur, loaded)


def test_current_lines_versions_and_repeats(spark):
    # Made-up arrivals: repeats, a correction, a tie on arrival time and rows without an order number.
    rows = [
        _line(1, 1, 2, T(2020, 1, 1, 5)),
        _line(1, 1, 2, T(2020, 1, 1, 5)),
        _line(1, 1, 5, T(2020, 1, 3, 5)),
        _line(2, 1, None, T(2020, 1, 2)),
        _line(2, 1, 3, T(2020, 1, 2)),
        _line(3, 1, 1, T(2020, 1, 2)),
        _line(None, 1, 4, T(2020, 1, 2)),
        _line(None, 1, 4, T(2020, 1, 2)),
        _line(None, 1, 6, T(2020, 1, 2)),
    ]
    df = spark.createDataFrame(rows, ORDER_LINES)
    got = sorted((r.order_number or 0, r.quantity) for r in current_lines(df).collect())
    assert got == [(0, 4), (0, 6), (1, 5), (2, 3), (3, 1)]


def test_current_lines_keep_known_values_over_null(spark):
    # Made-up versions of a line that tie on arrival time and quantity.
    same = T(2020, 1, 2)
    rows = [
        _line(1, 1, 2, same, product=None),
        _line(1, 1, 2, same, product=7, cur=None),
        _line(1, 1, 2, same, product=7, cur="EUR"),
        _line(1, 1, 2, same, product=3, cur="USD"),
        _line(2, 1, 2, same, product=9, date=D(2019, 12, 31)),
        _line(2, 1, 2, same, product=None),
    ]
    got = current_lines(spark.createDataFrame(rows, ORDER_LINES)).collect()
    assert sorted((r.order_number, r.product_key, r.currency_code) for r in got) == [(1, 7, "EUR"), (2, None, "USD")]


def test_split_valid_lines(spark):
    rows = [
        _line(1, 1, 2, T(2020, 1, 1), cur=" eur "),
        _line(None, 1, 2, T(2020, 1, 1)),
        _line(2, 1, 0, T(2020, 1, 1)),
        _line(3, 1, None, T(2020, 1, 1), product=None),
    ]
    valid, bad = split_valid_lines(spark.createDataFrame(rows, ORDER_LINES))
    assert [r.currency_code for r in valid.collect()] == ["EUR"]
    rules = sorted(r.failed_rule for r in bad.collect())
    assert rules == ["nonpositive_quantity", "null_order_number", "null_product,null_quantity"]
    assert valid.count() + bad.count() == len(rows)


@pytest.fixture(scope="module")
def grouped(spark):
    rng = random.Random(5)
    # A hot group holding most rows, a NULL group, ties and repeated values.
    rows = [("hot", rng.choice([0, 0, 0, 1, 2, 5, 7, 7, 9]), i) for i in range(400)]
    rows += [(None, rng.randint(0, 4), 1000 + i) for i in range(30)]
    rows += [("cold", 3, 2000), ("cold", 3, 2001), ("cold", 1, 2002)]
    return rows, spark.createDataFrame(rows, "g string, v long, k long")


def test_white_space_around_prices(spark):
    """Tabs, line ends and no-break spaces count as white space. The texts are made up."""
    df = spark.createDataFrame([("12.50\t",), (" 7\n",), ("\t",), ("1 2",)], "raw string")
    rows = df.select(parsing.parse_price("raw"), parsing.price_status("raw")).collect()
    assert [(None if p is None else float(p), s) for p, s in rows] == [(12.5, "ok"), (7.0, "ok"), (None, "missing"), (None, "invalid")]


def test_gender_without_order_numbers_has_no_orders(spark):
    lines = spark.createDataFrame([(None, 1), (5, 2), (5, 2)], "order_number long, customer_key long")
    customers = spark.createDataFrame([(1, "Male"), (2, "Female")], "customer_key long, gender string")
    assert {tuple(r) for r in orders.distinct_orders_by_gender(lines, customers).collect()} == {("Male", 0), ("Female", 1)}
