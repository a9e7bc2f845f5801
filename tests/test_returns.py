"""Returns against their order lines, and the sales mart, on small made-up rows."""

import datetime as dt
from tillroll.plans.products import category_price_bands, product_net_sales
from tillroll.plans.stores import store_net_sales
from tillroll.sources import schemas as s
from tillroll.sources.tables import Tables

DAY = dt.date(2020, 1, 1)


def _lines(spark):
    rows = [(1, 1, 7, 3), (1, 2, 7, 2), (2, 1, 7, None), (3, 1, None, 4), (4, 1, 8, 5), (None, 1, 7, 6)]
    return spark.createDataFrame([(o, i, DAY, 10, 1, p, q, "USD", dt.datetime(2020, 1, 2)) for o, i, p, q in rows], s.ORDER_LINES)


def _returns(spark):
    rows = [
        (1, 1, 1, 1), (2, 1, 1, 2), (2, 1, 1, 2),  # two parts that make up the line, one sent twice
        (3, 1, 2, 1), (4, 1, 2, 2),  # two parts beyond the line
        (5, 2, 1, 1),  # a line of unknown quantity
        (6, 3, 1, 4), (7, 9, 1, 1), (8, None, 1, 1), (9, 1, None, 1), (10, 1, 1, 0), (11, 1, 1, None), (12, None, None, None),
    ]
    return spark.createDataFrame([(i, o, n, DAY, q) for i, o, n, q in rows], s.RETURNS)


def _tables(spark):
    products = [(7, "Lamp", "b", "c", "s", "Audio", 1.0, "2.50"), (7, "Lamp", "b", "c", "s", "Audio", 1.0, "2.50"), (9, "Radio", "b", "c", "s", None, 1.0, "n/a")]
    stores = [(1, "Canada", None, 5, None), (1, "Canada", None, 6, None)]
    rates = [("USD", DAY, "1.0"), ("USD", DAY, "1.0")]
    return Tables(
        _lines(spark), spark.createDataFrame(products, s.PRODUCTS), spark.createDataFrame([], s.CUSTOMERS),
        spark.createDataFrame(stores, s.STORES), spark.createDataFrame(rates, s.EXCHANGE_RATES), _returns(spark),
    )


def test_net_sales_share_the_valid_returns(spark):
    t = _tables(spark)
    products = t.products.dropDuplicates(["product_key"])
    by_store = store_net_sales(t.order_lines, products, t.returns).collect()
    by_product = product_net_sales(t.order_lines, products, t.returns).collect()
    assert [(r.store_key, r.sold_units, r.returned_units, float(r.gross_revenue), float(r.net_revenue)) for r in by_store] == [(1, 20, 7, 27.5, 20.0)]
    assert [(r.product_key, r.sold_units, r.returned_units, float(r.net_revenue)) for r in by_product] == [(7, 11, 3, 20.0)]


def test_a_price_at_an_edge_belongs_to_the_upper_band(spark):
    prices = ["49.99", "50", "50.00", "100", None]
    products = spark.createDataFrame([(i, "n", "b", "c", "s", "Audio", 1.0, p) for i, p in enumerate(prices, 7)], s.PRODUCTS)
    volume = {}
    for edges in ((50, 100), (), (10.5,)):
        rows = category_price_bands(_lines(spark), products, edges).collect()
        volume[edges] = sum(r.total_volume for r in rows)
        if edges == (50, 100):
            found = {r.price_band: (r.product_count, r.price_from and float(r.price_from), r.price_to and float(r.price_to)) for r in rows}
    assert found == {0: (1, None, 50.0), 1: (2, 50.0, 100.0), 2: (1, 100.0, None), None: (1, None, None)}
    assert set(volume.values()) == {16}
