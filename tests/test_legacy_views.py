"""The legacy views: their names, columns and rows, through statements with known answers."""

import datetime as dt

import pytest

from tillroll.sources.views import register_legacy_views


@pytest.fixture()
def shop(spark, scratch):
    """A made-up shop with two stores, three lines (one sent twice) and two products."""
    day, at = dt.date(2020, 5, 4), dt.datetime(2020, 5, 5, 9)
    tables = {
        "order_lines": (
            [(1, 1, day, 7, 3, 10, 2, "USD", at), (1, 1, day, 7, 3, 10, 5, "USD", at + dt.timedelta(1)), (1, 2, day, 7, 3, 11, 1, "USD", at), (2, 1, day, 8, 4, 10, 4, "EUR", at)],
            "order_number long, line_item int, order_date date, customer_key long, store_key long, product_key long, quantity int, currency_code string, loaded_at timestamp_ntz",
        ),
        "products": ([(10, "Lamp", "B", "red", "s", "Home", 1.0, "3.50"), (11, "Desk", "B", "oak", "s", "Home", 1.0, "n/a")],
                     "product_key long, product_name string, brand string, color string, subcategory string, category string, unit_cost_usd double, unit_price_raw string"),
        "customers": ([(7, "Male", "A", "X", "Ohio", "United States", day), (8, "Female", "B", "Y", "Bern", "Germany", day)],
                      "customer_key long, gender string, name string, city string, state string, country string, birthday date"),
        "stores": ([(3, "Germany", "Hessen", 100, day), (4, "Germany", "Hessen", 200, day)], "store_key long, country string, state string, square_meters int, open_date date"),
        "exchange_rates": ([("EUR", day, "0.9")], "currency string, rate_date date, exchange string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    register_legacy_views(spark, scratch)
    return spark


def test_sales_holds_the_latest_version_of_each_line(shop):
    rows = shop.sql("SELECT StoreKey, sum(Quantity) FROM Sales GROUP BY StoreKey ORDER BY StoreKey").collect()
    assert [tuple(r) for r in rows] == [(3, 6), (4, 4)]


def test_views_join_on_their_legacy_keys(shop):
    rows = shop.sql(
        "SELECT `Product Name`, Gender, Exchange FROM Sales JOIN Products USING (ProductKey) JOIN Customers USING (CustomerKey) "
        "LEFT JOIN Exchange_Rates ON Currency = `Currency Code` WHERE `Order Number` = 2"
    ).collect()
    assert [tuple(r) for r in rows] == [("Lamp", "Female", "0.9")]
