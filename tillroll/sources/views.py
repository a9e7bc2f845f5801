"""SQL views under the legacy table and column names.

Reports written against the chain's original database name the tables
``Sales``, ``Products``, ``Customers``, ``Stores`` and ``Exchange_Rates`` and
use column names with spaces (``[Order Number]``). ``register_legacy_views``
exposes the current data under those names as temporary views, so such
statements run on Spark SQL with only dialect changes (backticks for
brackets, ``LIMIT`` for ``TOP``); ``Sales`` holds the current order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lines import current_lines
from tillroll.sources.tables import read_table

# Legacy view name -> (our column -> legacy column name).
LEGACY_COLUMNS = {
    "Sales": {
        "order_number": "Order Number",
        "line_item": "Line Item",
        "order_date": "Order Date",
        "customer_key": "CustomerKey",
        "store_key": "StoreKey",
        "product_key": "ProductKey",
        "quantity": "Quantity",
        "currency_code": "Currency Code",
        "loaded_at": "Loaded At",
    },
    "Products": {
        "product_key": "ProductKey",
        "product_name": "Product Name",
        "brand": "Brand",
        "color": "Color",
        "subcategory": "Subcategory",
        "category": "Category",
        "unit_cost_usd": "Unit Cost USD",
        "unit_price_raw": "Unit Price USD",
    },
    "Customers": {
        "customer_key": "CustomerKey",
        "gender": "Gender",
        "name": "Name",
        "city": "City",
        "state": "State",
        "country": "Country",
        "birthday": "Birthday",
    },
    "Stores": {
        "store_key": "StoreKey",
        "country": "Country",
        "state": "State",
        "square_meters": "Square Meters",
        "open_date": "Open Date",
    },
    "Exchange_Rates": {"currency": "Currency", "rate_date": "Date", "exchange": "Exchange"},
}


def _legacy(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(ours).alias(theirs) for ours, theirs in names.items()])


def register_legacy_views(spark: SparkSession, root: str) -> list[str]:
    """Register the five legacy views over the tables under ``root``; return
    their names. The views are lazy: each query plans from the Parquet files."""
    frames = {
        "Sales": current_lines(read_table(spark, root, "order_lines")),
        "Products": read_table(spark, root, "products"),
        "Customers": read_table(spark, root, "customers"),
        "Stores": read_table(spark, root, "stores"),
        "Exchange_Rates": read_table(spark, root, "exchange_rates"),
    }
    for name, df in frames.items():
        _legacy(df, LEGACY_COLUMNS[name]).createOrReplaceTempView(name)
    return list(frames)
