"""Declared schemas of the six retail tables.

Every field is nullable: the export guarantees nothing beyond what a check
verifies. ``loaded_at`` is a wall-clock arrival time without a time zone, so it
is a ``TimestampNTZType`` and no session time zone can shift it.
"""

from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("order_number", T.LongType()),
        T.StructField("line_item", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("store_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_cost_usd", T.DoubleType()),
        T.StructField("unit_price_raw", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("birthday", T.DateType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_key", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("square_meters", T.IntegerType()),
        T.StructField("open_date", T.DateType()),
    ]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("exchange", T.StringType()),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("line_item", T.IntegerType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("returned_quantity", T.IntegerType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "stores": STORES,
    "exchange_rates": EXCHANGE_RATES,
    "returns": RETURNS,
}

TABLE_NAMES = tuple(SCHEMAS)

# Money types. Prices carry cents, rates six decimals; sums are widened to the
# maximum precision so that no total of any size overflows.
PRICE_TYPE = T.DecimalType(10, 2)
RATE_TYPE = T.DecimalType(12, 6)
MONEY_TYPE = T.DecimalType(38, 2)
LINE_AMOUNT_TYPE = T.DecimalType(21, 2)
