"""DuckDB reference SQL for the analyses.

Each ``sql/<name>.sql`` (in the package of the analysis) states, independently of the Spark code, what the
analysis of that name returns, over views named after the six raw tables.
The statements may use shared relations, defined here once:

* ``current_lines``: the current order lines (latest version per key,
  distinct rows without an order number);
* ``priced_products``: products with ``unit_price_usd``, the parsed price;
* ``daily_rates``: one parsed rate per currency and day, the largest;
* ``valid_returns``: the returns that pass every check against their line.

Tests run the statements with DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_PLAIN_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"

SHARED_RELATIONS = f"""
current_lines AS (
    SELECT order_number, line_item, order_date, customer_key, store_key, product_key,
           quantity, currency_code, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_number, line_item
            ORDER BY loaded_at DESC, quantity DESC NULLS LAST, order_date DESC NULLS LAST,
                     customer_key DESC NULLS LAST, store_key DESC NULLS LAST, product_key DESC NULLS LAST,
                     currency_code DESC NULLS LAST) AS version
        FROM (SELECT DISTINCT * FROM order_lines WHERE order_number IS NOT NULL)
    )
    WHERE version = 1
    UNION ALL
    SELECT DISTINCT * FROM order_lines WHERE order_number IS NULL
),
priced_products AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(unit_price_raw), {_PLAIN_NUMBER})
                THEN TRY_CAST(trim(unit_price_raw) AS DECIMAL(10, 2)) END AS unit_price_usd
    FROM products
),
parsed_rates AS (
    SELECT currency, rate_date,
           CASE WHEN regexp_matches(trim(exchange), {_PLAIN_NUMBER})
                THEN TRY_CAST(trim(exchange) AS DECIMAL(12, 6)) END AS rate
    FROM exchange_rates
),
daily_rates AS (
    SELECT currency, rate_date, max(rate) AS exchange
    FROM parsed_rates WHERE rate IS NOT NULL
    GROUP BY currency, rate_date
),
valid_returns AS (
    SELECT return_id, order_number, line_item, return_date, returned_quantity
    FROM (
        SELECT r.*, l.quantity, sum(r.returned_quantity) OVER (PARTITION BY r.order_number, r.line_item) AS claimed
        FROM (SELECT DISTINCT * FROM returns WHERE returned_quantity >= 1) r
        JOIN current_lines l ON r.order_number = l.order_number AND r.line_item = l.line_item
    )
    WHERE claimed <= COALESCE(quantity, 0)
)
"""


# Packages whose ``sql`` folder holds reference statements, beside their code.
SQL_PACKAGES = ("tillroll.plans", "tillroll.sources", "tillroll.streaming")


@lru_cache(maxsize=None)
def reference_sql_for(name: str) -> str | None:
    """The complete DuckDB statement for analysis ``name``, or None."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            break
    else:
        return None
    body = path.read_text(encoding="utf-8").strip().rstrip(";")
    return f"WITH {SHARED_RELATIONS.strip()}\nSELECT * FROM (\n{body}\n)"
