"""tillroll: retail sales analytics on Spark DataFrames.

The library answers questions about a retail star schema (order lines, products,
customers, stores and daily exchange rates): order counts, product and price
reports, currency conversion, store rankings, running totals, year-over-year
growth, customer segmentation, lifetime value, retention and per-store product
assortment. Every analysis is a plain function from DataFrames to one lazy
DataFrame, built from Spark's own relational operators so that Catalyst and
adaptive execution plan the work.

Subpackages:

* ``sources``   -- declared schemas, table loading and the ingest jobs.
* ``functions`` -- column expressions (price and rate parsing, age groups, ratios).
* ``operators`` -- reusable table operators (current lines, checked broadcast,
  rate-in-force lookup, skew-safe ranking and positions, top-k per group).
* ``plans``     -- the analyses and reports, one module per subject.
* ``streaming`` -- Structured Streaming jobs over the order line feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
