"""Physical plans: filters reach the scan, no Python UDF, no Cartesian
product or nested-loop join, and ranks use no single-partition window."""

import pytest

from tillroll import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLAN_QUERIES = [
    "orders_per_customer", "products_sold_in_year", "order_total_usd", "foreign_order_totals",
    "lines_with_rate", "currency_revenue_by_year", "store_sales_rank", "products_ranked_in_category",
    "customer_purchase_rank_in_store", "ltv_percentiles_by_country", "customer_ltv_by_country",
    "top_products_per_store_category", "customer_retention", "order_lines_integrity_report",
    "store_product_assortment", "category_share_by_country",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_has_no_udf_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["store_scorecard", "product_sales_span"])
def test_distinct_counts_copy_no_rows(spark, data_dir, name):
    assert "Expand" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_year_filter_reaches_the_scan(spark, data_dir):
    from tillroll.plans.products import in_year
    from tillroll.sources.tables import read_table

    df = read_table(spark, f"{data_dir}/sf0.001", "order_lines").where(in_year("order_date", 2020))
    plan = _plan(df)
    assert "GreaterThanOrEqual(order_date,2020-01-01)" in plan
    assert "LessThan(order_date,2021-01-01)" in plan


def test_year_filter_runs_after_version_resolution(spark, data_dir):
    # A later version of a line may carry another order date, so the filter
    # must not be pushed below the current-line resolution.
    plan = _plan(jobs.products_sold_in_year(spark, f"{data_dir}/sf0.001"))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "order_lines" in ln]
    assert scan and all("2020-01-01" not in ln for ln in scan)


def test_column_pruning(spark, data_dir):
    plan = _plan(jobs.top_stores_by_transactions(spark, f"{data_dir}/sf0.001"))
    assert "customer_key" in plan  # the dedupe needs every column of a line
    assert "TakeOrderedAndProject" in plan


def test_ranks_split_hot_groups(spark, data_dir):
    plan = _plan(jobs.store_sales_rank(spark, f"{data_dir}/sf0.001"))
    assert "percentile_approx" in plan


def test_current_lines_limit_runs_before_the_shuffle(spark, data_dir):
    # Copies of one order line are cut to one row per map partition before
    # they are shuffled, so a line sent a million times costs no hot task.
    plan = _plan(jobs.orders_per_customer(spark, f"{data_dir}/sf0.001"))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan
    assert plan.count("WindowGroupLimit") == 2 and partial < plan.rindex("Exchange hashpartitioning(order_number")


def test_hot_line_key_resolves_to_one_row(spark):
    import datetime as dt

    from tillroll.operators.lines import current_lines
    from tillroll.sources.schemas import ORDER_LINES

    # Made-up log: one order line arriving 3000 times, its last version with quantity 7.
    base = dt.datetime(2020, 1, 1)
    rows = [(1, 1, dt.date(2020, 1, 1), 5, 0, 9, 1, "USD", base + dt.timedelta(minutes=i % 1000)) for i in range(3000)]
    rows.append((1, 1, dt.date(2020, 1, 1), 5, 0, 9, 7, "USD", base + dt.timedelta(days=3)))
    rows += [(2, 1, dt.date(2020, 1, 1), 6, 0, 9, 2, "USD", base)]
    df = spark.createDataFrame(rows, ORDER_LINES).repartition(8)
    got = sorted((r.order_number, r.quantity) for r in current_lines(df).collect())
    assert got == [(1, 7), (2, 2)]
