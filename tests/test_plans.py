"""Physical plans: filters reach the scan, columns are pruned, no Python in reports."""

from __future__ import annotations

import pytest

from tillroll.operators import reports, sales
from tillroll.plans import common


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return common.lines(spark, str(data_dir / "sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_parquet_scan(lines):
    plan = plan_of(reports.top_products_in_month(lines, 5, "2021-01"))
    assert "StringStartsWith(OrderID,202101)" in plan.replace(" ", "")
    assert "TakeOrderedAndProject" in plan


def test_year_filter_reaches_the_parquet_scan(lines):
    plan = plan_of(reports.product_revenue_in_year(lines, 2021))
    assert "StringStartsWith(OrderID,2021)" in plan.replace(" ", "")


def test_scan_reads_only_needed_columns(lines):
    plan = plan_of(reports.shop_revenue_in_month(lines, "2021-01"))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ProductName" not in schema and "ProductID" not in schema
    assert "OrderID" in schema and "Price" in schema


@pytest.mark.parametrize("build", [
    lambda ln: reports.top_products(ln, 10),
    lambda ln: reports.shop_revenue_in_month(ln, "2021-01"),
    lambda ln: sales.shop_revenue_by_month(ln),
    lambda ln: sales.top_shops_per_month(ln),
])
def test_reports_run_without_python(lines, build):
    plan = plan_of(build(lines))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregates_combine_map_side(lines):
    plan = plan_of(sales.shop_revenue_by_month(lines))
    assert plan.count("HashAggregate") >= 2   # partial, then final after the shuffle


def test_lines_are_scanned_without_a_shuffle(spark, data_dir):
    from tillroll.sources.lines import read_raw_lines

    assert "Exchange" not in plan_of(read_raw_lines(spark, str(data_dir / "sf0.001")))
