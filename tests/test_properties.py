"""Properties of the reports over the sf0.001 tables."""

from __future__ import annotations

import pytest

from tillroll.operators import reports, sales
from tillroll.plans import common

from conftest import rows_of


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return common.lines(spark, str(data_dir / "sf0.001")).cache()


def test_top_k_is_a_prefix_of_top_k_plus_one(lines):
    for k in (1, 3, 5):
        small = [tuple(r) for r in reports.top_products(lines, k).collect()]
        large = [tuple(r) for r in reports.top_products(lines, k + 1).collect()]
        assert small == large[:k]


def test_months_of_a_year_total_the_year(lines):
    year = {r.ShopID: r.TotalRevenue for r in sales.shop_revenue_in_year(lines, 2021).collect()}
    months = {}
    for m in range(1, 13):
        for r in reports.shop_revenue_in_month(lines, f"2021-{m:02d}").collect():
            if r.TotalRevenue is not None:
                months[r.ShopID] = months.get(r.ShopID, 0.0) + r.TotalRevenue
    assert set(months) <= set(year)
    for shop, total in months.items():
        assert total == pytest.approx(year[shop], rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, lines):
    before = rows_of(sales.shop_revenue_by_month(lines).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = rows_of(sales.shop_revenue_by_month(lines.repartition(13)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_report_order_is_the_ranking(lines):
    rows = reports.shop_revenue_in_month(lines, "2021-01").collect()
    keys = [(-(r.TotalRevenue if r.TotalRevenue is not None else float("-inf")), r.ShopID)
            for r in rows]
    assert keys == sorted(keys)
