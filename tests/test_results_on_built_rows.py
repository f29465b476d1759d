"""Written results and file copies, on a few lines made up for the test."""

from __future__ import annotations

import csv

from tillroll.operators import requests
from tillroll.operators.lines import enrich_lines
from tillroll.sources.lines import RAW_LINE_SCHEMA
from tillroll.sources.store import read_catalog_table, write_catalog_table

from conftest import rows_of

TEA = ("2021010107001000", "101", "Tea", "2", "30000", "0")
COFFEE = ("2021010107001001", "102", "Coffee", "5", "40000", "50")
NO_PRICE = ("2021010107001002", "102", "Coffee", "1", None, "0")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


def test_each_request_has_its_folder_with_its_own_columns(spark, tmp_path):
    lines = enrich_lines(raw(spark, [("/l/Shop-1-20210101-07.csv", *x) for x in (TEA, COFFEE)]))
    asked = spark.createDataFrame(
        [(1, ["a", "1"]), (2, ["a", "0"]), (3, ["b", "1", "2021-01"]), (4, ["b", "2", "202101"]),
         (5, ["c", "2021"]), (6, ["d", "2021-01"]), (7, ["d", "2021-02"]), (8, ["a", "ten"])],
        "request_id long, argv array<string>")
    root = tmp_path / "results"
    requests.write_request_results(requests.run_requests(asked, lines), asked, str(root))
    found = {}
    for folder in root.iterdir():
        if folder.is_dir():
            (file,) = folder.glob("*.csv")
            found[folder.name] = list(csv.reader(file.open(encoding="utf-8")))
    units, revenue = ["ProductID", "ProductName", "TotalAmount"], ["ProductID", "ProductName", "TotalRevenue"]
    assert found == {
        "top_k_products_1": [units, ["102", "Coffee", "5"]],
        "top_k_products_0": [units],
        "top_k_products_month_202101": [units, ["102", "Coffee", "5"], ["101", "Tea", "2"]],
        "revenue_per_product_2021": [revenue, ["102", "Coffee", "100000.0"], ["101", "Tea", "60000.0"]],
        "revenue_per_shop_202101": [["ShopID", "TotalRevenue"], ["1", "160000.0"]],
        "revenue_per_shop_202102": [["ShopID", "TotalRevenue"]],
    }


def test_catalog_table_keeps_empty_order_ids(spark, tmp_path):
    lines = enrich_lines(raw(spark, [("f", x, *TEA[1:]) for x in ("", None, TEA[0])]))
    write_catalog_table(lines, "t_empty_ids", str(tmp_path / "table"))
    back = read_catalog_table(spark, "t_empty_ids")
    assert rows_of(back.collect()) == rows_of(lines.collect())
    assert back.where("order_ym = '202101'").count() == back.where("order_ym = ''").count() == 1


def test_order_totals_hold_no_sums_where_lines_are_read(spark):
    """Lines are dealt by order before anything is summed, and only once."""
    from tillroll.operators.orders import order_totals

    lines = spark.createDataFrame([("1", "2", 1, 5.0, 0.0, "a"), ("1", "", 2, 5.0, 0.0, "b"), (None, "2", 1, 5.0, 0.0, "a")],
                                  "OrderID string, ShopID string, Amount int, Price double, Discount double, input_file string")
    totals = order_totals(lines)
    assert [tuple(r) for r in totals.collect()] == [("1", "2", 2, 3, 15.0, 2)]
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    below = order_totals(lines)._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(below) == 2 and "Aggregate" not in below[1] and "Aggregate" in plan
