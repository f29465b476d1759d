"""Settled revenue, restatements, product periods and outages on lines made up for the tests."""

from datetime import date, datetime

import pytest

from tillroll.functions.names import is_shop_file, parse_shop_file_name
from tillroll.operators import feed, sales, settlement
from tillroll.operators.lines import enrich_lines
from tillroll.sources.lines import RAW_LINE_SCHEMA

from conftest import rows_of

JAN, FEB = "2021010107001000", "2021020107001000"


def raw(spark, rows):
    """Lines given as file name, order id, product id, name, units, price and discount."""
    return spark.createDataFrame([(f"/l/{name}.csv", *cells) for name, *cells in rows], RAW_LINE_SCHEMA).repartition(3)


def arrivals(spark, rows):
    """Deliveries given as file name, arrival time and size."""
    return spark.createDataFrame([(i, f"/l/{name}.csv", size, datetime.fromisoformat(at + "+00:00"))
                                  for i, (name, at, size) in enumerate(rows)],
                                 "delivery_id long, path string, length long, arrived_at timestamp")


def test_retry_copies_never_change_settled_revenue(spark):
    sold = [("Shop-0012-20210101-07", JAN, "101", "Tea", "2", "10", "0"),
            ("Shop-3-20210101-07", JAN, "102", "Cup", "1", "5", "0"),
            ("Shop-3-20210101-07", None, "102", "Cup", "1", "5", "0"),
            ("Shop-3-20210101-07", None, "102", "Cup", "1", "5", "0"),
            ("manual-refunds-1", JAN, "101", "Tea", "-1", "10", "0"),
            ("manual-refunds-1", JAN, "101", "Tea", "-1", "10", "0"),
            ("manual-refunds-1", FEB, "101", "Tea", "-1", "10", None)]
    copies = [("Shop-0012-20210101-07-retry", *sold[0][1:]), ("Shop-20-20210101-07", *sold[0][1:]), sold[1]]
    found = {(r.shop, r.order_ym): tuple(r)[2:]
             for r in settlement.settled_shop_revenue_by_month(raw(spark, sold + copies)).collect()}
    assert found == {(12, "202101"): (20.0, 0.0, 20.0, 40.0, 2), (3, "202101"): (5.0, -20.0, -15.0, 5.0, 1),
                     (3, None): (10.0, 0.0, 10.0, 0.0, 0), (None, "202102"): (0.0, 0.0, 0.0, 0.0, 0)}
    before = settlement.settled_shop_revenue_by_month(raw(spark, sold)).collect()
    assert {(r.shop, r.order_ym): r.net for r in before} == {key: row[2] for key, row in found.items()}


def test_sales_are_dealt_before_copies_are_summed(spark):
    sold = raw(spark, [("Shop-3-20210101-07", JAN, "102", "Cup", "1", "5", "0")] * 2)
    plan = settlement.settled_shop_revenue_by_month(sold)._jdf.queryExecution().executedPlan().toString()
    dealt = next(part for part in plan.split("Exchange") if part.startswith(" hashpartitioning(OrderID")
                 and "ProductName" in part.splitlines()[0])
    assert "Aggregate" not in dealt


def test_reports_are_restated_on_the_days_files_arrive(spark):
    lines = enrich_lines(raw(spark, [
        ("Shop-1-20210101-07", JAN, "101", "Tea", "2", "10", "0"), ("Shop-1-20210101-08", JAN, "101", "Tea", "1", "10", "0"),
        ("Shop-1-20210131-23", JAN, "101", "Tea", "4", "10", "0"), ("Shop-1-20210131-23", FEB, "101", "Tea", "1", "x", "0"),
        ("Shop-1-20210101-09", JAN, "101", "Tea", "9", "10", "0")]))
    log = arrivals(spark, [("Shop-1-20210101-07", "2021-01-01T23:59:59.999999", 60), ("Shop-1-20210101-08", "2021-01-01T09:00", 60),
                           ("Shop-1-20210131-23", "2021-02-01T00:00", 60), ("Shop-1-20210101-07", "2021-03-01T00:00", 60)])
    assert rows_of(settlement.shop_month_restatements(lines, log).collect()) == rows_of([
        ("1", "202101", date(2021, 1, 1), 2, 30.0, 30.0), ("1", "202101", date(2021, 2, 1), 1, 40.0, 70.0),
        ("1", "202102", date(2021, 2, 1), 1, 0.0, 0.0)])


def test_results_are_stale_when_covered_files_come_later(spark):
    lines = enrich_lines(raw(spark, [("Shop-1-20210101-07", JAN, *"1a110"), ("Shop-1-20210201-07", FEB, *"1a110"),
                                     ("Shop-1-20210201-07", JAN, *"1a110"), ("never", JAN, *"1a110")]))
    log = arrivals(spark, [("Shop-1-20210101-07", "2021-01-02T00:00", 60), ("Shop-1-20210201-07", "2021-02-02T00:00", 60),
                           ("Shop-1-20210101-07", "2021-05-01T00:00", 60)])
    asked = [("2021-01-01", ["a", "3"]), ("2021-01-02", ["d", "2021-01"]), ("2021-02-02", ["d", "202102"]),
             ("2021-03-01", ["c", "2021"]), ("2021-01-01", ["c", "2021"]), ("2021-01-01", ["b", "3", "2020-12"]),
             ("2021-01-01", ["a", "x"])]
    requests = spark.createDataFrame([(i, datetime.fromisoformat(at + "T00:00+00:00"), argv)
                                      for i, (at, argv) in enumerate(asked)],
                                     "request_id long, requested_at timestamp, argv array<string>")
    found = {r.output_dir: (r.request_id, r.n_new_files, r.is_stale)
             for r in settlement.stale_report_results(requests, lines, log).collect()}
    assert found == {"top_k_products_3": (0, 2, True), "revenue_per_shop_202101": (1, 1, True),
                     "revenue_per_shop_202102": (2, 0, False), "revenue_per_product_2021": (3, 0, False),
                     "top_k_products_month_202012": (5, 0, False)}


def test_outages_are_whole_runs_with_usual_revenue(spark):
    log = arrivals(spark, [(f"Shop-1-2021010{d}-{h:02}", "2021-01-09T00:00", 60) for d in (1, 2) for h in (22, 23)]
                   + [("Shop-2-20210101-22", "2021-01-09T00:00", 0)])
    shops = spark.createDataFrame([(1, "x"), (2, None)], "shop_id long, pos_system string")
    lines = enrich_lines(raw(spark, [("Shop-1-20210101-22", JAN, "1", "a", "3", "10", "0"),
                                     ("Shop-1-20210102-23", JAN, "1", "a", "5", "10", "0")]))
    first, last = datetime(2021, 1, 1, 22), datetime(2021, 1, 2, 23)
    assert rows_of(feed.shop_outages(log, shops, lines).collect()) == rows_of([
        (1, datetime(2021, 1, 2, 0), datetime(2021, 1, 2, 21), 22, 0.0), (2, first, last, 26, 0.0)])
    plan = feed.shop_outages(log, shops, lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "^Shop-" not in plan   # names are checked once for each file, not on every line
    fewer = log.where("path not like '%Shop-1-20210102-22%'")
    assert {r.expected_revenue for r in feed.shop_outages(fewer, shops, lines).where("shop_id = 1").collect()} == {15.0}


def test_mean_price_keeps_every_price(spark):
    lines = enrich_lines(raw(spark, [("f", JAN, "1", "a", "1", price, "0") for price in ("10", "10000000000", None)]
                             + [("f", JAN, "2", "a", "1", "1.23456", "0")]))
    found = {r.ProductID: (r.avg_price, r.n_lines) for r in sales.unit_price_stats_by_product_month(lines).collect()}
    assert found == {1: (5000000005.0, 2), 2: (1.23456, 1)}


def test_any_white_space_may_surround_a_number_and_small_revenue_stays(spark):
    lines = enrich_lines(raw(spark, [("f", JAN, " 7 ", "a", "\x1f2\n", "\t0.00000000002 ", "\x850　")])).first()
    assert (lines.ProductID, lines.Amount, lines.Revenue) == (7, 2, pytest.approx(4e-11))


def test_names_that_end_in_a_line_break_are_no_shop_files(spark):
    names = spark.createDataFrame([("Shop-1-20210101-07.csv",), ("Shop-1-20210101-07.csv\n",), ("Shop-1-20210101-07\n.csv",)], "name string")
    rows = names.select(is_shop_file(names.name).alias("listed"), parse_shop_file_name(names.name)["is_valid"].alias("ok")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (True, False)]
