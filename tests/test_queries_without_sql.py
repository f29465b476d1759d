"""Queries whose result SQL cannot state exactly: approximations, JSON records, models.

They are checked against exact brute-force results within their stated error,
by a round trip, or on rows built by the test (made up for the test).
"""

from __future__ import annotations

import json
import math

import pytest

from tillroll.operators import orders
from tillroll.operators.lines import enrich_lines
from tillroll.plans import common, sales, stores
from tillroll.sources.lines import RAW_LINE_SCHEMA


def test_approx_distinct_orders_within_error(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    approx = {(r.ShopID, r.order_ym): r.n_orders_approx
              for r in sales.approx_distinct_orders_by_shop_month(spark, tables).collect()}
    exact = {(r.ShopID, r.order_ym): r.n_orders
             for r in sales.order_value_by_shop_month(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] if exact[k] else float(approx[k] != 0)
              for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.06 for e in errors) >= 0.99 * len(errors)


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    values = {}
    for r in orders.order_values(common.lines(spark, tables)).collect():
        values.setdefault(r.ShopID, []).append(float(r.value))
    got = sales.approx_order_value_quantiles_by_shop(spark, tables).collect()
    assert {r.ShopID for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.ShopID])
        assert r.n_orders == len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert abs(at_or_below - p) <= 0.01 + 1 / len(vals), (r.ShopID, p)


def test_json_records_round_trip_to_the_report(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    records = stores.result_records_json(spark, tables).orderBy("position").collect()
    report = stores.publish_result_tables(spark, tables).where(
        "table_name = 'top_k_products'").orderBy("position").collect()
    assert [r.position for r in records] == list(range(1, len(report) + 1))
    for rec, row in zip(records, report):
        parsed = json.loads(rec.record)
        assert list(parsed) == ["ProductID", "ProductName", "TotalAmount"]
        assert (parsed["ProductID"], parsed["ProductName"], parsed["TotalAmount"]) == (
            row.ProductID, row.ProductName, row.TotalAmount)


def _lines(spark, rows):
    return enrich_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))


def _shop_day(shop, day, hour, seq, amount="1", price="100", product="101"):
    return (f"/l/Shop-{shop}-202103{day:02d}-{hour:02d}.csv",
            f"202103{day:02d}{hour:02d}{shop:03d}{seq:03d}", product, "n", amount, price, "0")
