"""Column expressions on small rows built by the test, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.cells import exact_revenue, integer_cell, number_cell
from tillroll.functions.names import parse_shop_file_name
from tillroll.functions.order_id import decode_columns


@pytest.mark.parametrize("text,as_int,as_double", [
    ("2", 2, 2.0), ("2.0", 2, 2.0), (" 5 ", 5, 5.0), ("-1", -1, -1.0), ("2.5", 2, 2.5),
    ("-2.5", -2, -2.5), ("1e3", 1000, 1000.0), (".5", 0, 0.5), ("+7", 7, 7.0),
    ("x", None, None), ("", None, None), (None, None, None), ("1,5", None, None),
    ("NaN", None, None), ("3000000000", None, 3e9),
])
def test_number_cells(spark, text, as_int, as_double):
    row = spark.createDataFrame([(text,)], "c string").select(
        integer_cell("c").alias("i"), number_cell("c").alias("d")).first()
    assert row.i == as_int and row.d == as_double


def test_revenue_is_exact_and_null_when_a_factor_is_null(spark):
    df = spark.createDataFrame(
        [(3, 0.1, 10.0), (1, 33333.33, 15.0), (2, 35000.0, None), (None, 1.0, 0.0)],
        "Amount int, Price double, Discount double")
    got = [r.r for r in df.select(exact_revenue().cast("string").alias("r")).collect()]
    assert got[0].startswith("0.27") and got[0].rstrip("0") == "0.27"
    assert got[1].rstrip("0") == "28333.3305"
    assert got[2] is None and got[3] is None


@pytest.mark.parametrize("oid,ts,shop,seq", [
    ("2021010107002013", dt.datetime(2021, 1, 1, 7), 2, 13),
    ("20210301081000007", dt.datetime(2021, 3, 1, 8), 1000, 7),
    ("2021022910003001", None, 3, 1),        # no such date: shop and sequence still decode
    ("2021010124003001", None, 3, 1),        # hour 24
    ("TEST-01234567", None, None, None),
    ("202101010700201", None, None, None),   # too short
    (None, None, None, None),
])
def test_decode_order_id(spark, oid, ts, shop, seq):
    row = spark.createDataFrame([(oid,)], "OrderID string").select(
        *[c.alias(n) for n, c in decode_columns("OrderID").items()]).first()
    assert (row.order_ts, row.order_shop, row.order_seq) == (ts, shop, seq)


@pytest.mark.parametrize("name,valid,shop,hour", [
    ("Shop-1-20210101-07.csv", True, 1, dt.datetime(2021, 1, 1, 7)),
    ("Shop-2-20210101-7.csv", True, 2, dt.datetime(2021, 1, 1, 7)),
    ("Shop-3-20210101-07-retry.csv", True, 3, dt.datetime(2021, 1, 1, 7)),
    ("Shop-0012-20210301-08.csv", True, 12, dt.datetime(2021, 3, 1, 8)),
    ("Shop-x-20210101-07.csv", False, None, None),
    ("Shop-1-20210230-07.csv", False, None, None),
    ("Shop-3-20210229-10.csv", False, None, None),
    ("Shop-1-20210101.csv", False, None, None),
    ("Shop-1-20210101-24.csv", False, None, None),
    ("Shop-1-20210101-07.csv.tmp", False, None, None),
    ("notes.csv", False, None, None),
])
def test_shop_file_names(spark, name, valid, shop, hour):
    cols = parse_shop_file_name(F.col("n"))
    row = spark.createDataFrame([(name,)], "n string").select(
        *[c.alias(k) for k, c in cols.items()]).first()
    assert (row.is_valid, row.shop, row.hour_ts) == (valid, shop, hour)


@pytest.mark.parametrize("text,value", [("\t5", 5.0), ("5\r", 5.0), (" -2.5e1 ", -25.0),
                                        ("1d", None), ("0x10", None), ("Infinity", None)])
def test_number_cells_white_space_and_odd_forms(spark, text, value):
    assert spark.createDataFrame([(text,)], "c string").select(
        number_cell("c").alias("d")).first().d == value


def test_revenue_outside_the_exact_types_is_not_lost(spark):
    from tillroll.functions.cells import exact_gross, exact_revenue, sum_exact

    rows = [(2, 1e10, 10.0), (1, 50.0, 1000.0), (3, 1.23456, 0.0), (4, 2.5, 5.0), (1, None, 0.0)]
    lines = spark.createDataFrame(rows, "Amount int, Price double, Discount double")
    found = [r[0] for r in lines.select(exact_revenue().cast("double")).collect()]
    assert found == [1.8e10, -450.0, 3.70368, 9.5, None]
    assert lines.select(sum_exact(exact_revenue())).first()[0] == 18000000000 - 450 + 3.70368 + 9.5
    assert lines.select(exact_gross().cast("double")).collect()[2][0] == 3.70368


def test_ids_and_periods_ending_in_a_line_break_are_refused(spark):
    from tillroll.functions.order_id import order_ts
    from tillroll.operators.requests import request_outcomes

    ids = spark.createDataFrame([("2021010107002013",), ("2021010107002013\n",)], "OrderID string")
    assert [r[0] is None for r in ids.select(order_ts()).collect()] == [False, True]
    asked = spark.createDataFrame([(1, ["d", "202101\n"]), (2, ["c", "2021\n"]), (3, ["d", "202101"])],
                                  "request_id long, argv array<string>")
    status = {r.request_id: r.status for r in request_outcomes(asked).collect()}
    assert status == {1: "invalid", 2: "invalid", 3: "ok"}


def test_revenue_is_exact_for_whole_and_for_finer_prices(spark):
    """Products that a double holds, and those it does not, give the same revenue as exact arithmetic."""
    from decimal import Decimal

    from tillroll.functions.cells import exact_revenue, line_revenue, number_cell

    cells = [("2", "43000", "15"), ("-3", "19.99", "12.5"), ("7", "0.07", "100"), ("-1", "43000", "100"),
             ("3", "1.0005", "0.25"), ("2147483647", "99999999.99", "33.33"), ("1", "4.35", "-7")]
    rows = spark.createDataFrame(cells, "a string, p string, d string").select(
        "a", "p", "d", number_cell("a").cast("int").alias("Amount"), number_cell("p").alias("Price"),
        number_cell("d").alias("Discount"))
    for r in rows.select("a", "p", "d", line_revenue().alias("line"), exact_revenue().alias("exact")).collect():
        want = Decimal(r.a) * Decimal(r.p) * (100 - Decimal(r.d)) / 100
        assert r.exact == want and str(r.line) == str(float(want) + 0.0), r
