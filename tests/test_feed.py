"""Feed monitoring on an arrival log built by the test (made-up paths and times)."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import feed

UTC = dt.timezone.utc
SCHEMA = ("delivery_id long, path string, file_name string, length long, "
          "modified_at timestamp, arrived_at timestamp")


def t(day, hour, minute=0):
    return dt.datetime(2021, 1, day, hour, minute, tzinfo=UTC)


def log(spark, rows):
    full = [(i + 1, p, p.rsplit("/", 1)[-1], n, t(1, 0), a) for i, (p, n, a) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


L = "/feed/landing/"


def test_partial_copies_orphan_short_and_replaced(spark):
    deliveries = log(spark, [
        (L + "Shop-1-20210101-07.csv.tmp", 100, t(1, 8, 1)),
        (L + "Shop-1-20210101-07.csv", 300, t(1, 8, 2)),      # replaced
        (L + "Shop-2-20210101-07.csv.tmp", 500, t(1, 8, 1)),
        (L + "Shop-2-20210101-07.csv", 200, t(1, 8, 3)),      # short
        (L + "Shop-3-20210101-07.csv", 900, t(1, 8, 0)),      # before the partial copy
        (L + "Shop-3-20210101-07.csv.tmp", 100, t(1, 8, 5)),  # orphan
    ])
    got = {r.path.rsplit("/", 1)[-1]: r.status
           for r in feed.orphan_partial_copies(deliveries).collect()}
    assert got == {"Shop-1-20210101-07.csv.tmp": "replaced",
                   "Shop-2-20210101-07.csv.tmp": "short",
                   "Shop-3-20210101-07.csv.tmp": "orphan"}


def test_reconciliation_statuses(spark):
    deliveries = log(spark, [
        (L + "Shop-1-20210101-07.csv", 0, t(1, 8)),
        (L + "Shop-1-20210101-08.csv", 53, t(1, 9)),
        (L + "Shop-1-20210101-09.csv", 120, t(1, 10)),
        (L + "Shop-1-20210101-10.csv", 120, t(1, 11)),
        (L + "notes.txt", 10, t(1, 11)),
    ])
    lines = spark.createDataFrame([(L + "Shop-1-20210101-10.csv",), (L + "Shop-1-20210101-10.csv",),
                                   (L + "manual-refunds-r01-202101.csv",)], "input_file string")
    got = {r.path.rsplit("/", 1)[-1]: (r.length, r.n_lines, r.status)
           for r in feed.file_reconciliation(deliveries, lines).collect()}
    assert got == {"Shop-1-20210101-07.csv": (0, 0, "empty"),
                   "Shop-1-20210101-08.csv": (53, 0, "header_only"),
                   "Shop-1-20210101-09.csv": (120, 0, "no_lines"),
                   "Shop-1-20210101-10.csv": (120, 2, "loaded"),
                   "manual-refunds-r01-202101.csv": (None, 1, "undelivered")}


def test_missing_hours_and_completeness(spark):
    deliveries = log(spark, [
        (L + "Shop-1-20210101-07.csv", 90, t(1, 8)),
        (L + "Shop-1-20210101-09.csv", 90, t(1, 10)),
        (L + "Shop-2-20210101-07.csv", 53, t(1, 8)),       # header-only still delivered
        (L + "Shop-2-20210101-08.csv", 90, t(1, 9)),
        (L + "Shop-2-20210101-08.csv", 0, t(3, 9)),        # latest copy is empty
        (L + "Shop-0002-20210101-09.csv", 90, t(1, 10)),   # padded name, shop 2
        (L + "Shop-7-20210101-09.csv", 90, t(1, 10)),      # not on the roster
    ])
    roster = spark.createDataFrame([(1,), (2,), (3,)], "shop_id long")
    missing = sorted((r.shop_id, r.hour_ts.hour)
                     for r in feed.missing_shop_hours(deliveries, roster).collect())
    assert missing == [(1, 8), (2, 8), (3, 7), (3, 8), (3, 9)]
    hours = {r.hour_ts.hour: (r.n_files, r.n_shops_seen, r.expected, r.is_complete)
             for r in feed.feed_hourly_batches(deliveries, roster).collect()}
    assert hours == {7: (2, 2, 3, False), 9: (3, 3, 3, False)}


def test_late_deliveries_count_every_arrival(spark):
    deliveries = log(spark, [
        (L + "Shop-1-20210101-07.csv", 90, t(1, 8, 5)),
        (L + "Shop-1-20210101-07.csv", 90, t(3, 8, 30)),    # same path, days later
        (L + "Shop-x-20210101-07.csv", 90, t(5, 8)),
    ])
    late = feed.late_deliveries(deliveries).collect()
    assert [(r.delivery_id, round(r.lag_hours, 3)) for r in late] == [(2, 48.5)]
