"""Stores, served tables, baskets, percentiles and models on rows built by the test.

All rows are made up for the test.
"""

from __future__ import annotations

import itertools
import json
import math
import random

import pytest

from tillroll.operators import baskets, orders, requests
from tillroll.operators.lines import enrich_lines
from tillroll.plans.report_job import check_request
from tillroll.plans.stores import publish_reports
from tillroll.sources.lines import RAW_LINE_SCHEMA, read_table
from tillroll.sources.results import ResultStore, records_json
from tillroll.sources.store import FileKeyedStore, read_catalog_table, write_catalog_table

from conftest import rows_of


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE_SCHEMA)


LINES = [
    ("/l/Shop-1-20210101-07.csv", "2021010107001000", "101", "Trà gừng", "2", "30000", "0"),
    ("/l/Shop-1-20210101-07.csv", "2021010107001000", "105", "Flat white", "1", "50000", "10"),
    ("/l/Shop-2-20210201-08.csv", "2021020108002000", "103", "Cold brew", "3", "45000.0", "15"),
    ("/l/Shop-2-20210201-08.csv", None, "103", "Cold brew", "1", "45000", "0"),
    ("/l/manual-refunds-r01-202101.csv", "2021010107001000", "101", "Trà gừng", "-1", "30000", "0"),
    ("/l/Shop-3-20201231-23.csv", "TEST-01234567", "140", "Bánh flan", "2", "20000", None),
]


def test_catalog_table_round_trip_and_month_pruning(spark, tmp_path):
    lines = enrich_lines(raw(spark, LINES))
    write_catalog_table(lines, "t_sales", str(tmp_path / "t_sales"))
    write_catalog_table(lines, "t_sales", str(tmp_path / "t_sales"))   # replaces, not appends
    back = read_catalog_table(spark, "t_sales")
    assert dict(back.dtypes)["order_ym"] == "string"
    assert rows_of(back.collect()) == rows_of(lines.collect())
    month = spark.sql("SELECT * FROM t_sales WHERE order_ym = '202101'")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202101" in plan
    assert month.count() == lines.where("order_ym = '202101'").count() == 3


def test_file_keyed_store_replaces_files_idempotently(spark, tmp_path):
    store = FileKeyedStore(spark, str(tmp_path / "store"), buckets=4)
    store.load(raw(spark, LINES))
    corrected = raw(spark, [LINES[0]])   # the file now holds only its first line
    paths = spark.createDataFrame([("/l/Shop-1-20210101-07.csv",)], "input_file string")
    store.replace_files(corrected, paths)
    store.replace_files(corrected, paths)
    expected = enrich_lines(raw(spark, [LINES[0]] + LINES[2:]))
    assert rows_of(store.read().collect()) == rows_of(expected.collect())


def test_replacing_a_file_by_nothing_writes_only_its_own_partition(spark, tmp_path):
    store = FileKeyedStore(spark, str(tmp_path / "store"), buckets=4)
    store.load(raw(spark, LINES))
    before = set(tmp_path.rglob("*.parquet"))
    paths = spark.createDataFrame([("/l/Shop-3-20201231-23.csv",)], "input_file string")
    store.replace_files(raw(spark, []), paths)
    assert rows_of(store.read().collect()) == rows_of(enrich_lines(raw(spark, LINES[:5])).collect())
    assert before <= set(tmp_path.rglob("*.parquet"))   # lines of other files were left alone


def test_catalog_table_deals_one_month_over_tasks(spark, tmp_path):
    lines = [(f"/l/Shop-1-202101{d:02}-07.csv", f"202101{d:02}07001000", "101", "Trà gừng", "2", "30000", "0")
             for d in range(1, 29)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")   # small tasks would be merged
    try:
        write_catalog_table(enrich_lines(raw(spark, lines).coalesce(1)), "t_dealt", str(tmp_path / "dealt"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(list((tmp_path / "dealt").rglob("*.parquet"))) > 1
    assert read_catalog_table(spark, "t_dealt").count() == 28


def test_jdbc_result_store_round_trip(spark, tmp_path):
    store = ResultStore.jdbc(f"jdbc:derby:memory:served{random.randint(0, 10**9)};create=true",
                             {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    lines = enrich_lines(raw(spark, LINES))
    publish_reports(lines, store)
    publish_reports(lines, store)   # publishing twice leaves one copy
    top = [{k.lower(): v for k, v in r.asDict().items()}
           for r in store.read(spark, "top_k_products").collect()]
    assert [r["position"] for r in top] == [1, 2, 3, 4]
    assert top[0]["productid"] == 103
    assert "Trà gừng" in {r["productname"] for r in top}


def test_unknown_table_is_rejected_before_any_read(spark):
    store = ResultStore.jdbc("jdbc:nowhere://unreachable/db")
    for name in ("Top_K_Products", "top_k_products ", "users"):
        with pytest.raises(ValueError):
            store.read(spark, name)


def test_records_json_decode_to_the_rows(spark):
    df = spark.createDataFrame([(1, 101, "Trà gừng", 5), (2, None, None, None)],
                               "position int, ProductID int, ProductName string, TotalAmount long")
    recs = records_json(df, ["ProductID", "ProductName", "TotalAmount"]).collect()
    assert json.loads(recs[0].record) == {"ProductID": 101, "ProductName": "Trà gừng",
                                          "TotalAmount": 5}
    assert all(v is None for v in json.loads(recs[1].record).values())


def _random_baskets(seed=3, n_orders=400):
    rng = random.Random(seed)
    rows = []
    for o in range(n_orders):
        k = rng.choice([0, 1, 1, 2, 3, 4])
        items = rng.sample(range(101, 109), k) if k else []
        oid = f"O{o:05d}"
        if not items:
            rows.append(("/l/Shop-1-20210101-07.csv", oid, None, "n", "1", "1", "0"))
        for it in items:
            rows.append(("/l/Shop-1-20210101-07.csv", oid, str(it), "n", "1", "1", "0"))
            if rng.random() < 0.1:   # repeated line
                rows.append(("/l/Shop-1-20210101-07-retry.csv", oid, str(it), "n", "1", "1", "0"))
    return rows


def test_itemsets_and_pairs_match_brute_force(spark):
    rows = _random_baskets()
    lines = enrich_lines(raw(spark, rows))
    by_order = {}
    for r in rows:
        by_order.setdefault(r[1], set())
        if r[2] is not None:
            by_order[r[1]].add(int(r[2]))
    n = len(by_order)
    universe = sorted(set().union(*by_order.values()))
    expected = {}
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            c = sum(1 for b in by_order.values() if set(combo) <= b)
            if c >= 0.02 * n:
                expected[combo] = c
    got = {tuple(r["items"]): r["n_orders"] for r in baskets.frequent_itemsets(lines, 0.02).collect()}
    assert got == expected
    pairs = {(r.product_a, r.product_b): r.n_orders
             for r in baskets.frequent_product_pairs(lines, 0.01).collect()}
    want = {}
    for (a, b) in itertools.combinations(universe, 2):
        c = sum(1 for s in by_order.values() if a in s and b in s)
        if c >= 0.01 * n:
            want[(a, b)] = c
    assert pairs == want


def test_exact_ranks_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 50)) for _ in range(3000)]
    rows += [(f"s{i % 7}", rng.randint(0, 1000)) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = orders.ranked_within_group(df, "g", "v", num_partitions=16).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.rank_in_group, r.v, r.group_size))
    for g, items in by_group.items():
        items.sort()
        assert [i[0] for i in items] == list(range(1, len(items) + 1))
        assert [i[1] for i in items] == sorted(v for gg, v in rows if gg == g)
        assert {i[2] for i in items} == {len(items)}


def test_request_checks_agree_between_spark_and_python(spark, data_dir):
    reqs = read_table(spark, str(data_dir / "sf0.001"), "report_requests")
    rows = (reqs.join(requests.request_outcomes(reqs), "request_id")
            .select("argv", "status", "output_dir").collect())
    assert rows
    for r in rows:
        py = check_request(list(r.argv))
        assert (py.status, py.output_dir) == (r.status, r.output_dir), r.argv


def test_order_value_percentiles_nearest_rank(spark):
    rows = [(f"/l/Shop-1-20210101-07.csv", f"20210101070010{i:02d}", "101", "n", "1",
             str(10 * (i + 1)), "0") for i in range(10)]
    got = orders.order_value_percentiles_by_shop(enrich_lines(raw(spark, rows))).first()
    assert (got.n_orders, got.p50, got.p90, got.max_value) == (10, 50.0, 90.0, 100.0)


def test_daily_upsert_adds_batches_and_ignores_replays(spark, tmp_path):
    from tillroll.streaming.upsert import DailyShopRevenueTable

    table = DailyShopRevenueTable(spark, str(tmp_path / "daily"))
    first = enrich_lines(raw(spark, LINES[:3]))
    second = enrich_lines(raw(spark, LINES[3:] + [LINES[0]]))
    table.merge(first, 0)
    table.merge(second, 1)
    table.merge(first, 0)     # a replayed batch changes nothing
    table.merge(second, 1)
    got = {(r.ShopID, r.order_day): (r.TotalRevenue, r.n_lines) for r in table.read().collect()}
    assert got == {("1", "20210101"): (60000.0 + 45000.0 + 60000.0, 3),
                   ("2", "20210201"): (114750.0, 1),
                   ("2", None): (45000.0, 1),
                   ("", "20210101"): (-30000.0, 1),
                   ("3", "TEST-012"): (None, 1)}
