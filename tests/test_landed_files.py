"""Landed CSV files end to end: scan, enrichment, reports, the report job.

The shop files here are small hand-checkable examples written by the test
(made up for the test, not real sales).
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.operators.lines import enrich_lines
from tillroll.plans.report_job import check_request, run_report
from tillroll.sources.lines import read_landed_csv

HEADER = "OrderID,ProductID,ProductName,Amount,Price,Discount"

GOLDEN = {
    "Shop-1-20210101-07.csv": ["2021010107001000,101,Trà gừng,2,30000,0",
                               "2021010107001000,105,Flat white,1,50000,10",
                               "2021010107001001,101,Trà gừng,3,25000,5"],
    "Shop-2-20210101-07.csv": ["2021010107002000,105,Flat white,3,45000,15",
                               "2021010107002000,103,Cold brew,1,59000,0"],
    "Shop-10-20210201-12.csv": ["2021020112010000,103,Cold brew,3,50000,10",
                                "2021020112010001,101,Trà gừng,1,35000,0"],
    "Shop-1-20220101-00.csv": ["2022010100001000,140,Bánh flan,2,20000,5"],
}


def write_files(folder: Path, files: dict, header: str = HEADER) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join([header] + lines) + "\r\n", encoding="utf-8")
    return folder


@pytest.fixture()
def golden(spark, tmp_path):
    landing = write_files(tmp_path / "landing", GOLDEN)
    return enrich_lines(read_landed_csv(spark, str(landing)))


def pairs(df, key, value):
    return [(r[key], r[value]) for r in df.collect()]


def test_scan_reads_every_line_with_shop_and_revenue(golden):
    rows = {(r.OrderID, r.ProductID): r for r in golden.collect()}
    assert len(rows) == 8
    r = rows[("2021010107001001", 101)]
    assert r.ShopID == "1" and r.order_ym == "202101" and r.order_year == "2021"
    assert r.Revenue == 71250.0 and r.input_file.endswith("Shop-1-20210101-07.csv")
    assert rows[("2021020112010000", 103)].ShopID == "10"


def test_golden_reports(golden):
    assert pairs(reports.top_products(golden, 10), "ProductID", "TotalAmount") == [
        (101, 6), (103, 4), (105, 4), (140, 2)]
    assert pairs(reports.top_products(golden, 2), "ProductID", "TotalAmount") == [
        (101, 6), (103, 4)]
    for month in ("2021-01", "202101"):
        assert pairs(reports.top_products_in_month(golden, 5, month), "ProductID",
                     "TotalAmount") == [(101, 5), (105, 4), (103, 1)]
    assert pairs(reports.product_revenue_in_year(golden, 2021), "ProductID", "TotalRevenue") == [
        (103, 194000.0), (101, 166250.0), (105, 159750.0)]
    assert pairs(reports.shop_revenue_in_month(golden, "2021-01"), "ShopID", "TotalRevenue") == [
        ("1", 176250.0), ("2", 173750.0)]


def test_top_k_plans_without_full_sort(golden):
    plan = reports.top_products(golden, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_header_mismatch_fails_the_read(spark, tmp_path):
    landing = tmp_path / "landing"
    write_files(landing, {"Shop-1-20210101-07.csv": GOLDEN["Shop-1-20210101-07.csv"]})
    write_files(landing, {"Shop-2-20210101-07.csv": ["2021010107002000,45000,105,3,Flat white,15"]},
                header="OrderID,Price,ProductID,Amount,ProductName,Discount")
    with pytest.raises(Exception):
        read_landed_csv(spark, str(landing)).collect()


def test_shop_comes_from_the_file_name_only(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {
        "notes.csv": ["2021010107001000,101,A,1,10,0"],
        "Shop-007-20210101-07.csv": ["2021010107007000,101,A,1,10,0"],
        "resend/Shop-9-old/Shop-1-20210101-07.csv": ["2021010107001000,101,A,1,10,0"],
    })
    df = enrich_lines(spark.read.schema("OrderID string, ProductID string, ProductName string, "
                                        "Amount string, Price string, Discount string")
                      .option("header", "true").option("recursiveFileLookup", "true")
                      .csv(str(landing)).select(F.col("_metadata.file_path").alias("input_file"),
                                                "*"))
    shops = sorted(r.ShopID for r in df.collect())
    assert shops == ["", "007", "1"]


def test_report_job_checks_arguments_before_reading(tmp_path):
    def never():
        raise AssertionError("data was read")

    for argv in (["a"], ["e", "5"], ["a", "-1"], ["b", "5", "2021-1"], ["d", "2021/01"]):
        with pytest.raises(ValueError):
            run_report(never, argv, str(tmp_path))


def test_report_job_writes_one_ordered_csv(spark, golden, tmp_path):
    out = tmp_path / "results"
    result = run_report(lambda: golden, ["d", "2021-01"], str(out), show=False)
    assert pairs(result, "ShopID", "TotalRevenue") == [("1", 176250.0), ("2", 173750.0)]
    parts = list((out / "revenue_per_shop_202101").glob("part-*.csv"))
    assert len(parts) == 1
    lines = parts[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "ShopID,TotalRevenue"
    assert [ln.split(",")[0] for ln in lines[1:]] == ["1", "2"]
    # writing again replaces the directory
    run_report(lambda: golden, ["d", "2021-01"], str(out), show=False)
    assert len(list((out / "revenue_per_shop_202101").glob("part-*.csv"))) == 1


@pytest.mark.parametrize("argv,status,out", [
    (["a", "10"], "ok", "top_k_products_10"),
    (["a", " 7 "], "ok", "top_k_products_ 7 "),
    (["b", "5", "2021-01"], "ok", "top_k_products_month_202101"),
    (["b", "5", "2021-13"], "ok", "top_k_products_month_202113"),
    (["c", "2020"], "ok", "revenue_per_product_2020"),
    (["d", "202101"], "ok", "revenue_per_shop_202101"),
    (["a", "0"], "ok", "top_k_products_0"),
    (["a", "-1"], "invalid", None),
    (["a", "ten"], "invalid", None),
    (["d", "2021-01 "], "invalid", None),
    (["d", "2021/01"], "invalid", None),
    (["c", "21x"], "invalid", None),
    (["D", "2021-01"], "usage", None),
    (["a", "10", "x"], "usage", None),
    ([], "usage", None),
])
def test_request_checks(argv, status, out):
    r = check_request(argv)
    assert r.status == status
    assert r.output_dir == out


def test_listing_a_landing_directory_feeds_the_manifest(spark, tmp_path):
    from tillroll.operators import feed
    from tillroll.sources.landing import list_landing, listing_as_arrivals

    landing = write_files(tmp_path / "landing", {
        "Shop-1-20210101-07.csv": GOLDEN["Shop-1-20210101-07.csv"],
        "Shop-2-20210101-7.csv": [],
        "Shop-x-20210101-07.csv": [],
        "notes.csv": [],
    })
    (landing / "Shop-3-20210101-07.csv.tmp").write_text("partial", encoding="utf-8")
    listing = list_landing(spark, str(landing))
    assert "content" not in listing.columns
    manifest = feed.feed_manifest(listing_as_arrivals(listing)).collect()
    names = {r.file_name: (r.shop, r.is_valid) for r in manifest}
    assert names == {"Shop-1-20210101-07.csv": (1, True), "Shop-2-20210101-7.csv": (2, True),
                     "Shop-x-20210101-07.csv": (None, False)}
    hours = feed.feed_hourly_batches(listing_as_arrivals(listing),
                                     spark.createDataFrame([(1,), (2,)], "shop_id long")).collect()
    assert [(r.n_files, r.n_shops_seen, r.is_complete) for r in hours] == [(2, 2, True)]


def test_tasks_list_mounted_folders_and_no_file_index_is_held(spark, tmp_path):
    from tillroll.sources.landing import list_landing

    landing = write_files(tmp_path / "landing", {n: [] for n in (
        "Shop-1-20210101-07.csv", "old/deep er/Shop-2+%20-20210101-07.csv", "old/notes.txt", "_part/Shop-3-1.csv",
        ".Shop-4-1.csv", "xShop-5-1.csv", "Shop-6-1.csv.tmp")})
    (landing / "old" / "Shop-7-1.csv").touch()
    listing = list_landing(spark, str(landing), "Shop-*-*.csv")
    size = len(HEADER) + 2
    assert sorted((r.path.removeprefix(f"file:{landing}"), r.length, r.modified_at is None) for r in listing.collect()) == [
        ("/Shop-1-20210101-07.csv", size, False), ("/old/Shop-7-1.csv", 0, True),
        ("/old/deep er/Shop-2+%20-20210101-07.csv", size, False)]
    assert listing.inputFiles() == []


def test_a_shared_reordered_layout_reads_by_name(spark, tmp_path):
    header = "Discount,Price,Note,ProductName,Amount,ProductID,OrderID"
    landing = write_files(tmp_path / "landing", {
        "Shop-1-20210101-07.csv": ["0,30000,x,Trà gừng,2,101,2021010107001000"],
        "Shop-2-20210101-07.csv": ["15,45000,y,Flat white,3,105,2021010107002000"],
    }, header=header)
    got = sorted((r.OrderID, r.ProductID, r.Revenue)
                 for r in enrich_lines(read_landed_csv(spark, str(landing))).collect())
    assert got == [("2021010107001000", 101, 60000.0), ("2021010107002000", 105, 114750.0)]


def test_missing_columns_are_reported(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {"Shop-1-20210101-07.csv": ["1,2"]},
                          header="OrderID,Amount")
    with pytest.raises(ValueError):
        read_landed_csv(spark, str(landing))
