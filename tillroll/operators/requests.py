"""Batch handling of logged report-job requests.

``request_outcomes`` applies the report job's argument checks to a table of
requests with column expressions (the same rules as
``plans.report_job.check_request``). ``run_requests`` answers every valid
request in one Spark job instead of one job per request:

1. the lines are reduced once to units and exact revenue per
   (month, shop, product) -- the finest grain any report needs -- and that
   small table is checkpointed;
2. each report kind is ranked from it per period (all time, month, year)
   with ``ranking.positions``, so a month with millions of shops is ranked
   by many tasks;
3. requests are matched to ranked rows by equi-joins on (period, position);
   a top-K request is expanded to positions 1..min(K, rows available) first,
   so no join is ever a cross product.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import exact_revenue
from tillroll.operators.ranking import positions
from tillroll.operators.reports import PRODUCT_KEYS, rank_order
from tillroll.session import path_exists, shared_dir
from tillroll.sources.results import write_result_csv

RESULT_COLUMNS = ["ProductID", "ProductName", "ShopID", "TotalAmount", "TotalRevenue"]

# The columns of each mode's report.
REPORT_COLUMNS = {"a": [*PRODUCT_KEYS, "TotalAmount"], "b": [*PRODUCT_KEYS, "TotalAmount"],
                  "c": [*PRODUCT_KEYS, "TotalRevenue"], "d": ["ShopID", "TotalRevenue"]}

_K = r"^\s*[+-]?[0-9]+\s*$"
_NEGATIVE_K = r"^\s*-0*[1-9]"


def _arg(i: int) -> Column:
    return F.try_element_at(F.col("argv"), F.lit(i))


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Status ('ok', 'usage', 'invalid'), parsed arguments and output directory."""
    n = F.size("argv")
    mode = _arg(1)
    expected = (F.when(mode == "a", 2).when(mode == "b", 3).when(mode == "c", 2)
                .when(mode == "d", 2))
    usage = (n == 0) | expected.isNull() | (n != expected)
    k_text = F.when(mode.isin("a", "b"), _arg(2))
    month_text = F.when(mode == "b", _arg(3)).when(mode == "d", _arg(2))
    month = F.replace(month_text, F.lit("-"), F.lit(""))
    year = F.when(mode == "c", _arg(2))
    k_ok = k_text.rlike(_K) & ~k_text.rlike(_NEGATIVE_K)
    invalid = ((mode.isin("a", "b") & ~F.coalesce(k_ok, F.lit(False)))
               | (mode.isin("b", "d") & ~F.coalesce(month.rlike(r"^[0-9]{6}\z"), F.lit(False)))
               | ((mode == "c") & ~F.coalesce(year.rlike(r"^[0-9]+\z"), F.lit(False))))
    status = F.when(usage, "usage").when(invalid, "invalid").otherwise("ok")
    out_dir = (F.when(mode == "a", F.concat(F.lit("top_k_products_"), k_text))
               .when(mode == "b", F.concat(F.lit("top_k_products_month_"), month))
               .when(mode == "c", F.concat(F.lit("revenue_per_product_"), year))
               .otherwise(F.concat(F.lit("revenue_per_shop_"), month)))
    staged = requests.select(
        "request_id", mode.alias("mode"), status.alias("status"), out_dir.alias("_dir"),
        F.trim(k_text).try_cast("long").alias("k"), month.alias("month"), year.alias("year"))
    ok = F.col("status") == "ok"
    return staged.select(
        "request_id", "mode", "status", F.when(ok, F.col("_dir")).alias("output_dir"),
        F.when(ok, F.col("k")).alias("k"), F.when(ok, F.col("month")).alias("month"),
        F.when(ok, F.col("year")).alias("year"))


def _ranked(df: DataFrame, period: str | None, measure: str, keys: list[str]) -> DataFrame:
    return positions(df, [period] if period else [], rank_order(measure, keys), "position")


def run_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Result rows of every valid request, tagged with request_id and position."""
    valid = request_outcomes(requests).where(F.col("status") == "ok")
    shared_dir(lines.sparkSession)   # makes sure a checkpoint folder is set
    base = (lines.groupBy("order_ym", "ShopID", *PRODUCT_KEYS)
            .agg(F.sum("Amount").alias("_units"), F.sum(exact_revenue()).alias("_rev"))
            .checkpoint(eager=True))

    units_all = _ranked(base.groupBy(*PRODUCT_KEYS).agg(F.sum("_units").alias("TotalAmount")),
                        None, "TotalAmount", PRODUCT_KEYS)
    units_month = _ranked(base.groupBy("order_ym", *PRODUCT_KEYS)
                          .agg(F.sum("_units").alias("TotalAmount")),
                          "order_ym", "TotalAmount", PRODUCT_KEYS)
    rev_year = _ranked(base.groupBy(F.substring("order_ym", 1, 4).alias("_year"), *PRODUCT_KEYS)
                       .agg(F.sum("_rev").cast("double").alias("TotalRevenue")),
                       "_year", "TotalRevenue", PRODUCT_KEYS)
    rev_shop = _ranked(base.groupBy("order_ym", "ShopID")
                       .agg(F.sum("_rev").cast("double").alias("TotalRevenue")),
                       "order_ym", "TotalRevenue", ["ShopID"])

    max_all = units_all.select(F.count("*")).scalar()
    max_month = (units_month.groupBy("order_ym").count().select(F.max("count"))).scalar()

    def positions(limit: Column) -> Column:
        upto = F.least(F.col("k"), F.coalesce(limit, F.lit(0)).cast("long"))
        return F.explode(F.sequence(F.lit(1).cast("long"), upto))

    wants_rows = F.coalesce(F.col("k") > 0, F.lit(True))   # null k: beyond long range
    req_a = (valid.where((F.col("mode") == "a") & wants_rows)
             .select("request_id", positions(max_all).alias("position")))
    res_a = req_a.join(units_all, "position").select(
        "request_id", "position", *PRODUCT_KEYS, F.lit(None).cast("string").alias("ShopID"),
        "TotalAmount", F.lit(None).cast("double").alias("TotalRevenue"))

    req_b = (valid.where((F.col("mode") == "b") & wants_rows)
             .select("request_id", F.col("month").alias("order_ym"),
                     positions(max_month).alias("position")))
    res_b = req_b.join(units_month, ["order_ym", "position"]).select(
        "request_id", "position", *PRODUCT_KEYS, F.lit(None).cast("string").alias("ShopID"),
        "TotalAmount", F.lit(None).cast("double").alias("TotalRevenue"))

    req_c = valid.where(F.col("mode") == "c").select("request_id", F.col("year").alias("_year"))
    res_c = req_c.join(rev_year, "_year").select(
        "request_id", "position", *PRODUCT_KEYS, F.lit(None).cast("string").alias("ShopID"),
        F.lit(None).cast("long").alias("TotalAmount"), "TotalRevenue")

    req_d = valid.where(F.col("mode") == "d").select("request_id", F.col("month").alias("order_ym"))
    res_d = req_d.join(rev_shop, "order_ym").select(
        "request_id", "position", F.lit(None).cast("int").alias("ProductID"),
        F.lit(None).cast("string").alias("ProductName"), "ShopID",
        F.lit(None).cast("long").alias("TotalAmount"), "TotalRevenue")

    out = res_a.unionByName(res_b).unionByName(res_c).unionByName(res_d)
    return out.select("request_id", F.col("position").cast("int").alias("position"),
                      *RESULT_COLUMNS)


def latest_per_output_dir(requests: DataFrame) -> DataFrame:
    """The newest valid request for each output directory, and its mode.

    Writing a report replaces its directory, so when several requests share a
    directory (mode ``b`` leaves K out of the name) the newest one's rows stand.
    """
    valid = request_outcomes(requests).where(F.col("status") == "ok")
    return valid.groupBy("output_dir", "mode").agg(F.max("request_id").alias("request_id"))


def write_request_results(results: DataFrame, requests: DataFrame, results_root: str) -> None:
    """Write each output directory's result as CSV to ``results_root/output_dir``.

    ``results_root`` must not exist yet. A directory holds the report's own
    columns in one file with a header, which is all there is for a report
    without rows. Each mode is one distributed write, partitioned by directory;
    the partitions' folders then get their plain names.
    """
    spark = results.sparkSession
    if path_exists(spark, results_root):
        raise FileExistsError(results_root)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(results_root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest = latest_per_output_dir(requests).persist(StorageLevel.MEMORY_AND_DISK)
    for mode, columns in REPORT_COLUMNS.items():
        own, staged = latest.where(F.col("mode") == mode), f"{results_root}/_staged_{mode}"
        (results.join(own, "request_id").select("output_dir", "position", *columns)
         .repartition("output_dir").sortWithinPartitions("output_dir", "position").drop("position")
         .write.option("header", "true").partitionBy("output_dir").csv(staged))
        written = set()
        for folder in files.listStatus(new_path(staged)):
            key, _, name = folder.getPath().getName().partition("=")
            if key == "output_dir":
                written.add(unquote(name))
                if not files.rename(folder.getPath(), new_path(results_root, unquote(name))):
                    raise OSError(f"cannot move {folder.getPath()}")
        files.delete(new_path(staged), True)
        schema = results.select(*columns).schema
        for row in own.select("output_dir").toLocalIterator():
            if row.output_dir not in written:
                write_result_csv(spark.createDataFrame([], schema),
                                 f"{results_root}/{row.output_dir}")
    latest.unpersist()
