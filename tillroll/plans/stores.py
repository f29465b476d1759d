"""Named queries: the catalog table, served result tables and store maintenance.

Everything these queries write goes under a fresh folder of the shared work
area named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans import common
from tillroll.plans.common import ENRICHED_LINES_CTE
from tillroll.plans.reports import LOAD_ORDER_LINES_SQL
from tillroll.session import work_dir
from tillroll.sources.lines import read_raw_lines
from tillroll.sources.results import ResultStore, records_json, with_position
from tillroll.sources.store import FileKeyedStore, read_catalog_table, write_catalog_table

CATALOG_TABLE = "sales_order_lines"

# Served table name -> (report builder, ranking measure, ranking keys).
SERVED_REPORTS = {
    "top_k_products": (lambda lines: reports.top_products(lines, 10),
                       "TotalAmount", reports.PRODUCT_KEYS),
    "top_k_products_202101": (lambda lines: reports.top_products_in_month(lines, 5, "2021-01"),
                              "TotalAmount", reports.PRODUCT_KEYS),
    "revenue_per_product_2021": (lambda lines: reports.product_revenue_in_year(lines, "2021"),
                                 "TotalRevenue", reports.PRODUCT_KEYS),
    "revenue_per_shop_202101": (lambda lines: reports.shop_revenue_in_month(lines, "2021-01"),
                                "TotalRevenue", ["ShopID"]),
}
SERVED_COLUMNS = ["ProductID", "ProductName", "ShopID", "TotalAmount", "TotalRevenue"]


def sales_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the enriched lines as a catalog table partitioned by year and month."""
    path = work_dir(spark, "catalog") + "/" + CATALOG_TABLE
    write_catalog_table(common.lines(spark, tables_dir), CATALOG_TABLE, path)
    return read_catalog_table(spark, CATALOG_TABLE)


def publish_reports(lines: DataFrame, store: ResultStore) -> None:
    """Write the four standard reports, with positions, into their served tables."""
    for name, (build, measure, keys) in SERVED_REPORTS.items():
        ranked = with_position(build(lines), reports.rank_order(measure, keys))
        store.write(ranked, name)


def _catalog_store(spark: SparkSession) -> ResultStore:
    return ResultStore.catalog(location=work_dir(spark, "served"))


def _published(spark: SparkSession, tables_dir: str) -> ResultStore:
    store = _catalog_store(spark)
    lines = common.lines(spark, tables_dir).persist()
    publish_reports(lines, store)
    lines.unpersist()
    return store


def publish_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four reports into their served tables; return every row read back."""
    store = _published(spark, tables_dir)
    parts = []
    for name in SERVED_REPORTS:
        df = store.read(spark, name)
        cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in SERVED_COLUMNS]
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col("position").cast("int").alias("position"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "position",
                      F.col("ProductID").cast("int"), F.col("ProductName").cast("string"),
                      F.col("ShopID").cast("string"), F.col("TotalAmount").cast("long"),
                      F.col("TotalRevenue").cast("double"))


def read_result_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the table revenue_per_shop_202101 by name, in report order."""
    store = _published(spark, tables_dir)
    return store.read(spark, "revenue_per_shop_202101").select(
        F.col("position").cast("int").alias("position"), "ShopID", "TotalRevenue")


def result_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served table top_k_products as JSON records, one per row."""
    store = _published(spark, tables_dir)
    df = store.read(spark, "top_k_products")
    return records_json(df, ["ProductID", "ProductName", "TotalAmount"]).select(
        F.col("position").cast("int").alias("position"), "record")


def reload_corrected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the store, then replace the lines of every re-delivered path.

    The reload runs twice to show it is idempotent; the store's content is
    returned.
    """
    raw = read_raw_lines(spark, tables_dir)
    store = FileKeyedStore(spark, work_dir(spark, "store"))
    store.load(raw)
    again = (common.deliveries(spark, tables_dir).groupBy("path").count()
             .where(F.col("count") > 1).select(F.col("path").alias("input_file")))
    store.replace_files(raw, again)
    store.replace_files(raw, again)
    return store.read()


# DuckDB SQL stating what the queries above return.
# The catalog table and the reloaded store both hold exactly the enriched lines.
SALES_CATALOG_TABLE_SQL = LOAD_ORDER_LINES_SQL
RELOAD_CORRECTED_FILES_SQL = LOAD_ORDER_LINES_SQL

_PK = "ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST"

PUBLISH_RESULT_TABLES_SQL = f"""WITH {ENRICHED_LINES_CTE},
a AS (SELECT ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines GROUP BY ALL),
b AS (SELECT ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines
      WHERE order_ym = '202101' GROUP BY ALL),
c AS (SELECT ProductID, ProductName, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
      WHERE order_year = '2021' GROUP BY ALL),
d AS (SELECT ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
      WHERE order_ym = '202101' GROUP BY ALL)
SELECT * FROM (
  SELECT 'top_k_products' AS table_name,
         (row_number() OVER (ORDER BY TotalAmount DESC NULLS LAST, {_PK}))::INT AS position,
         ProductID, ProductName, NULL::VARCHAR AS ShopID, TotalAmount, NULL::DOUBLE AS TotalRevenue FROM a)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'top_k_products_202101',
         (row_number() OVER (ORDER BY TotalAmount DESC NULLS LAST, {_PK}))::INT AS position,
         ProductID, ProductName, NULL, TotalAmount, NULL FROM b)
WHERE position <= 5
UNION ALL
SELECT 'revenue_per_product_2021',
       (row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, {_PK}))::INT,
       ProductID, ProductName, NULL, NULL, TotalRevenue FROM c
UNION ALL
SELECT 'revenue_per_shop_202101',
       (row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, ShopID))::INT,
       NULL, NULL, ShopID, NULL, TotalRevenue FROM d"""

READ_RESULT_TABLE_SQL = f"""WITH {ENRICHED_LINES_CTE},
d AS (SELECT ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
      WHERE order_ym = '202101' GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY TotalRevenue DESC NULLS LAST, ShopID))::INT AS position,
       ShopID, TotalRevenue FROM d"""
