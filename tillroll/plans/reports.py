"""Named queries: the line table and the four standard reports.

Each report query runs the report job as it runs in production: the
arguments are checked first, the result is printed and written as one CSV
under a fresh folder of the shared work area, and the result is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import requests
from tillroll.operators.lines import with_order_time
from tillroll.plans import common
from tillroll.plans.common import ENRICHED_LINES_CTE
from tillroll.plans.report_job import run_report
from tillroll.session import work_dir
from tillroll.sources.store import read_lines_table, write_lines_table


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line, typed and enriched with period, shop and revenue.

    The enriched lines are written as a Parquet table under a fresh folder of
    the shared work area and returned as read back.
    """
    path = work_dir(spark, "lines")
    write_lines_table(common.lines(spark, tables_dir), path)
    return read_lines_table(spark, path)


def decode_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order id split into opening hour, shop number and sequence."""
    ids = common.lines(spark, tables_dir).select("OrderID").where("OrderID IS NOT NULL").distinct()
    return with_order_time(ids).select("OrderID", "order_ts", "order_shop", "order_seq")


def _report(spark: SparkSession, tables_dir: str, argv: list[str]) -> DataFrame:
    return run_report(lambda: common.lines(spark, tables_dir), argv,
                      results_root=work_dir(spark, "results"))


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode a, K = 10: the ten products with the most units sold."""
    return _report(spark, tables_dir, ["a", "10"])


def top_products_in_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode b, K = 5, month 2021-01: the month's five best sellers by units."""
    return _report(spark, tables_dir, ["b", "5", "2021-01"])


def product_revenue_in_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode c, year 2021: net revenue of every product, largest first."""
    return _report(spark, tables_dir, ["c", "2021"])


def shop_revenue_in_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode d, month 2021-01: net revenue of every shop, largest first."""
    return _report(spark, tables_dir, ["d", "2021-01"])


# DuckDB SQL stating what each query returns (tests compare against it).
LOAD_ORDER_LINES_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT OrderID, ProductID, ProductName, Amount, Price, Discount, order_ym, order_year,
       input_file, ShopID, Revenue FROM lines"""

DECODE_ORDER_ID_SQL = """
SELECT OrderID,
       CASE WHEN ok AND try_strptime(substr(OrderID, 1, 8), '%Y%m%d') IS NOT NULL
                 AND substr(OrderID, 9, 2)::INT BETWEEN 0 AND 23
            THEN try_strptime(substr(OrderID, 1, 8), '%Y%m%d')
                 + to_hours(substr(OrderID, 9, 2)::INT) END AS order_ts,
       CASE WHEN ok THEN TRY_CAST(substr(OrderID, 11, length(OrderID) - 13) AS INTEGER) END AS order_shop,
       CASE WHEN ok THEN TRY_CAST(substr(OrderID, -3) AS INTEGER) END AS order_seq
FROM (SELECT DISTINCT OrderID, regexp_matches(OrderID, '^[0-9]{16,}$') AS ok
      FROM order_lines WHERE OrderID IS NOT NULL)"""

TOP_PRODUCTS_REPORT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines
GROUP BY ProductID, ProductName
ORDER BY TotalAmount DESC NULLS LAST, ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST
LIMIT 10"""

TOP_PRODUCTS_IN_MONTH_REPORT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines
WHERE order_ym = '202101' GROUP BY ProductID, ProductName
ORDER BY TotalAmount DESC NULLS LAST, ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST
LIMIT 5"""

PRODUCT_REVENUE_IN_YEAR_REPORT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ProductID, ProductName, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
WHERE order_year = '2021' GROUP BY ProductID, ProductName
ORDER BY TotalRevenue DESC NULLS LAST, ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST"""

SHOP_REVENUE_IN_MONTH_REPORT_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
WHERE order_ym = '202101' GROUP BY ShopID
ORDER BY TotalRevenue DESC NULLS LAST, ShopID ASC NULLS FIRST"""


def report_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request checked as the report job checks its arguments."""
    return requests.request_outcomes(common.report_requests(spark, tables_dir)).select(
        "request_id", "mode", "status", "output_dir")


def run_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every valid logged request in one pass over the lines.

    Each output directory's rows are written as CSV under a fresh folder of
    the shared work area; the rows of every request are returned.
    """
    reqs = common.report_requests(spark, tables_dir)
    results = requests.run_requests(reqs, common.lines(spark, tables_dir))
    requests.write_request_results(results, reqs, work_dir(spark, "request-results"))
    return results


_OUTCOMES_CTE = r"""r AS (SELECT request_id, argv, len(argv) AS n, argv[1] AS mode FROM report_requests),
s AS (SELECT *, CASE WHEN mode IN ('a', 'b') THEN argv[2] END AS k,
             replace(CASE WHEN mode = 'b' THEN argv[3] WHEN mode = 'd' THEN argv[2] END, '-', '') AS month,
             CASE WHEN mode = 'c' THEN argv[2] END AS year FROM r),
t AS (SELECT *, CASE
        WHEN n = 0 OR mode IS NULL OR mode NOT IN ('a', 'b', 'c', 'd')
             OR n <> CASE mode WHEN 'b' THEN 3 ELSE 2 END THEN 'usage'
        WHEN (mode IN ('a', 'b') AND NOT coalesce(regexp_matches(k, '^\s*[+-]?[0-9]+\s*$')
                                                  AND NOT regexp_matches(k, '^\s*-0*[1-9]'), false))
          OR (mode IN ('b', 'd') AND NOT coalesce(regexp_matches(month, '^[0-9]{6}$'), false))
          OR (mode = 'c' AND NOT coalesce(regexp_matches(year, '^[0-9]+$'), false)) THEN 'invalid'
        ELSE 'ok' END AS status FROM s),
o AS (SELECT request_id, mode, status, k, month, year,
             CASE WHEN status = 'ok' THEN CASE mode WHEN 'a' THEN 'top_k_products_' || k
                  WHEN 'b' THEN 'top_k_products_month_' || month
                  WHEN 'c' THEN 'revenue_per_product_' || year
                  ELSE 'revenue_per_shop_' || month END END AS output_dir FROM t)"""

REPORT_REQUEST_OUTCOMES_SQL = f"""WITH {_OUTCOMES_CTE}
SELECT request_id, mode, status, output_dir FROM o"""

_PKO = "ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST"

RUN_REPORT_REQUESTS_SQL = f"""WITH {_OUTCOMES_CTE}, {ENRICHED_LINES_CTE},
ok AS (SELECT *, TRY_CAST(trim(k) AS HUGEINT) AS kk FROM o WHERE status = 'ok'),
a AS (SELECT *, row_number() OVER (ORDER BY TotalAmount DESC NULLS LAST, {_PKO}) AS position
      FROM (SELECT ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines GROUP BY ALL)),
b AS (SELECT *, row_number() OVER (PARTITION BY order_ym ORDER BY TotalAmount DESC NULLS LAST, {_PKO}) AS position
      FROM (SELECT order_ym, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines GROUP BY ALL)),
c AS (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY TotalRevenue DESC NULLS LAST, {_PKO}) AS position
      FROM (SELECT order_year, ProductID, ProductName, sum(RevenueExact)::DOUBLE AS TotalRevenue
            FROM lines GROUP BY ALL)),
d AS (SELECT *, row_number() OVER (PARTITION BY order_ym ORDER BY TotalRevenue DESC NULLS LAST, ShopID) AS position
      FROM (SELECT order_ym, ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines GROUP BY ALL))
SELECT ok.request_id, a.position::INT AS position, a.ProductID, a.ProductName, NULL::VARCHAR AS ShopID,
       a.TotalAmount, NULL::DOUBLE AS TotalRevenue
FROM ok JOIN a ON ok.mode = 'a' AND a.position <= ok.kk
UNION ALL
SELECT ok.request_id, b.position::INT, b.ProductID, b.ProductName, NULL, b.TotalAmount, NULL
FROM ok JOIN b ON ok.mode = 'b' AND b.order_ym = ok.month AND b.position <= ok.kk
UNION ALL
SELECT ok.request_id, c.position::INT, c.ProductID, c.ProductName, NULL, NULL, c.TotalRevenue
FROM ok JOIN c ON ok.mode = 'c' AND c.order_year = ok.year
UNION ALL
SELECT ok.request_id, d.position::INT, NULL, NULL, d.ShopID, NULL, d.TotalRevenue
FROM ok JOIN d ON ok.mode = 'd' AND d.order_ym = ok.month"""
