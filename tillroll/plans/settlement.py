"""Named queries: settled revenue, restated reports, and report results that files made stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import settlement
from tillroll.plans import common
from tillroll.plans.common import ENRICHED_LINES_CTE, _int_sql, _num_sql
from tillroll.plans.reports import _OUTCOMES_CTE
from tillroll.sources.lines import read_raw_lines


def settled_shop_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shop revenue with every sale counted once and refunds booked to the seller."""
    return settlement.settled_shop_revenue_by_month(read_raw_lines(spark, tables_dir))


def shop_month_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each shop's monthly revenue changed, day by day, as late files arrived."""
    return settlement.shop_month_restatements(common.lines(spark, tables_dir),
                                              common.deliveries(spark, tables_dir))


def stale_report_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written report results and the files with covered lines that arrived after them."""
    return settlement.stale_report_results(common.report_requests(spark, tables_dir),
                                           common.lines(spark, tables_dir), common.deliveries(spark, tables_dir))


# DuckDB SQL stating what the queries above return.
SETTLED_SHOP_REVENUE_BY_MONTH_SQL = f"""WITH typed AS (
  SELECT *, substr(OrderID, 1, 6) AS order_ym,
         TRY_CAST(nullif(regexp_extract(regexp_extract(input_file, '[^/]*$'), 'Shop-([0-9]+)-', 1), '') AS BIGINT) AS no,
         ({_int_sql('Amount')})::DECIMAL(10,0) * ({_num_sql('Price')})::DECIMAL(14,4)
           * (100 - ({_num_sql('Discount')})::DECIMAL(7,4)) * 0.01 AS rev
  FROM order_lines),
numbered AS (
  SELECT *, min(no) OVER copies AS owner, row_number() OVER (copies ORDER BY no) AS copy
  FROM typed WHERE no IS NOT NULL
  WINDOW copies AS (PARTITION BY OrderID, ProductID, ProductName, Amount, Price, Discount)),
sellers AS (SELECT OrderID, min(no) AS shop FROM typed WHERE no IS NOT NULL GROUP BY OrderID),
booked AS (
  SELECT CASE WHEN OrderID IS NULL THEN no ELSE owner END AS shop, order_ym,
         CASE WHEN OrderID IS NULL OR copy = 1 THEN rev END AS sale, NULL AS refund,
         CASE WHEN OrderID IS NOT NULL AND copy > 1 THEN rev END AS dropped,
         (OrderID IS NOT NULL AND copy > 1)::INT AS n FROM numbered
  UNION ALL
  SELECT s.shop, t.order_ym, NULL, t.rev, NULL, 0 FROM typed t LEFT JOIN sellers s USING (OrderID) WHERE t.no IS NULL)
SELECT shop, order_ym, coalesce(sum(sale), 0)::DOUBLE AS sales, coalesce(sum(refund), 0)::DOUBLE AS refunds,
       (coalesce(sum(sale), 0) + coalesce(sum(refund), 0))::DOUBLE AS net,
       coalesce(sum(dropped), 0)::DOUBLE AS dropped_revenue, sum(n)::BIGINT AS n_dropped
FROM booked GROUP BY shop, order_ym"""

_ARRIVED = "arrived AS (SELECT path, min(arrived_at) AS came FROM deliveries GROUP BY path)"

SHOP_MONTH_RESTATEMENTS_SQL = f"""WITH {ENRICHED_LINES_CTE}, {_ARRIVED},
days AS (SELECT ShopID, order_ym, (came AT TIME ZONE 'UTC')::DATE AS arrival_day, count(DISTINCT input_file) AS n_files,
                coalesce(sum(RevenueExact), 0) AS added
         FROM lines JOIN arrived ON path = input_file GROUP BY ALL)
SELECT d.ShopID, d.order_ym, d.arrival_day, d.n_files, d.added::DOUBLE AS added_revenue,
       (SELECT sum(e.added) FROM days e WHERE e.ShopID = d.ShopID AND e.order_ym IS NOT DISTINCT FROM d.order_ym
          AND e.arrival_day <= d.arrival_day)::DOUBLE AS reported_revenue FROM days d"""

STALE_REPORT_RESULTS_SQL = f"""WITH {_OUTCOMES_CTE}, {ENRICHED_LINES_CTE}, {_ARRIVED},
latest AS (SELECT o.output_dir, arg_max((o.request_id, r.requested_at, o.mode, coalesce(o.month, o.year)),
                                        (r.requested_at, o.request_id)) AS w
           FROM o JOIN report_requests r USING (request_id) WHERE status = 'ok' GROUP BY output_dir),
files AS (SELECT DISTINCT input_file, order_ym, order_year, came FROM lines JOIN arrived ON path = input_file),
counted AS (SELECT output_dir, w[1] AS request_id, w[2] AS written_at,
                   (SELECT count(DISTINCT input_file) FROM files WHERE came > w[2]
                      AND (w[3] = 'a' OR (w[3] = 'c' AND order_year = w[4])
                           OR (w[3] IN ('b', 'd') AND order_ym = w[4]))) AS n_new_files FROM latest)
SELECT *, n_new_files > 0 AS is_stale FROM counted"""
