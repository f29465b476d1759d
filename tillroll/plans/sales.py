"""Named queries: revenue, units and orders by period, shop and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import orders, sales
from tillroll.plans import common
from tillroll.plans.common import ENRICHED_LINES_CTE

REPORT_MONTH = "2021-01"
REPORT_YEAR = "2021"


def shop_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every shop in every month: the per-shop report for all months."""
    return sales.shop_revenue_by_month(common.lines(spark, tables_dir)).select(
        "order_ym", "ShopID", "TotalRevenue", "n_lines")


def product_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every product in every year."""
    return sales.product_revenue_by_year(common.lines(spark, tables_dir))


def product_units_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold of every product in every month."""
    return sales.product_units_by_month(common.lines(spark, tables_dir))


def top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling products by units in each month."""
    return sales.top_products_per_month(common.lines(spark, tables_dir), 5)


def top_shops_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three shops with the highest revenue in each month."""
    return sales.top_shops_per_month(common.lines(spark, tables_dir), 3)


def shop_revenue_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every shop over 2021."""
    return sales.shop_revenue_in_year(common.lines(spark, tables_dir), REPORT_YEAR)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-wide monthly revenue, units, lines and orders."""
    return sales.revenue_by_month(common.lines(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue with year, month and shop subtotals and a grand total."""
    return sales.revenue_rollup(common.lines(spark, tables_dir))


def product_shop_revenue_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue of every product in every shop for 2021-01."""
    return sales.product_shop_revenue_in_month(common.lines(spark, tables_dir), REPORT_MONTH)


def top_products_per_shop_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best sellers by units in each shop for 2021-01."""
    return sales.top_products_per_shop_in_month(common.lines(spark, tables_dir),
                                                REPORT_MONTH, 3)


def product_rank_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's rank by units within each shop."""
    return sales.product_rank_per_shop(common.lines(spark, tables_dir))


def hourly_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders by hour of day the orders were opened."""
    return sales.hourly_revenue_profile(common.lines(spark, tables_dir))


def shop_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders of every shop in every opening hour."""
    return sales.shop_hour_revenue(common.lines(spark, tables_dir))


def daily_shop_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders of every shop on every day."""
    return sales.daily_shop_revenue(common.lines(spark, tables_dir))


def cumulative_shop_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's running revenue total, day by day."""
    return sales.cumulative_shop_revenue(common.lines(spark, tables_dir))


def month_over_month_shop_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's monthly revenue against the previous calendar month."""
    return sales.month_over_month_shop_growth(common.lines(spark, tables_dir))


def discount_cost_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, net revenue and discount given away, per product."""
    return sales.discount_cost_by_product(common.lines(spark, tables_dir))


def unit_price_stats_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest, highest and mean unit price of each product per month."""
    return sales.unit_price_stats_by_product_month(common.lines(spark, tables_dir))


def revenue_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per roster city and month."""
    return sales.revenue_by_city_month(common.lines(spark, tables_dir),
                                       common.shops(spark, tables_dir))


def product_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sale hour of each product name."""
    return sales.product_first_last_seen(common.lines(spark, tables_dir))


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by revenue with cumulative share and the 80 % core."""
    return sales.product_revenue_pareto(common.lines(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per order."""
    return orders.order_totals(common.lines(spark, tables_dir)).select(
        "OrderID", "ShopID", "n_lines", "TotalAmount", "TotalRevenue", "n_files")


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have one, two, three or more lines."""
    return orders.basket_size_distribution(common.lines(spark, tables_dir))


def order_value_by_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and average order value per shop and month."""
    return orders.order_value_by_shop_month(common.lines(spark, tables_dir))


def approx_distinct_orders_by_shop_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per shop and month."""
    return orders.approx_distinct_orders_by_shop_month(common.lines(spark, tables_dir))


def approx_order_value_quantiles_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order value per shop."""
    return orders.approx_order_value_quantiles_by_shop(common.lines(spark, tables_dir))


def order_value_percentiles_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and p90 order value and the maximum per shop."""
    return orders.order_value_percentiles_by_shop(common.lines(spark, tables_dir))


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders by day of week, for weekly staffing."""
    return sales.weekday_revenue_profile(common.lines(spark, tables_dir))


def discount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines discounted and the revenue given away, per month."""
    return sales.discount_by_month(common.lines(spark, tables_dir))


# DuckDB SQL stating what the queries above return.
_RANK = "ORDER BY {m} DESC NULLS LAST, {k}"
_PK = "ProductID ASC NULLS FIRST, ProductName ASC NULLS FIRST"

SHOP_REVENUE_BY_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_ym, ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue, count(*) AS n_lines
FROM lines GROUP BY order_ym, ShopID"""

PRODUCT_REVENUE_BY_YEAR_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_year, ProductID, ProductName, sum(RevenueExact)::DOUBLE AS TotalRevenue
FROM lines GROUP BY ALL"""

PRODUCT_UNITS_BY_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_ym, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount, count(*) AS n_lines
FROM lines GROUP BY ALL"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT order_ym, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_ym {_RANK.format(m='TotalAmount', k=_PK)}) AS rank FROM t)
SELECT order_ym, rank::INT AS rank, ProductID, ProductName, TotalAmount FROM r WHERE rank <= 5"""

TOP_SHOPS_PER_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT order_ym, ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_ym {_RANK.format(m='TotalRevenue', k='ShopID ASC NULLS FIRST')}) AS rank FROM t)
SELECT order_ym, rank::INT AS rank, ShopID, TotalRevenue FROM r WHERE rank <= 3"""

SHOP_REVENUE_IN_YEAR_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines
WHERE order_year = '2021' GROUP BY ShopID"""

REVENUE_BY_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_ym, sum(RevenueExact)::DOUBLE AS TotalRevenue, sum(Amount)::BIGINT AS TotalAmount,
       count(*) AS n_lines, count(DISTINCT OrderID) AS n_orders
FROM lines GROUP BY order_ym"""

REVENUE_ROLLUP_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT (3 - (grouping(order_year) + grouping(order_ym) + grouping(ShopID)))::INT AS level,
       order_year, order_ym, ShopID, sum(RevenueExact)::DOUBLE AS TotalRevenue
FROM lines GROUP BY ROLLUP (order_year, order_ym, ShopID)"""

PRODUCT_SHOP_REVENUE_IN_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ShopID, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount,
       sum(RevenueExact)::DOUBLE AS TotalRevenue
FROM lines WHERE order_ym = '202101' GROUP BY ALL"""

TOP_PRODUCTS_PER_SHOP_IN_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ShopID, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount
      FROM lines WHERE order_ym = '202101' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ShopID {_RANK.format(m='TotalAmount', k=_PK)}) AS rank FROM t)
SELECT ShopID, rank::INT AS rank, ProductID, ProductName, TotalAmount FROM r WHERE rank <= 3"""

PRODUCT_RANK_PER_SHOP_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ShopID, ProductID, ProductName, sum(Amount)::BIGINT AS TotalAmount FROM lines GROUP BY ALL)
SELECT ShopID, ProductID, ProductName, TotalAmount,
       (row_number() OVER (PARTITION BY ShopID {_RANK.format(m='TotalAmount', k=_PK)}))::INT AS rank
FROM t"""

_DECODED = f"""{ENRICHED_LINES_CTE},
d AS (SELECT *, CASE WHEN regexp_matches(OrderID, '^[0-9]{{16,}}$')
                      AND try_strptime(substr(OrderID, 1, 8), '%Y%m%d') IS NOT NULL
                      AND substr(OrderID, 9, 2)::INT BETWEEN 0 AND 23
                 THEN try_strptime(substr(OrderID, 1, 8), '%Y%m%d') + to_hours(substr(OrderID, 9, 2)::INT)
                 END AS order_ts FROM lines)"""

HOURLY_REVENUE_PROFILE_SQL = f"""WITH {_DECODED}
SELECT hour(order_ts)::INT AS hour_of_day, sum(RevenueExact)::DOUBLE AS TotalRevenue,
       sum(Amount)::BIGINT AS TotalAmount, count(DISTINCT OrderID) AS n_orders
FROM d WHERE order_ts IS NOT NULL GROUP BY 1"""

SHOP_HOUR_REVENUE_SQL = f"""WITH {_DECODED}
SELECT ShopID, order_ts, sum(RevenueExact)::DOUBLE AS TotalRevenue,
       sum(Amount)::BIGINT AS TotalAmount, count(DISTINCT OrderID) AS n_orders
FROM d WHERE order_ts IS NOT NULL GROUP BY ShopID, order_ts"""

DAILY_SHOP_REVENUE_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT ShopID, substr(OrderID, 1, 8) AS order_day, sum(RevenueExact)::DOUBLE AS TotalRevenue,
       count(DISTINCT OrderID) AS n_orders
FROM lines GROUP BY ALL"""

CUMULATIVE_SHOP_REVENUE_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ShopID, substr(OrderID, 1, 8) AS order_day, sum(RevenueExact) AS rev FROM lines GROUP BY ALL)
SELECT ShopID, order_day, rev::DOUBLE AS day_revenue,
       (sum(coalesce(rev, 0)) OVER (PARTITION BY ShopID ORDER BY order_day ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
         AS cumulative_revenue
FROM t"""

MONTH_OVER_MONTH_SHOP_GROWTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
m AS (SELECT ShopID, order_ym, sum(RevenueExact)::DOUBLE AS TotalRevenue,
             substr(order_ym, 1, 4)::INT * 12 + substr(order_ym, 5, 2)::INT - 1 AS idx
      FROM lines WHERE regexp_matches(order_ym, '^[0-9]{{4}}(0[1-9]|1[0-2])$') GROUP BY ShopID, order_ym)
SELECT a.ShopID, a.order_ym, a.TotalRevenue, b.TotalRevenue AS prev_revenue,
       CASE WHEN b.TotalRevenue <> 0 THEN a.TotalRevenue / b.TotalRevenue - 1 END AS growth
FROM m a LEFT JOIN m b ON a.ShopID IS NOT DISTINCT FROM b.ShopID AND b.idx = a.idx - 1"""

DISCOUNT_COST_BY_PRODUCT_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ProductID, ProductName, sum(Amount::DECIMAL(10,0) * Price::DECIMAL(14,4)) AS g,
             sum(RevenueExact) AS n, count(*) FILTER (WHERE Discount <> 0) AS discounted_lines
      FROM lines WHERE Amount IS NOT NULL AND Price IS NOT NULL AND Discount IS NOT NULL
      GROUP BY ALL)
SELECT ProductID, ProductName, g::DOUBLE AS gross, n::DOUBLE AS net, (g - n)::DOUBLE AS discount_cost,
       discounted_lines FROM t"""

UNIT_PRICE_STATS_BY_PRODUCT_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT order_ym, ProductID, min(Price) AS min_price, max(Price) AS max_price,
       avg(Price::DECIMAL(14,4))::DOUBLE AS avg_price, count(*) AS n_lines
FROM lines WHERE Price IS NOT NULL GROUP BY order_ym, ProductID"""

REVENUE_BY_CITY_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT s.city, l.order_ym, sum(l.RevenueExact)::DOUBLE AS TotalRevenue,
       count(DISTINCT s.shop_id) AS n_shops
FROM lines l LEFT JOIN shops s ON TRY_CAST(l.ShopID AS BIGINT) = s.shop_id
GROUP BY s.city, l.order_ym"""

PRODUCT_FIRST_LAST_SEEN_SQL = f"""WITH {_DECODED}
SELECT ProductID, ProductName, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
       count(*) AS n_lines, count(DISTINCT CASE WHEN ShopID <> '' THEN ShopID END) AS n_shops
FROM d WHERE order_ts IS NOT NULL GROUP BY ProductID, ProductName"""

PRODUCT_REVENUE_PARETO_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ProductID, ProductName, sum(RevenueExact) AS rev FROM lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({_RANK.format(m='rev', k=_PK)}) AS rank,
             sum(coalesce(rev, 0)) OVER ({_RANK.format(m='rev', k=_PK)}
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(coalesce(rev, 0)) OVER () AS total FROM t),
s AS (SELECT *, run::DOUBLE / total::DOUBLE AS cumulative_share FROM r)
SELECT rank::INT AS rank, ProductID, ProductName, rev::DOUBLE AS TotalRevenue, cumulative_share,
       rank <= coalesce((SELECT min(rank) FROM s WHERE cumulative_share >= 0.8), rank) AS in_core
FROM s"""

ORDER_TOTALS_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT OrderID, min(CASE WHEN ShopID <> '' THEN ShopID END) AS ShopID, count(*) AS n_lines,
       sum(Amount)::BIGINT AS TotalAmount, sum(RevenueExact)::DOUBLE AS TotalRevenue,
       count(DISTINCT input_file) AS n_files
FROM lines WHERE OrderID IS NOT NULL GROUP BY OrderID"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT OrderID, count(*) AS n_lines FROM order_lines WHERE OrderID IS NOT NULL GROUP BY OrderID)
SELECT n_lines, count(*) AS n_orders, count(*) / (SELECT count(*) FROM o) AS share
FROM o GROUP BY n_lines"""

ORDER_VALUE_BY_SHOP_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT ShopID, order_ym, count(DISTINCT OrderID) AS n_orders,
             sum(RevenueExact)::DOUBLE AS TotalRevenue FROM lines GROUP BY ALL)
SELECT *, CASE WHEN n_orders > 0 THEN TotalRevenue / n_orders END AS avg_order_value FROM t"""

ORDER_VALUE_PERCENTILES_BY_SHOP_SQL = f"""WITH {ENRICHED_LINES_CTE},
v AS (SELECT ShopID, OrderID, sum(RevenueExact) AS value FROM lines
      WHERE OrderID IS NOT NULL GROUP BY ALL HAVING sum(RevenueExact) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ShopID ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY ShopID) AS n FROM v)
SELECT ShopID, any_value(n) AS n_orders,
       max(CASE WHEN rn = greatest(ceil(0.5 * n), 1) THEN value END)::DOUBLE AS p50,
       max(CASE WHEN rn = greatest(ceil(0.9 * n), 1) THEN value END)::DOUBLE AS p90,
       max(value)::DOUBLE AS max_value
FROM r GROUP BY ShopID"""


WEEKDAY_REVENUE_PROFILE_SQL = f"""WITH {_DECODED}
SELECT isodow(order_ts)::INT AS weekday, sum(RevenueExact)::DOUBLE AS TotalRevenue,
       sum(Amount)::BIGINT AS TotalAmount, count(DISTINCT OrderID) AS n_orders,
       count(DISTINCT order_ts::DATE) AS n_days
FROM d WHERE order_ts IS NOT NULL GROUP BY 1"""

DISCOUNT_BY_MONTH_SQL = f"""WITH {ENRICHED_LINES_CTE},
t AS (SELECT order_ym, count(*) AS n_lines, count(*) FILTER (WHERE Discount <> 0) AS discounted_lines,
             sum(Amount::DECIMAL(10,0) * Price::DECIMAL(14,4)) AS g, sum(RevenueExact) AS n
      FROM lines WHERE Amount IS NOT NULL AND Price IS NOT NULL AND Discount IS NOT NULL
      GROUP BY order_ym)
SELECT order_ym, n_lines, discounted_lines, discounted_lines / n_lines AS discounted_share,
       (g - n)::DOUBLE AS discount_cost, CASE WHEN g <> 0 THEN (g - n)::DOUBLE / g::DOUBLE END AS discount_rate
FROM t"""
