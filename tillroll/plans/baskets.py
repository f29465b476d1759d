"""Named queries: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.plans import common
from tillroll.plans.common import ENRICHED_LINES_CTE


def frequent_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least 1 % of orders."""
    return baskets.frequent_product_pairs(common.lines(spark, tables_dir), 0.01)


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules a -> b with support >= 1 % and confidence >= 10 %, with lift."""
    return baskets.association_rules(common.lines(spark, tables_dir), 0.01, 0.1)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product sets in at least 2 % of orders, of any size."""
    return baskets.frequent_itemsets(common.lines(spark, tables_dir), 0.02)


# DuckDB SQL stating what the queries above return.
_BASKETS = f"""{ENRICHED_LINES_CTE},
n AS (SELECT count(DISTINCT OrderID) AS n FROM lines),
i AS (SELECT DISTINCT OrderID, ProductID FROM lines WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL),
p AS (SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS n_orders
      FROM i a JOIN i b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY ALL),
c AS (SELECT ProductID, count(*) AS n_item FROM i GROUP BY ProductID)"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""WITH {_BASKETS}
SELECT product_a, product_b, n_orders, n_orders / (SELECT n FROM n) AS support
FROM p WHERE n_orders >= 0.01 * (SELECT n FROM n)"""

ASSOCIATION_RULES_SQL = f"""WITH {_BASKETS},
r AS (SELECT product_a AS antecedent, product_b AS consequent, n_orders FROM p
      UNION ALL SELECT product_b, product_a, n_orders FROM p)
SELECT antecedent, consequent, n_orders / (SELECT n FROM n) AS support,
       n_orders / ca.n_item AS confidence,
       (n_orders / ca.n_item) / (cb.n_item / (SELECT n FROM n)) AS lift
FROM r JOIN c ca ON ca.ProductID = antecedent JOIN c cb ON cb.ProductID = consequent
WHERE n_orders >= 0.01 * (SELECT n FROM n) AND n_orders / ca.n_item >= 0.1"""

FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {ENRICHED_LINES_CTE},
n AS (SELECT count(DISTINCT OrderID) AS n FROM lines),
i AS (SELECT DISTINCT OrderID, ProductID FROM lines WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL),
b AS (SELECT OrderID, list(ProductID) AS basket FROM i GROUP BY OrderID),
fi AS (SELECT ProductID FROM i GROUP BY ProductID HAVING count(*) >= 0.02 * (SELECT n FROM n)),
s(items) AS (
  SELECT [ProductID] FROM fi
  UNION ALL
  SELECT list_append(s.items, fi.ProductID) FROM s JOIN fi ON fi.ProductID > s.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.basket, list_append(s.items, fi.ProductID)))
        >= 0.02 * (SELECT n FROM n))
SELECT items, len(items)::INT AS size,
       (SELECT count(*) FROM b WHERE list_has_all(b.basket, s.items)) AS n_orders FROM s"""
