"""The four standard reports and their building blocks.

Every report is one hash aggregate (partial aggregation on each partition,
then a shuffle of at most one row per group and partition) followed by a
small sort. Top-k reports keep ``orderBy`` and ``limit`` adjacent so Spark
plans them as ``TakeOrderedAndProject`` and never sorts the whole result.

Ranking order is total: measure descending (nulls last), then the group keys
ascending (nulls first, text by code point), so ties at the top-k cut are
broken deterministically and a top K is always a prefix of the top K + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import exact_revenue, sum_exact

PRODUCT_KEYS = ["ProductID", "ProductName"]


def normalize_month(month: str, require_digits: bool = False) -> str:
    """``YYYY-MM`` or ``YYYYMM`` to ``YYYYMM``; ValueError unless 6 characters remain."""
    ym = str(month).replace("-", "")
    if len(ym) != 6 or (require_digits and not (ym.isdigit() and ym.isascii())):
        raise ValueError(f"month must look like YYYYMM or YYYY-MM, got {month!r}")
    return ym


def parse_k(k) -> int:
    """K as an int; ValueError for a negative or non-integer K."""
    if isinstance(k, bool):
        raise ValueError(f"K must be a whole number, got {k!r}")
    if isinstance(k, int):
        value = k
    else:
        text = str(k).strip()
        body = text[1:] if text[:1] in "+-" else text
        if not body.isdigit() or not body.isascii():
            raise ValueError(f"K must be a whole number, got {k!r}")
        value = int(text)
    if value < 0:
        raise ValueError(f"K must not be negative, got {k!r}")
    return value


def rank_order(measure: str, keys: list[str]) -> list[Column]:
    """Measure descending with nulls last, then keys ascending with nulls first."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def filter_month(lines: DataFrame, month: str) -> DataFrame:
    """Lines whose order id names the given month.

    The same condition is stated twice: on ``order_ym``, which prunes the
    partitions of a table partitioned by month, and as a prefix of
    ``OrderID``, which Parquet can push into the scan to skip row groups.
    """
    ym = normalize_month(month)
    return lines.where((F.col("order_ym") == ym) & F.col("OrderID").startswith(ym))


def filter_year(lines: DataFrame, year) -> DataFrame:
    """Lines whose order id names the given year (compared as text)."""
    y = str(year)
    cond = F.col("order_year") == y
    if len(y) == 4:
        cond = cond & F.col("OrderID").startswith(y)
    return lines.where(cond)


def units_by_product(lines: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Units sold per (ProductID, ProductName) and optional extra keys."""
    keys = (extra_keys or []) + PRODUCT_KEYS
    return lines.groupBy(*keys).agg(F.sum("Amount").alias("TotalAmount"))


def revenue_by(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Exact net revenue per group, as ``TotalRevenue`` double."""
    return lines.groupBy(*keys).agg(sum_exact(exact_revenue()).alias("TotalRevenue"))


def sort_by_total(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Global sort by the measure, largest first, ties by keys."""
    return df.orderBy(*rank_order(measure, keys))


def top_k(df: DataFrame, k, measure: str, keys: list[str]) -> DataFrame:
    """The first K rows of the ranking; ties at the cut are broken by keys."""
    return sort_by_total(df, measure, keys).limit(parse_k(k))


def top_products(lines: DataFrame, k) -> DataFrame:
    """Top K products by units sold over all lines."""
    parse_k(k)
    return top_k(units_by_product(lines), k, "TotalAmount", PRODUCT_KEYS)


def top_products_in_month(lines: DataFrame, k, month: str) -> DataFrame:
    """Top K products by units sold in one month of the order ids."""
    parse_k(k)
    return top_products(filter_month(lines, month), k)


def product_revenue_in_year(lines: DataFrame, year) -> DataFrame:
    """Net revenue per product in one year, largest first."""
    return sort_by_total(revenue_by(filter_year(lines, year), PRODUCT_KEYS),
                         "TotalRevenue", PRODUCT_KEYS)


def shop_revenue_in_month(lines: DataFrame, month: str) -> DataFrame:
    """Net revenue per shop (from the file name) in one month, largest first."""
    return sort_by_total(revenue_by(filter_month(lines, month), ["ShopID"]),
                         "TotalRevenue", ["ShopID"])
