"""Order-level analytics: order totals, basket sizes and order-value percentiles.

An order is a distinct non-null ``OrderID`` text; its lines may sit in several
files (a file and its retry copy, a refund file). Order values are the exact
revenue of each (shop, order) pair.

Exact percentiles are computed without gathering a shop's values in one place:
``ranking.positions`` ranks the values of every shop with a range-partitioned
sort, so a shop holding a third of all orders is spread over many tasks, and
only the rows at the wanted ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import exact_revenue
from tillroll.operators.ranking import positions


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: shop, lines, units, revenue and files it sits in.

    Orders have few lines, so these are dealt by order at once: no task that reads
    a large part of the lines holds sums for all orders in it.
    """
    orders = lines.where(F.col("OrderID").isNotNull()).repartition("OrderID")
    return orders.groupBy("OrderID").agg(
        F.min(F.when(F.col("ShopID") != "", F.col("ShopID"))).alias("ShopID"),
        F.count("*").alias("n_lines"),
        F.sum("Amount").alias("TotalAmount"),
        F.sum(exact_revenue()).cast("double").alias("TotalRevenue"),
        F.count_distinct("input_file").alias("n_files"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... lines, and their share of all orders."""
    sizes = (lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID")
             .agg(F.count("*").alias("n_lines")))
    counts = sizes.groupBy("n_lines").agg(F.count("*").alias("n_orders"))
    total = sizes.select(F.count("*")).scalar()
    return counts.select("n_lines", "n_orders", (F.col("n_orders") / total).alias("share"))


def order_value_by_shop_month(lines: DataFrame) -> DataFrame:
    """Orders, revenue and average order value of every shop and month."""
    agg = lines.groupBy("ShopID", "order_ym").agg(
        F.count_distinct("OrderID").alias("n_orders"),
        F.sum(exact_revenue()).cast("double").alias("TotalRevenue"))
    avg = F.when(F.col("n_orders") > 0, F.col("TotalRevenue") / F.col("n_orders"))
    return agg.withColumn("avg_order_value", avg)


def approx_distinct_orders_by_shop_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per shop and month.

    Sketches merge map-side, so the shuffle carries one small sketch per group
    and task; repeated lines do not change a sketch.
    """
    return lines.groupBy("ShopID", "order_ym").agg(
        F.approx_count_distinct("OrderID", rsd).alias("n_orders_approx"))


def order_values(lines: DataFrame) -> DataFrame:
    """Exact value (decimal) of every (ShopID, OrderID) with some revenue."""
    return (lines.where(F.col("OrderID").isNotNull())
            .groupBy("ShopID", "OrderID")
            .agg(F.sum(exact_revenue()).alias("value"))
            .where(F.col("value").isNotNull()))


def approx_order_value_quantiles_by_shop(lines: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of order value per shop (mergeable sketches)."""
    vals = order_values(lines).withColumn("value", F.col("value").cast("double"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("ShopID").agg(F.count("*").alias("n_orders"), q.alias("_q"))
            .select("ShopID", "n_orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def ranked_within_group(df: DataFrame, group: str, value: str,
                        num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row by ``value`` within ``group`` and the group size.

    Scales to groups of any size: no group is ever held by one task.
    """
    return positions(df, [group], [F.col(value).asc_nulls_first()], "rank_in_group",
                     num_partitions, size_name="group_size")


def nearest_rank(p: float, n: Column) -> Column:
    """Nearest-rank position: the smallest r with r / n >= p."""
    return F.greatest(F.ceil(F.lit(p) * n), F.lit(1))


def order_value_percentiles_by_shop(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile and the maximum per shop."""
    ranked = ranked_within_group(order_values(lines), "ShopID", "value")
    r50, r90 = nearest_rank(0.5, F.col("group_size")), nearest_rank(0.9, F.col("group_size"))
    r = F.col("rank_in_group")
    picked = ranked.where((r == r50) | (r == r90) | (r == F.col("group_size")))
    return picked.groupBy("ShopID").agg(
        F.first("group_size").alias("n_orders"),
        F.max(F.when(r == r50, F.col("value"))).cast("double").alias("p50"),
        F.max(F.when(r == r90, F.col("value"))).cast("double").alias("p90"),
        F.max("value").cast("double").alias("max_value"))
