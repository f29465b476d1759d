"""Basket analysis: products bought together.

An order is a distinct non-null ``OrderID``; its basket is the set of distinct
non-null ``ProductID`` values among its lines in any file, so repeated lines
and retry copies count once per order. ``N`` counts all orders, including those
whose basket is empty.

Pairs are counted Apriori-style: baskets are first cut down to frequent
products (a pair can only be frequent if both its products are), then each
basket emits its own pairs with array functions. A basket holds each
catalogue product at most once, so the pairs one order emits are bounded by
the catalogue, however many lines the order has.
Itemsets of any size use Spark ML's parallel FP-growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order: its sorted set of distinct non-null product ids.

    The set is built with ``collect_set``, so an order's row is bounded by the
    catalogue however many lines (or copies of lines) the order has.
    """
    return (lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID")
            .agg(F.array_sort(F.collect_set("ProductID")).alias("items")))


def item_counts(order_baskets: DataFrame) -> DataFrame:
    """Orders holding each product."""
    return (order_baskets.select(F.explode("items").alias("ProductID"))
            .groupBy("ProductID").agg(F.count("*").alias("n_item")))


def _frequent_ids(counts: DataFrame, n_orders: int, min_support: float) -> list[int]:
    """Products in at least min_support x N baskets.

    Item occurrences over all baskets total N x (mean basket size), so at
    most (mean basket size) / min_support products can pass: a small list,
    safe to bring to the driver and ship back as a literal.
    """
    rows = counts.where(F.col("n_item") >= min_support * n_orders).select("ProductID").collect()
    return sorted(r.ProductID for r in rows)


def pair_counts(lines: DataFrame, min_support: float) -> tuple[DataFrame, DataFrame, int]:
    """Frequent pairs (product_a < product_b) with counts, the item counts, and N.

    Baskets are cut down to frequent products (a pair can only be frequent if
    both its products are), then each basket emits its pairs with array
    functions -- no self-join -- and one aggregate counts them. The baskets
    are read three times (count, item counts, pairs), so they are built once
    and checkpointed to the shared checkpoint folder.
    """
    shared_dir(lines.sparkSession)   # makes sure a checkpoint folder is set
    order_baskets = baskets(lines).checkpoint(eager=True)
    n_orders = order_baskets.count()
    counts = item_counts(order_baskets)
    frequent = _frequent_ids(counts, n_orders, min_support)
    kept = F.array_intersect("items", F.array(*[F.lit(i) for i in frequent]).cast("array<int>")) \
        if frequent else F.array().cast("array<int>")
    pairs_of = F.flatten(F.transform(kept, lambda a: F.transform(
        F.filter(kept, lambda b: b > a), lambda b: F.struct(a.alias("product_a"),
                                                            b.alias("product_b")))))
    pairs = (order_baskets.select(F.explode(pairs_of).alias("p"))
             .groupBy("p.product_a", "p.product_b").agg(F.count("*").alias("n_orders"))
             .where(F.col("n_orders") >= min_support * n_orders)
             .withColumn("support", F.col("n_orders") / F.lit(n_orders)))
    return pairs, counts, n_orders


def frequent_product_pairs(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Product pairs bought together in at least 1 % of orders."""
    pairs, _, _ = pair_counts(lines, min_support)
    return pairs.select("product_a", "product_b", "n_orders", "support")


def association_rules(lines: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules a -> b with support, confidence and lift over the thresholds."""
    pairs, counts, n_orders = pair_counts(lines, min_support)
    both = (pairs.select(F.col("product_a").alias("antecedent"),
                         F.col("product_b").alias("consequent"), "n_orders")
            .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                      F.col("product_a").alias("consequent"), "n_orders")))
    ante = counts.select(F.col("ProductID").alias("antecedent"), F.col("n_item").alias("n_a"))
    cons = counts.select(F.col("ProductID").alias("consequent"), F.col("n_item").alias("n_b"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("n_orders") / F.col("n_a")
    return (rules.select(
        "antecedent", "consequent", (F.col("n_orders") / n_orders).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / n_orders)).alias("lift"))
        .where(F.col("confidence") >= min_confidence))


def frequent_itemsets(lines: DataFrame, min_support: float = 0.02) -> DataFrame:
    """All product sets contained in at least min_support x N baskets, any size.

    Every order is one transaction (an empty basket still counts towards N).
    """
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=1.0).fit(baskets(lines))
    return model.freqItemsets.select(
        F.array_sort("items").cast("array<int>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("n_orders"))
