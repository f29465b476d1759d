"""Revenue and unit aggregates over enriched lines, by period, shop and product.

All of these are single hash aggregates with partial (map-side) aggregation,
so a hot product or shop only contributes one partial row per task to the
shuffle. Money is summed as exact decimals (``exact_revenue``) and converted to
double at the end. Ranked variants rank the already-aggregated rows, which are
bounded by products x periods or shops x periods, never by lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cells import (PRICE_DECIMAL, REVENUE_SUM_DECIMAL, exact_gross, exact_revenue,
                                      sum_exact)
from tillroll.operators.lines import with_order_day, with_order_time
from tillroll.operators.ranking import top_n
from tillroll.operators.reports import PRODUCT_KEYS, rank_order


def _revenue() -> Column:
    return sum_exact(exact_revenue()).alias("TotalRevenue")


def _orders() -> Column:
    return F.count_distinct("OrderID").alias("n_orders")


def top_n_per_group(df: DataFrame, group: list[str], measure: str, keys: list[str],
                    n: int) -> DataFrame:
    """Rows ranked 1..n within each group (measure desc, keys asc); adds ``rank``.

    Two-step (salted) top-n, so a group with very many rows -- every shop of a
    month -- is never sorted in one task.
    """
    return top_n(df, group, rank_order(measure, keys), keys, n, name="rank")


def shop_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Revenue and line count of every (order_ym, ShopID)."""
    return lines.groupBy("order_ym", "ShopID").agg(_revenue(), F.count("*").alias("n_lines"))


def product_revenue_by_year(lines: DataFrame) -> DataFrame:
    """Revenue of every (order_year, ProductID, ProductName)."""
    return lines.groupBy("order_year", *PRODUCT_KEYS).agg(_revenue())


def product_units_by_month(lines: DataFrame) -> DataFrame:
    """Units and lines of every (order_ym, ProductID, ProductName)."""
    return lines.groupBy("order_ym", *PRODUCT_KEYS).agg(
        F.sum("Amount").alias("TotalAmount"), F.count("*").alias("n_lines"))


def top_products_per_month(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n best sellers by units in every month."""
    ranked = top_n_per_group(product_units_by_month(lines), ["order_ym"], "TotalAmount",
                             PRODUCT_KEYS, n)
    return ranked.select("order_ym", "rank", *PRODUCT_KEYS, "TotalAmount")


def top_shops_per_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """The n shops with the highest revenue in every month."""
    ranked = top_n_per_group(shop_revenue_by_month(lines), ["order_ym"], "TotalRevenue",
                             ["ShopID"], n)
    return ranked.select("order_ym", "rank", "ShopID", "TotalRevenue")


def shop_revenue_in_year(lines: DataFrame, year) -> DataFrame:
    """Revenue of every shop over one year of the order ids."""
    return lines.where(F.col("order_year") == str(year)).groupBy("ShopID").agg(_revenue())


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """Chain-wide monthly revenue, units, lines and distinct orders."""
    return lines.groupBy("order_ym").agg(
        _revenue(), F.sum("Amount").alias("TotalAmount"), F.count("*").alias("n_lines"),
        _orders())


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue with subtotals: total, year, year-month, year-month-shop.

    ``level`` (0-3) is the number of key columns kept, so a rolled-up null is
    told apart from a genuine null key.
    """
    agg = lines.rollup("order_year", "order_ym", "ShopID").agg(
        _revenue(), F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return agg.select(level.alias("level"), "order_year", "order_ym", "ShopID", "TotalRevenue")


def product_shop_revenue_in_month(lines: DataFrame, month: str) -> DataFrame:
    """Units and revenue of every product in every shop for one month."""
    from tillroll.operators.reports import filter_month
    return filter_month(lines, month).groupBy("ShopID", *PRODUCT_KEYS).agg(
        F.sum("Amount").alias("TotalAmount"), _revenue())


def top_products_per_shop_in_month(lines: DataFrame, month: str, n: int = 3) -> DataFrame:
    """The n best sellers by units in each shop for one month."""
    ranked = top_n_per_group(product_shop_revenue_in_month(lines, month), ["ShopID"],
                             "TotalAmount", PRODUCT_KEYS, n)
    return ranked.select("ShopID", "rank", *PRODUCT_KEYS, "TotalAmount")


def product_rank_per_shop(lines: DataFrame) -> DataFrame:
    """Every product's rank by units within each shop."""
    totals = lines.groupBy("ShopID", *PRODUCT_KEYS).agg(F.sum("Amount").alias("TotalAmount"))
    w = Window.partitionBy("ShopID").orderBy(*rank_order("TotalAmount", PRODUCT_KEYS))
    return totals.select("ShopID", *PRODUCT_KEYS, "TotalAmount",
                         F.row_number().over(w).alias("rank"))


def _decoded(lines: DataFrame) -> DataFrame:
    return with_order_time(lines).where(F.col("order_ts").isNotNull())


def hourly_revenue_profile(lines: DataFrame) -> DataFrame:
    """Revenue, units and orders by hour of day of the order's opening hour."""
    return (_decoded(lines).groupBy(F.hour("order_ts").cast("int").alias("hour_of_day"))
            .agg(_revenue(), F.sum("Amount").alias("TotalAmount"), _orders()))


def shop_hour_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, units and orders of every shop in every opening hour."""
    return _decoded(lines).groupBy("ShopID", "order_ts").agg(
        _revenue(), F.sum("Amount").alias("TotalAmount"), _orders())


def daily_shop_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and orders of every shop on every day of the order id."""
    return with_order_day(lines).groupBy("ShopID", "order_day").agg(_revenue(), _orders())


def cumulative_shop_revenue(lines: DataFrame) -> DataFrame:
    """Running total of each shop's daily revenue (nulls count as 0).

    The window runs over one row per shop and day, so its partitions are
    bounded by the length of the history, not by the number of lines.
    """
    daily = with_order_day(lines).groupBy("ShopID", "order_day").agg(
        F.sum(exact_revenue()).alias("_day"))
    w = (Window.partitionBy("ShopID").orderBy(F.col("order_day").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.coalesce("_day", F.lit(0).cast(REVENUE_SUM_DECIMAL))).over(w)
    return daily.select("ShopID", "order_day", F.col("_day").cast("double").alias("day_revenue"),
                        running.cast("double").alias("cumulative_revenue"))


def month_over_month_shop_growth(lines: DataFrame) -> DataFrame:
    """Each shop's monthly revenue beside the previous calendar month's.

    The previous month is found by an equi-join on (shop, month - 1), so a
    missing month is never bridged.
    """
    real_month = F.col("order_ym").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    # Tied to an aggregate column so the check runs per shop-month, not per line.
    monthly = (shop_revenue_by_month(lines)
               .where(F.when(F.col("n_lines") > 0, real_month).otherwise(False))
               .select("ShopID", "order_ym", "TotalRevenue"))
    month_index = (F.substring("order_ym", 1, 4).try_cast("int") * 12
                   + F.substring("order_ym", 5, 2).try_cast("int") - 1)
    cur = monthly.withColumn("_idx", month_index)
    prev = monthly.select(F.col("ShopID").alias("_shop"),
                          (month_index + 1).alias("_idx"),
                          F.col("TotalRevenue").alias("prev_revenue"))
    joined = cur.join(prev, (cur.ShopID.eqNullSafe(prev._shop)) & (cur._idx == prev._idx), "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("TotalRevenue") / F.col("prev_revenue") - 1)
    return joined.select("ShopID", "order_ym", "TotalRevenue", "prev_revenue",
                         growth.alias("growth"))


def _fully_priced() -> Column:
    return (F.col("Amount").isNotNull() & F.col("Price").isNotNull()
            & F.col("Discount").isNotNull())


def discount_cost_by_product(lines: DataFrame) -> DataFrame:
    """Gross sales, net revenue and discount given away, per product.

    Only lines with Amount, Price and Discount count. They are picked inside
    the aggregate (conditional sums, then groups without such a line are
    dropped) rather than by a filter, which Spark would push below the
    parsing and so parse every cell twice.
    """
    full = _fully_priced()
    agg = lines.groupBy(*PRODUCT_KEYS).agg(
        F.sum(F.when(full, exact_gross())).alias("_gross"),
        F.sum(F.when(full, exact_revenue())).alias("_net"),
        F.count(F.when(full & (F.col("Discount") != 0), True)).alias("discounted_lines"),
        F.count(F.when(full, True)).alias("_n"))
    return agg.where(F.col("_n") > 0).select(
        *PRODUCT_KEYS, F.col("_gross").cast("double").alias("gross"),
        F.col("_net").cast("double").alias("net"),
        (F.col("_gross") - F.col("_net")).cast("double").alias("discount_cost"),
        "discounted_lines")


def unit_price_stats_by_product_month(lines: DataFrame) -> DataFrame:
    """Lowest, highest and plain mean unit price of each product id per month.

    Lines without a price are skipped by the aggregates themselves (and groups
    with no priced line dropped), not by a filter pushed below the parsing. Prices
    are summed exactly; those that the exact type cannot hold are added as doubles.
    """
    exact = F.col("Price").try_cast(PRICE_DECIMAL)
    held = exact.cast("double") == F.col("Price")
    agg = (lines.groupBy("order_ym", "ProductID")
           .agg(F.min("Price").alias("min_price"), F.max("Price").alias("max_price"),
                F.coalesce(F.sum(F.when(held, exact)).cast("double"), F.lit(0.0)).alias("_exact"),
                F.coalesce(F.sum(F.when(held, None).otherwise(F.col("Price"))), F.lit(0.0)).alias("_rough"),
                F.count("Price").alias("n_lines")))
    return agg.where(F.col("n_lines") > 0).select(
        "order_ym", "ProductID", "min_price", "max_price",
        ((F.col("_exact") + F.col("_rough")) / F.col("n_lines")).alias("avg_price"), "n_lines")


def revenue_by_city_month(lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Revenue per roster city and month.

    Lines are first reduced to one row per (shop, month) and only that small
    table is joined to the roster, so the join never sees individual lines.
    """
    shop = F.when(F.col("ShopID") != "", F.col("ShopID").try_cast("long"))
    per_shop = (lines.groupBy(shop.alias("_shop"), "order_ym")
                .agg(F.sum(exact_revenue()).alias("_rev")))
    roster = shops.select(F.col("shop_id"), F.col("city"))
    joined = per_shop.join(roster, per_shop._shop == roster.shop_id, "left")
    return joined.groupBy("city", "order_ym").agg(
        F.sum("_rev").cast("double").alias("TotalRevenue"),
        F.count_distinct("shop_id").alias("n_shops"))


def product_first_last_seen(lines: DataFrame) -> DataFrame:
    """First and last opening hour, lines and shops of each product name."""
    return _decoded(lines).groupBy(*PRODUCT_KEYS).agg(
        F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts"),
        F.count("*").alias("n_lines"),
        F.count_distinct(F.when(F.col("ShopID") != "", F.col("ShopID"))).alias("n_shops"))


def product_revenue_pareto(lines: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Products by all-time revenue with cumulative share and the 80 % core.

    The ranking window has no partition: it runs over one row per product,
    which is bounded by the catalogue, not by the data.
    """
    totals = lines.groupBy(*PRODUCT_KEYS).agg(F.sum(exact_revenue()).alias("_rev"))
    order = rank_order("_rev", PRODUCT_KEYS)
    w_rank = Window.orderBy(*order)
    w_run = w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(REVENUE_SUM_DECIMAL)
    ranked = totals.select(
        *PRODUCT_KEYS, "_rev",
        F.row_number().over(w_rank).alias("rank"),
        F.sum(F.coalesce("_rev", zero)).over(w_run).alias("_running"),
        F.sum(F.coalesce("_rev", zero)).over(Window.partitionBy()).alias("_total"))
    share = F.when(F.col("_total") != 0,
                   F.col("_running").cast("double") / F.col("_total").cast("double"))
    ranked = ranked.withColumn("cumulative_share", share)
    first_core = F.min(F.when(F.col("cumulative_share") >= core_share, F.col("rank"))).over(
        Window.partitionBy())
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), *PRODUCT_KEYS,
        F.col("_rev").cast("double").alias("TotalRevenue"), "cumulative_share",
        F.coalesce(F.col("rank") <= first_core, F.lit(True)).alias("in_core"))


def weekday_revenue_profile(lines: DataFrame) -> DataFrame:
    """Revenue, units and orders by day of week of the order's opening day.

    ``weekday`` is 1 for Monday through 7 for Sunday; lines whose order id
    does not decode to a real hour are left out.
    """
    day = F.to_date("order_ts")
    return (_decoded(lines).groupBy(((F.dayofweek(day) + 5) % 7 + 1).cast("int").alias("weekday"))
            .agg(_revenue(), F.sum("Amount").alias("TotalAmount"), _orders(),
                 F.count_distinct(day).alias("n_days")))


def discount_by_month(lines: DataFrame) -> DataFrame:
    """Per month: lines with a full price, the share discounted, and the discount cost."""
    full = _fully_priced()
    agg = lines.groupBy("order_ym").agg(
        F.count(F.when(full, True)).alias("n_lines"),
        F.count(F.when(full & (F.col("Discount") != 0), True)).alias("discounted_lines"),
        F.sum(F.when(full, exact_gross())).alias("_gross"),
        F.sum(F.when(full, exact_revenue())).alias("_net"))
    return agg.where(F.col("n_lines") > 0).select(
        "order_ym", "n_lines", "discounted_lines",
        (F.col("discounted_lines") / F.col("n_lines")).alias("discounted_share"),
        (F.col("_gross") - F.col("_net")).cast("double").alias("discount_cost"),
        F.when(F.col("_gross") != 0, (F.col("_gross") - F.col("_net")).cast("double")
               / F.col("_gross").cast("double")).alias("discount_rate"))
