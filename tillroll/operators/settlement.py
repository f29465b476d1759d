"""Revenue as it settles: without copies, with refunds booked, and as files keep arriving.

Everything is reduced before it is joined: copies of a sale meet in one group
with partial sums, refunds are summed per order, and lines per file, so a hot
order, shop or file sends a few rows to a join, never its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cells import REVENUE_SUM_DECIMAL, exact_revenue, integer_cell, number_cell
from tillroll.functions.names import shop_id_from_name
from tillroll.operators.ranking import positions
from tillroll.operators.requests import request_outcomes
from tillroll.sources.lines import RAW_COLUMNS


def _total(amount: Column) -> Column:
    """An exact sum that is 0 when nothing counts."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(REVENUE_SUM_DECIMAL))


def settled_shop_revenue_by_month(raw: DataFrame) -> DataFrame:
    """Each shop's monthly revenue with every sale counted once and refunds booked to its shop.

    Lines with the same order id and equal cells are copies of one sale, whichever
    files hold them; it counts for the smallest shop number among them. A line
    without an order id is no copy. Refund lines (from files without a shop number)
    all count, for the smallest shop number that sold the order; null when none did.

    Most sales have no copy, so lines are dealt by their cells at once: no task that
    reads a large part of the lines holds sums for all sales in it.
    """
    rows = raw.select(
        *RAW_COLUMNS, F.substring("OrderID", 1, 6).alias("order_ym"),
        F.nullif(shop_id_from_name("input_file"), F.lit("")).alias("_shop"),
        exact_revenue(integer_cell("Amount"), number_cell("Price"), number_cell("Discount")).alias("_rev"))
    sold = rows.where(F.col("_shop").isNotNull()).withColumn("shop", F.col("_shop").try_cast("long"))
    single = F.col("OrderID").isNull()
    copies = (sold.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS, F.when(single, F.col("shop")).alias("_own"))
              .agg(F.min("shop").alias("shop"), F.count("*").alias("_n"), F.sum("_rev").alias("_all"),
                   F.min("_rev").alias("_one")))
    sales = copies.select("shop", F.substring("OrderID", 1, 6).alias("order_ym"),
                          F.when(single, F.col("_all")).otherwise(F.col("_one")).alias("sales"),
                          F.when(~single, F.col("_all") - F.col("_one")).alias("dropped_revenue"),
                          F.when(single, 0).otherwise(F.col("_n") - 1).alias("n_dropped"))
    refunds = (rows.where(F.col("_shop").isNull()).groupBy("OrderID", "order_ym")
               .agg(F.sum("_rev").alias("refunds")))
    sellers = (sold.join(refunds.select("OrderID"), "OrderID", "left_semi")
               .groupBy("OrderID").agg(F.min("shop").alias("shop")))
    booked = refunds.join(sellers, "OrderID", "left").select("shop", "order_ym", "refunds")
    settled = (sales.unionByName(booked, allowMissingColumns=True).groupBy("shop", "order_ym")
               .agg(*(_total(F.col(c)).alias(c) for c in ("sales", "refunds", "dropped_revenue")),
                    F.coalesce(F.sum("n_dropped"), F.lit(0)).alias("n_dropped")))
    return settled.select("shop", "order_ym", F.col("sales").cast("double"), F.col("refunds").cast("double"),
                          (F.col("sales") + F.col("refunds")).cast("double").alias("net"),
                          F.col("dropped_revenue").cast("double"), "n_dropped")


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """``input_file`` and the time when each path arrived first; later arrivals change nothing."""
    return deliveries.groupBy(F.col("path").alias("input_file")).agg(F.min("arrived_at").alias("arrived_at"))


def shop_month_restatements(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What a shop's revenue report for a month showed at the end of each day on which it changed.

    Lines of files that never arrived are left out. Days are UTC days.
    """
    per_file = (lines.groupBy("input_file", "ShopID", "order_ym").agg(F.sum(exact_revenue()).alias("_rev"))
                .join(first_arrivals(deliveries), "input_file"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    days = per_file.groupBy("ShopID", "order_ym", day.alias("arrival_day")).agg(
        F.count("*").alias("n_files"), _total(F.col("_rev")).alias("_added"))
    # One row for each day of a shop's month.
    until = Window.partitionBy("ShopID", "order_ym").orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.select("ShopID", "order_ym", "arrival_day", "n_files",
                       F.col("_added").cast("double").alias("added_revenue"),
                       F.sum("_added").over(until).cast("double").alias("reported_revenue"))


def stale_report_results(requests: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each written report result, with the files holding lines it covers that arrived after it.

    Results and arrivals are put in one order of time for each period that reports
    cover (all lines, a month, a year); a result's place there tells how many files
    came before it. So no result is paired with the files of its period.
    """
    stated = request_outcomes(requests).where(F.col("status") == "ok")
    period = (F.when(F.col("mode") == "a", "all").when(F.col("mode") == "c", F.concat(F.lit("year "), "year"))
              .otherwise(F.concat(F.lit("month "), "month")))
    results = (stated.join(requests.select("request_id", "requested_at"), "request_id")
               .groupBy("output_dir", period.alias("period"))
               .agg(F.max(F.struct("requested_at", "request_id")).alias("_last"))
               .select("output_dir", "period", F.col("_last.request_id").alias("request_id"),
                       F.col("_last.requested_at").alias("written_at")))
    covered = F.array_compact(F.array(F.lit("all"), F.concat(F.lit("month "), "order_ym"),
                                      F.concat(F.lit("year "), F.substring("order_ym", 1, 4))))
    files = (lines.select("input_file", "order_ym").distinct()
             .select("input_file", F.explode(covered).alias("period")).distinct()
             .join(first_arrivals(deliveries), "input_file"))
    written = results.select("*", F.col("written_at").alias("_at"), F.lit(1).alias("_result"))
    events = files.select("period", F.col("arrived_at").alias("_at"), F.lit(0).alias("_result")).unionByName(
        written, allowMissingColumns=True)
    order = [F.col("_at"), F.col("_result"), F.col("output_dir")]   # a file that came at that moment is covered
    placed = positions(events, ["period"], order, "_place", size_name="_size").where(F.col("_result") == 1)
    among = positions(written, ["period"], order, "_number", size_name="_results").select(
        "output_dir", "_number", "_results")
    later = (F.col("_size") - F.col("_results")) - (F.col("_place") - F.col("_number"))
    return placed.join(among, "output_dir").select(
        "output_dir", "request_id", "written_at", later.cast("long").alias("n_new_files"),
        (later > 0).alias("is_stale"))
