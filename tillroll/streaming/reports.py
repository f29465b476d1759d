"""Live versions of the standard reports and of the hourly shop revenue.

Report streams keep one aggregate row per product or shop in the state store
(no watermark: a file arriving weeks late still counts) and, after every
trigger, replace the published result with the full current ranking. The
state is bounded by the catalogue or the roster, never by the data. The
result goes to a Parquet folder (pass a path) or to any sink function, for
example ``served_table_sink`` to keep a served result table current.

``start_shop_hour_stream`` keeps hourly windows per shop open forever (zone-less
order times, so windows do not move with the session time zone) and
runs in update mode: each trigger writes only the windows it changed into a
folder named by the batch id, and ``read_latest_windows`` returns the newest
version of every window. Distinct orders per window are kept as a set in the
state; a window's set is bounded by the orders one shop opens in one hour.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.cells import exact_revenue
from tillroll.functions.order_id import order_ts
from tillroll.operators import reports
from tillroll.operators.lines import enrich_lines
from tillroll.sources.results import ResultStore, with_position


def parquet_sink(path: str) -> Callable[[DataFrame], None]:
    """Replace a Parquet folder with each published result."""
    def write(result: DataFrame) -> None:
        result.coalesce(1).write.mode("overwrite").parquet(path)
    return write


def served_table_sink(store: ResultStore, name: str, measure: str,
                      keys: list[str]) -> Callable[[DataFrame], None]:
    """Replace a served result table (JDBC or catalog) with each published result.

    Rows get their ``position`` in report order, as the read side expects.
    """
    def write(result: DataFrame) -> None:
        store.write(with_position(result, reports.rank_order(measure, keys)), name)
    return write


def _start(agg: DataFrame, publish: Callable[[DataFrame], DataFrame], publish_path,
           checkpoint: str, interval: str | None) -> StreamingQuery:
    sink = parquet_sink(publish_path) if isinstance(publish_path, str) else publish_path

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(publish(batch))

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def start_top_products_stream(raw_stream: DataFrame, k: int, publish_path: str,
                              checkpoint: str, month: str | None = None,
                              interval: str | None = None) -> StreamingQuery:
    """Keep the top K products by units (optionally of one month) published."""
    k = reports.parse_k(k)
    lines = enrich_lines(raw_stream)
    if month is not None:
        lines = reports.filter_month(lines, month)
    agg = reports.units_by_product(lines)
    return _start(agg, lambda b: reports.top_k(b, k, "TotalAmount", reports.PRODUCT_KEYS),
                  publish_path, checkpoint, interval)


def start_product_revenue_stream(raw_stream: DataFrame, year, publish_path: str,
                                 checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep revenue per product for one year published, largest first."""
    lines = reports.filter_year(enrich_lines(raw_stream), year)
    agg = lines.groupBy(*reports.PRODUCT_KEYS).agg(F.sum(exact_revenue()).alias("_rev"))

    def publish(b: DataFrame) -> DataFrame:
        out = b.select(*reports.PRODUCT_KEYS, F.col("_rev").cast("double").alias("TotalRevenue"))
        return reports.sort_by_total(out, "TotalRevenue", reports.PRODUCT_KEYS)

    return _start(agg, publish, publish_path, checkpoint, interval)


def start_shop_revenue_stream(raw_stream: DataFrame, month: str, publish_path: str,
                              checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep revenue per shop for one month published, largest first."""
    lines = reports.filter_month(enrich_lines(raw_stream), month)
    agg = lines.groupBy("ShopID").agg(F.sum(exact_revenue()).alias("_rev"))

    def publish(b: DataFrame) -> DataFrame:
        out = b.select("ShopID", F.col("_rev").cast("double").alias("TotalRevenue"))
        return reports.sort_by_total(out, "TotalRevenue", ["ShopID"])

    return _start(agg, publish, publish_path, checkpoint, interval)


def read_published(spark: SparkSession, publish_path: str) -> DataFrame:
    """The last published result."""
    return spark.read.parquet(publish_path)


def start_shop_hour_stream(raw_stream: DataFrame, changes_path: str, checkpoint: str,
                           interval: str | None = None) -> StreamingQuery:
    """Hourly windows of revenue, units and orders per shop, by order time."""
    lines = enrich_lines(raw_stream).withColumn("order_ts", order_ts("OrderID"))
    lines = lines.where(F.col("order_ts").isNotNull())
    agg = (lines.groupBy("ShopID", F.window("order_ts", "1 hour"))
           .agg(F.sum(exact_revenue()).alias("_rev"), F.sum("Amount").alias("TotalAmount"),
                F.collect_set("OrderID").alias("_orders")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("ShopID", F.col("window.start").alias("window_start"),
                      F.col("_rev").cast("double").alias("TotalRevenue"), "TotalAmount",
                      F.size("_orders").cast("long").alias("n_orders"))
         .write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}"))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def read_latest_windows(spark: SparkSession, changes_path: str) -> DataFrame:
    """The newest version of every (shop, window) written by the shop-hour stream."""
    changes = spark.read.parquet(changes_path)
    newest = F.max_by(F.struct("TotalRevenue", "TotalAmount", "n_orders"), "batch_id")
    return (changes.groupBy("ShopID", "window_start").agg(newest.alias("_v"))
            .select("ShopID", "window_start", "_v.TotalRevenue", "_v.TotalAmount", "_v.n_orders"))
