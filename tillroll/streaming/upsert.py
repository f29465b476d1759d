"""A daily revenue table per shop, maintained by merging micro-batches into it.

Each micro-batch of landed lines is totalled per (ShopID, order_day) and
merged into the table by key: existing keys add the batch totals, new keys
are inserted. Every merge writes a new numbered snapshot folder and then
records the stream and batch id in a commit log; a batch that is already
recorded is skipped, so replaying a batch (after a failure, or on purpose)
changes nothing, while a stream with a new checkpoint, whose batch ids start
again, still adds its batches. Revenue is kept as an exact decimal in the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.cells import REVENUE_SUM_DECIMAL, exact_revenue
from tillroll.operators.lines import enrich_lines, with_order_day
from tillroll.session import path_exists, stream_id

COMMITS = T.StructType([T.StructField("snapshot", T.LongType(), False),
                        T.StructField("stream", T.StringType(), False),
                        T.StructField("batch_id", T.LongType(), False)])


class DailyShopRevenueTable:
    """Snapshots under ``root/snapshots`` and a commit log under ``root/commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/commits"):   # no commit yet
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")

    def committed(self, batch_id: int, stream: str = "") -> bool:
        """Whether a stream's batch is in the table."""
        return not self._commits().where((F.col("batch_id") == batch_id)
                                         & (F.col("stream") == stream)).isEmpty()

    def latest_snapshot(self) -> int | None:
        """The number of the last committed snapshot."""
        return self._commits().agg(F.max("snapshot")).first()[0]

    def _snapshot(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/snapshots/number={number}")

    def merge(self, lines: DataFrame, batch_id: int, stream: str = "") -> None:
        """Add one batch of enriched lines into the table, once per stream and batch id."""
        if self.committed(batch_id, stream):
            return
        totals = with_order_day(lines).groupBy("ShopID", "order_day").agg(
            F.sum(exact_revenue()).cast(REVENUE_SUM_DECIMAL).alias("rev"),
            F.count("*").alias("n_lines"))
        latest = self.latest_snapshot()
        if latest is None:
            merged = totals
        else:
            old = self._snapshot(latest).select(
                "ShopID", "order_day", F.col("rev").alias("old_rev"),
                F.col("n_lines").alias("old_n"))
            cond = (old.ShopID.eqNullSafe(totals.ShopID)
                    & old.order_day.eqNullSafe(totals.order_day))
            joined = old.join(totals, cond, "full_outer")
            merged = joined.select(
                F.coalesce(totals.ShopID, old.ShopID).alias("ShopID"),
                F.coalesce(totals.order_day, old.order_day).alias("order_day"),
                F.when(F.col("old_rev").isNull(), F.col("rev"))
                 .when(F.col("rev").isNull(), F.col("old_rev"))
                 .otherwise(F.col("old_rev") + F.col("rev")).cast(REVENUE_SUM_DECIMAL).alias("rev"),
                (F.coalesce("old_n", F.lit(0)) + F.coalesce("n_lines", F.lit(0))).alias("n_lines"))
        number = 0 if latest is None else latest + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/snapshots/number={number}")
        (self.spark.createDataFrame([(number, stream, batch_id)], COMMITS)
         .write.mode("append").parquet(f"{self.root}/commits"))

    def read(self) -> DataFrame:
        """The table as of the last committed batch."""
        latest = self.latest_snapshot()
        if latest is None:
            schema = "ShopID string, order_day string, TotalRevenue double, n_lines bigint"
            return self.spark.createDataFrame([], schema)
        return self._snapshot(latest).select(
            "ShopID", "order_day", F.col("rev").cast("double").alias("TotalRevenue"), "n_lines")


def start_daily_upsert(raw_stream: DataFrame, table: DailyShopRevenueTable, checkpoint: str,
                       interval: str | None = None) -> StreamingQuery:
    """Merge every micro-batch of landed lines into the daily table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(enrich_lines(batch), batch_id, stream_id(table.spark, checkpoint))

    writer = raw_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
