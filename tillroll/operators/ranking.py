"""Ranking inside groups without holding a group in one task.

A window ``partitionBy(g).orderBy(...)`` sorts each group inside a single
task. That is fine for groups bounded by the catalogue, but a group that
grows with the data (all shops of a month, all orders of a shop) would end up
in one task. The two operators here avoid that:

* ``top_n`` keeps the first n rows of each group in two steps: the top n
  inside (group, hash bucket of the row key) first, then the top n among the
  bucket winners. With a total order the result is exact.
* ``positions`` gives every row its 1-based place in its group: rows are
  range-partitioned by (group, order) -- Spark samples the key range, so a
  hot group is spread over many tasks -- each task counts its rows per
  group, a small prefix sum over those (task, group) counts gives each task's
  starting place, and a row's place is its offset inside the task plus that
  start. The sorted rows are checkpointed to the shared checkpoint folder
  first: the counts and the places must see exactly the same partitioning,
  and a recomputation after a lost executor could otherwise sample different
  range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

SALT_BUCKETS = 64


def top_n(df: DataFrame, group: list[str], order: list[Column], key: list[str], n: int,
          name: str = "rank", buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their 1-based rank."""
    salt = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    first = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*group, "_salt").orderBy(*order)))
        .where(F.col("_r") <= n).drop("_r", "_salt"))
    ranked = first.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(name) <= n)


def positions(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
              num_partitions: int | None = None, size_name: str | None = None) -> DataFrame:
    """Every row with its 1-based place in its group (``group`` may be empty).

    With ``size_name`` the group's row count is added as that column too.
    """
    spark = df.sparkSession
    shared_dir(spark)   # makes sure a checkpoint folder is set
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    sorted_df = (df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    blocks = sorted_df.groupBy("_pid", *group).agg(
        F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid")
    blocks = blocks.select(
        F.col("_pid").alias("_bpid"), *[F.col(g).alias(f"_b_{g}") for g in group], "_first",
        (F.sum("_cnt").over(before) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*group)).alias("_size"))
    cond = [sorted_df._pid == blocks._bpid] + [sorted_df[g].eqNullSafe(blocks[f"_b_{g}"])
                                               for g in group]
    joined = sorted_df.join(blocks, cond)
    place = F.col("_mid") - F.col("_first") + F.col("_before") + 1
    extra = [F.col("_size").alias(size_name)] if size_name else []
    return joined.select(*df.columns, place.alias(name), *extra)
