"""Helpers that the operators of this package share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import shared_dir

BATCH_BYTES = 1 << 20
MEMBER_BITS = 1 << 26
BITMAP_BITS = 8 * 4096   # bits in one row of Spark's bitmap functions


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for several readers."""
    shared_dir(df.sparkSession)   # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds about ``limit`` bytes.

    A row longer than the limit is a slice of its own, so memory is bounded by
    the longest text and not by the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def possible_members(df: DataFrame, column: str, members: DataFrame,
                     others: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in the one column of ``members``.

    Every true member stays; a few other rows may. With ``others`` the result is
    the rest of the rows instead. ``members`` becomes a bitmap of MEMBER_BITS
    bits (8 MB whatever the data's size), which is broadcast, so rows that a
    later join would drop need not be shuffled to it.
    """
    def bit(name: str):
        return F.pmod(F.xxhash64(F.col(name)), F.lit(MEMBER_BITS))

    bitmap = (members.select(bit(members.columns[0]).alias("_bit"))
              .groupBy(F.expr(f"_bit div {BITMAP_BITS}").alias("_chunk"))
              .agg(F.expr(f"bitmap_construct_agg(_bit % {BITMAP_BITS})").alias("_bits")))
    byte = F.expr(f"conv(hex(substring(_bits, cast((_bit % {BITMAP_BITS}) div 8 as int) + 1, 1)),"
                  " 16, 10)").cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return (df.withColumn("_bit", bit(column)).withColumn("_chunk", F.expr(f"_bit div {BITMAP_BITS}"))
            .join(F.broadcast(bitmap), "_chunk", "left").where(~found if others else found)
            .select(*[df[c] for c in df.columns]))


def without_members(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` does not occur in the one column of ``members``.

    Only the few rows that may occur there are shuffled to find out.
    """
    unsure = possible_members(df, column, members)
    return (possible_members(df, column, members, others=True)
            .unionByName(unsure.join(members.toDF(column), column, "left_anti").select(*df.columns)))
