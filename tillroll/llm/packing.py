"""Packing tokenized documents into fixed-length training sequences.

Bins are filled by minimum bin slack: the longest piece left opens a bin and a
subset-sum over the lengths still available, kept as a bitset, finds the
fullest way to complete it; those pieces are removed and the next bin follows.
Only lengths matter for that, and there are at most ``capacity`` of them, so
the search runs on the histogram of lengths: a combination is used as often as
the counts allow before the next is sought. Its cost does not grow with the
number of documents. Spark then numbers the pieces of each length and looks up
each piece's place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import memo
from tillroll.llm.common import byte_slices, kept, read_table, tokenizer_path

CAPACITY = 2048
NUMBERING_SALTS = 256
RANK_BITS = 48


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of every text followed by ``end_id``, cut to at most ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a
    longer text is cut: its first piece takes what does not fill a whole one. A
    null text is an empty text, so it has one piece that holds the end id.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *[T.StructField(n, T.LongType()) for n in ("piece", "start", "length")],
                           T.StructField("ids", T.BinaryType())])
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = memo(tokenizer).text_ids
        for part in byte_slices(batches, "text"):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, one in enumerate(part.column("text").to_pylist()):
                packed = ids_of(one) + end
                total = len(packed) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for number, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    ids.append(packed[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int64()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary())], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def fullest(available: dict[int, int], room: int) -> Counter:
    """The lengths, with copies, that fill ``room`` best; longer ones first."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in available if n <= room), reverse=True):
        copies, step = min(available[length], room // length), 1
        while copies and not reach >> room & 1:
            step = min(step, copies)
            steps.append((length, step, reach))
            reach |= reach << length * step & mask
            copies, step = copies - step, step * 2
        if reach >> room & 1:
            break
    target, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] += copies
            target -= length * copies
    return chosen


def bin_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """(times, lengths with copies) of every kind of bin, until nothing is left."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        filling = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        filling[longest] += 1
        times = min(left[n] // c for n, c in filling.items())
        plan.append((times, filling))
        left = {n: c - times * filling[n] for n, c in left.items() if c > times * filling[n]}
    return plan


def plan_table(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """For each run of pieces of one length: length, first rank, first bin, copies, offset."""
    ranks, rows, first_bin = Counter(), [], 0
    for times, filling in plan:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            rows.append((length, ranks[length], first_bin, copies, offset))
            ranks[length] += times * copies
            offset += length * copies
        first_bin += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], length: str = "length",
         capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Places in a sequence follow each other without gaps from 0. ``order`` names
    the columns that tell pieces of one length apart; pieces equal in all of
    them are interchangeable. A length that is null or outside 1..``capacity``
    gets no place (nulls). ``pieces`` is read more than once: pass a table that
    is written or checkpointed.
    """
    items = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_SALTS)))
    fits = F.col(length).between(1, capacity)
    sizes = items.where(fits).groupBy(F.col(length).alias("_length"),
                                      F.col("_salt").alias("_of")).count()
    histogram = {r[0]: r[1] for r in sizes.groupBy("_length").agg(F.sum("count")).collect()}
    table = plan_table(bin_plan(histogram, capacity))
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = sizes.select("_length", "_of",
                         F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(length, "_salt").orderBy(*order)
    numbered = (items.withColumn("_rank", F.row_number().over(inside).cast("long") - 1)
                .join(sizes, (F.col(length) == F.col("_length")) & (F.col("_salt") == F.col("_of")),
                      "left")
                .withColumn("_rank", F.col("_rank") + F.col("_before")))
    keys = (table[:, 0] << RANK_BITS) + table[:, 1]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        known = rank.notna().to_numpy()
        size, rank = (x.fillna(0).to_numpy(np.int64) for x in (size, rank))
        if not len(table):
            return pd.DataFrame({"sequence_id": [None] * len(size), "offset": [None] * len(size)},
                                dtype="Int64")
        run = table[np.maximum(np.searchsorted(keys, (size << RANK_BITS) + rank, "right") - 1, 0)]
        within = rank - run[:, 1]
        bins, offsets = run[:, 2] + within // run[:, 3], run[:, 4] + within % run[:, 3] * size
        return pd.DataFrame({"sequence_id": pd.Series(bins, dtype="Int64").where(known),
                             "offset": pd.Series(offsets, dtype="Int64").where(known)})

    return (numbered.withColumn("_place", place(F.col(length), F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(kept(pieces), ["doc_id", "piece"])


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"),
                            tokenizer_path("byte_bpe_50k.json"))
