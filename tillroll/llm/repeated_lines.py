"""Removes lines that recur in many documents, such as menus, notices and licence lines.

Digests of the distinct lines are counted once, with the last document that
holds each. Those found more than once go into sharded indexes behind minimal
perfect hashes: a shard holds a bounded number of lines in a few compact arrays.
Documents send their digests to the shards, which answer from the arrays; texts
are never joined with lines. The most frequent lines are looked up on the spot
instead, in a small index that every task has, so no shard is asked for one line
by a large part of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import byte_slices, kept, possible_members, read_table
from tillroll.llm.perfect_index import DIGEST_BYTES, PerfectIndex, as_words
from tillroll.session import work_dir

LEAST_DOCUMENTS = 3
LEAST_CHARS = 20
FREQUENT = 1 << 15        # the index that every task has never holds more lines than this
SHARD_LINES = 1 << 17     # lines that ask one shard, on average; it holds fewer
WHITE = b" \t\n\v\f\r"
NO_ID = -1 << 63          # stands for a null id; smaller than any other


def digests(lines: list[bytes], least_chars: int) -> list[bytes | None]:
    """A digest for each line long enough to count, after trimming and lower-casing A-Z."""
    keys = [line.strip(WHITE).lower() for line in lines]
    return [blake2b(key, digest_size=DIGEST_BYTES).digest()
            if len(key) >= least_chars and (key.isascii() or len(key.decode(errors="replace")) >= least_chars)
            else None for key in keys]


def line_digests(docs: DataFrame, least_chars: int) -> DataFrame:
    """``_doc`` and ``line`` for every document and distinct line of it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "_text"):
            found = [set(digests(text.split(b"\n"), least_chars)) - {None}
                     for text in part.column("_text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(lines) for lines in found])
            yield pa.RecordBatch.from_arrays(
                [part.column("_doc").take(pa.array(rows)),
                 pa.array([line for lines in found for line in lines], pa.binary())],
                names=["_doc", "line"])

    return docs.select("_doc", "_text").mapInArrow(split, "_doc long, line binary")


def _index_rows(counted: pa.Table) -> dict:
    return PerfectIndex.compiled(as_words(counted.column("line").to_pylist()),
                                 counted.column("n").to_numpy(), counted.column("last").to_numpy())


def _sharded(lines: DataFrame, counted: DataFrame, shards: int, least: int) -> DataFrame:
    """``_doc`` and ``line`` of the lines to drop, answered by the shards' arrays."""
    index_schema = "_shard int, hash_bits binary, fingerprints binary, counts binary, owners binary"

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"_shard": pa.array([key[0].as_py()], pa.int32()),
                         **{name: [value] for name, value in _index_rows(rows).items()}})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            is_index = batch.column("fingerprints").is_valid().to_numpy(zero_copy_only=False)
            places = [*np.nonzero(is_index)[0].tolist(), batch.num_rows]
            for start, end in zip([-1, *places], places):
                if start >= 0:
                    index = PerfectIndex(*(batch.column(name)[start].as_py() for name in PerfectIndex.FIELDS))
                asked = batch.slice(start + 1, end - start - 1)
                if index and asked.num_rows:
                    counts, owners = index.find(as_words(asked.column("line").to_pylist()))
                    drop = pa.array((counts >= least) & (owners != asked.column("_doc").to_numpy()))
                    yield asked.select(["_doc", "line"]).filter(drop)

    def shard(df: DataFrame) -> DataFrame:
        return df.withColumn("_shard", F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int"))

    indexes = shard(counted).groupBy("_shard").applyInArrow(build, index_schema)
    rows = indexes.unionByName(shard(lines), allowMissingColumns=True)
    # A shard's index comes before the lines that ask for it.
    return (rows.repartition("_shard").sortWithinPartitions("_shard", F.col("fingerprints").isNull())
            .mapInArrow(answer, "_doc long, line binary"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           least_docs: int = LEAST_DOCUMENTS,
                           least_chars: int = LEAST_CHARS) -> DataFrame:
    """``key``, ``n_lines``, ``n_dropped`` and ``kept_text`` for every row.

    Lines end at line feeds. Two lines are the same when they agree after trimming
    ASCII white space and lower-casing A-Z. A line of at least ``least_chars`` code
    points that stands in ``least_docs`` or more rows stays only in the row with the
    largest key, there as often as it occurs. Null and empty texts have one empty
    line. ``key`` is a column of whole numbers; a null key is smaller than any
    other, and rows that share a key are told apart for counting only.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("_doc"), F.col(key).alias("_key"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "lines")
    line_digests(rows, least_chars).write.parquet(path)
    lines = spark.read.parquet(path)
    counted = kept(lines.groupBy("line").agg(F.count("*").alias("n"), F.max("_doc").alias("last"))
                   .where(F.col("n") >= max(2, least_docs)))
    # At most FREQUENT lines can each make up more than this share of all.
    total = lines.count()
    often = F.col("n") * FREQUENT > total
    frequent = _index_rows(counted.where(often).toArrow())

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PerfectIndex(**frequent)
        for batch in batches:
            counts, _ = index.find(as_words(batch.column("line").to_pylist()))
            yield batch.filter(pa.array(counts == 0))

    hits = kept(_sharded(lines.mapInArrow(rare, lines.schema), counted.where(~often),
                         -(-total // SHARD_LINES) or 1, least_docs)
                .groupBy("_doc").agg(F.collect_list("line").alias("_drop")))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType()), T.StructField("kept_text", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PerfectIndex(**frequent)
        for part in byte_slices(batches, "_text"):
            docs, texts, drops = (part.column(n).to_pylist() for n in ("_doc", "_text", "_drop"))
            split = [whole.split(b"\n") for whole in texts]
            marks = [digests(lines, least_chars) for lines in split]
            known = list(set().union(*marks) - {None})
            counts, owners = index.find(as_words(known))
            owner = {known[i]: owners[i] for i in np.nonzero(counts)[0]}
            total, dropped, rest = list(map(len, split)), [], []
            for doc, lines, own, drop in zip(docs, split, marks, drops):
                gone = set(drop or ())
                stay = [line for line, mark in zip(lines, own)
                        if mark not in gone and owner.get(mark, doc) == doc]
                dropped.append(len(lines) - len(stay))
                rest.append(b"\n".join(stay))
            yield pa.RecordBatch.from_arrays(
                [part.column("_key"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(rest, pa.binary()).cast(pa.string())], names=schema.names)

    holders = hits.select("_doc")
    touched = possible_members(rows, "_doc", holders).join(hits, "_doc", "left")
    others = possible_members(rows, "_doc", holders, others=True)
    return touched.unionByName(others, allowMissingColumns=True).mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less the lines that three or more of them share, as digests of what is left."""
    found = without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
